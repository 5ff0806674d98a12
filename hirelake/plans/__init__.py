"""Jobs that ingest postings from the feeds and maintain the store."""
