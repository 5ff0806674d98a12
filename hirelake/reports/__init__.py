"""Reports on the postings store and the feeds."""
