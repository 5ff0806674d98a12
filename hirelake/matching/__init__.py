"""Entity resolution for postings and company names."""
