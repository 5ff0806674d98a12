"""Models that impute missing values in the stored postings and describe the job market."""
