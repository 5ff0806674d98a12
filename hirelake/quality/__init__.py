"""Data quality monitoring: feed profiling, change tracking and load audits."""
