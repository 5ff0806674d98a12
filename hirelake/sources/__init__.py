"""Data sources and sinks: feeds, snapshots, stores and logs."""
