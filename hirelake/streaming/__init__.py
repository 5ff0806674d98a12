"""Structured Streaming jobs: continuous ingestion, alerts and real-time metrics."""
