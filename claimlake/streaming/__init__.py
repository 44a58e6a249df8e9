"""Incremental jobs: Structured Streaming queries and a resumable batch ingest."""
