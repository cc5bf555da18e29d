"""Structured Streaming jobs: the ingestion service and a stateful rollup."""
