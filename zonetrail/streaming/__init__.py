"""Structured Streaming jobs that ingest event files from a landing directory."""
