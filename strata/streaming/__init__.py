"""Structured Streaming: bus ingest, micro-batch merge, window counts, reconciliation."""
