"""Structured Streaming jobs. Each starts a query with a checkpoint, writes through an idempotent
per-batch sink, and has a reader that returns the sink's current content."""
