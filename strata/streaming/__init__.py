"""Structured Streaming jobs over landed files, with checkpointed, idempotent sinks."""
