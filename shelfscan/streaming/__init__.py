"""Structured Streaming jobs over the same tables, with checkpoints for restarts."""
