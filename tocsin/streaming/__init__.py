"""Structured Streaming jobs. Each job is checkpointed and can be restarted at any time."""
