"""Batch jobs that write to a topic, a store or a table."""
