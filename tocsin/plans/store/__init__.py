"""Creating, loading and rewriting the store."""
