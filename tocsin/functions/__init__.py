"""Column expressions based on Spark's built-in functions, shared by batch and streaming jobs."""
