"""Column expressions for text, time, JSON and digests, composed from built-in Spark functions."""
