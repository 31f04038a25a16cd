"""Column expressions, all built from Spark's native functions."""
