"""Column-level measures and helpers built from Spark's built-in functions."""
