"""Column expressions and NumPy helpers that run inside Spark tasks."""
