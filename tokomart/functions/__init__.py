"""Column expressions: each returns a Spark Column built from built-ins."""
