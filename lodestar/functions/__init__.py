"""Column expressions: every function here returns a native Spark ``Column``."""
