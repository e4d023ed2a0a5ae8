"""Column expressions and the vectorised computations used by the distance UDFs."""
