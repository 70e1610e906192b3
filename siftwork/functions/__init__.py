"""Column expressions and the scalar helpers used by Arrow UDFs."""
