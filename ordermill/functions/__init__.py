"""Column expressions for string parsing, surrogate keys and business measures."""
