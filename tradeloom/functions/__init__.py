"""Column expressions for string cleaning, parsing, date arithmetic and trade measures."""
