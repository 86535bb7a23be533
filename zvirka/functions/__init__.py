"""Column expressions for cleaning, parsing and comparing values."""
