"""Column expressions for text cleaning, raw value parsing and date arithmetic."""
