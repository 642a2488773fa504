"""Column expressions for numbers, dates, text and JSON."""
