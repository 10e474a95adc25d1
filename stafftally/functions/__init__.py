"""Column expressions for text, dates and spreadsheet cells."""
