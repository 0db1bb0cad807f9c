"""Column expressions for parsing and normalising names, month labels and numbers."""
