"""Column expressions for parsing, validation, measures and text formatting."""
