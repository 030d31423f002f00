"""Column and aggregate expressions with explicit missing-value rules."""
