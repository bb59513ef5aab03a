"""Column expressions for row-level formulas and text parsing."""
