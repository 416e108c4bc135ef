"""Column -> Column helpers used across the operators."""
