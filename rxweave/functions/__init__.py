"""Column expressions and other small helpers that work on one value or batch at a time."""
