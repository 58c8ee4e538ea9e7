"""Column expressions and aggregate helpers used across operators."""
