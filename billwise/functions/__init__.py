"""Column expressions for the billing rules, built from Spark's built-in functions."""
