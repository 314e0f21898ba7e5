"""Column expressions, plus small Arrow helpers for operations with no Spark built-in."""
