"""Column expressions for numbers, timestamps, ids, magnitudes, CSV fields and distances."""
