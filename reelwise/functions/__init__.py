"""Column expressions, and Arrow/NumPy conversions used inside tasks."""
