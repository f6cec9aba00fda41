"""Column functions, all composed of built-in expressions."""
