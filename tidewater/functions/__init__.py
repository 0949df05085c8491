"""Column functions and named SQL functions."""
