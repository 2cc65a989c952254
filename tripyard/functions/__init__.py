"""Column expressions shared by the cleaning, dimension and report code."""
