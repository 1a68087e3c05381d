"""Column expressions shared by the operators. None of them reads data."""
