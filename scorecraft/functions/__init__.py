"""Column expressions shared by the operators: null handling, bin lookup, rating bands."""
