"""Column expressions shared by the operators: JSON access, casts and labels."""
