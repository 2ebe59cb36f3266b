"""Column expressions shared by the operators: exact rounding, hashing, SQL text masks."""
