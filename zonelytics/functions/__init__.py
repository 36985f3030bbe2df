"""Column expressions shared by the operators: time, parsing, labels, geometry."""
