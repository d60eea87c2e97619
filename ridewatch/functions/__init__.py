"""Column expressions shared by the operators: time, geography, text and wire format."""
