"""Column expressions shared by the operators: text, money and parsing."""
