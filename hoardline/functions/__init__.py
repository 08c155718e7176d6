"""Column expressions shared by the operators: roles, text rules, loose JSON bodies."""
