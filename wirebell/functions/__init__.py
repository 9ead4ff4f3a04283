"""Column expressions shared by the operators, and the per-page HTML scanner."""
