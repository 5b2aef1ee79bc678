"""Column expressions shared by the operators (flags, time bounds, hashing)."""
