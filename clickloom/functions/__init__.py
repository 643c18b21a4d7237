"""Column expressions shared by every subject area."""
