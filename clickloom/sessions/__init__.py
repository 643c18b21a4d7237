"""Inactivity-based sessionization and session analytics."""
