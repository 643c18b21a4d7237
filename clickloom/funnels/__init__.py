"""Visit-level and session-level conversion funnels."""
