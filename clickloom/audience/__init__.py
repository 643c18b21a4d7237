"""Audience analytics: user profiles, user counts and acquisition channels."""
