"""Event ingestion into a typed, validated and up-to-date event table."""
