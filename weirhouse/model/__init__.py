"""Data model: source objects, their fields, and table definitions."""
