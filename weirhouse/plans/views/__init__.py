"""The three curated views."""
