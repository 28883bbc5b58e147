"""Supervision and audit reports on chat messages."""
