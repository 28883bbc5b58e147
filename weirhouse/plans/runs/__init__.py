"""Monitoring of sync runs and live streams."""
