"""Parse raw payloads into typed rows. This package performs no writes."""
