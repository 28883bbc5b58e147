"""Browse, reload and compact a landing zone."""
