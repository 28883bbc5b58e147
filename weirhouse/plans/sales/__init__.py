"""Reports on deals: revenue, reconciliation, history and win probability."""
