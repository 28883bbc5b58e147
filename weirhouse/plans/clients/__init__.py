"""Client reporting and entity resolution across two source systems: totals, matches and clusters."""
