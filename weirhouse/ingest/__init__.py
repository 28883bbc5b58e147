"""Load raw DataFrames into a lake. Every step can be interrupted and safely rerun."""
