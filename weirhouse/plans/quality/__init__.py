"""Table profiling and source data quality reports."""
