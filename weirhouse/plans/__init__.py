"""Batch jobs, grouped by domain. Each takes a session and a data directory and returns a DataFrame.

Reports on current records and messages accept either a loaded lake or a directory of raw logs.
Jobs that write take ``lake_dir``; if it is omitted, they create a new lake in the shared directory.
"""
