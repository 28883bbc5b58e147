"""Parquet tables and landed files on any file system that Spark can write to."""
