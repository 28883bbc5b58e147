"""Lake ingestion jobs and reports on incremental sync coverage."""
