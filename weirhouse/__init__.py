"""Multi-tenant ingestion and curation of CRM and chat data on Spark."""

__version__ = "0.1.0"
