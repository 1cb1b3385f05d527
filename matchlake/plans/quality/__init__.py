"""Data quality tests, quarantine, and feed ingestion audits."""
