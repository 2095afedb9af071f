"""Data quality checks, load monitoring and mart reconciliation."""
