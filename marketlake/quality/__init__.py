"""Data quality checks for data loss or distortion during ingestion, cleaning and reporting."""
