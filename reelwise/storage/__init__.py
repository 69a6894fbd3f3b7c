"""Parquet-backed catalog tables that stay consistent when a write fails or is retried."""
