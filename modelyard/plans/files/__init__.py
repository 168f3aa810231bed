"""Ingestion pipelines for files with an unknown schema."""
