"""Validation of delivered files and their ingestion into raw and staging tables."""
