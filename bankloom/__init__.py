"""Bankloom: ingest, clean, publish and monitor retail banking data with PySpark."""

__version__ = "0.1.0"
