"""Spark jobs that ingest, clean, publish, quality-check and analyse telecom customer-care data."""

__version__ = "0.1.0"
