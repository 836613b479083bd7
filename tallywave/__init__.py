"""Subscriber data-usage analytics on Apache Spark: ingest, profiles, consent and live monitoring."""

__version__ = "0.1.0"
