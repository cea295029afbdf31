"""Spark jobs for keyed event logs: moderation, ingestion, CDC and cluster audits."""

__version__ = "0.1.0"
