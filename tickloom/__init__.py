"""Spark pipelines that build crypto data marts and analytics from trade streams and daily listings."""

__version__ = "0.2.0"
