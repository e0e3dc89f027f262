"""Streaming ingestion and continuously maintained report tables."""
