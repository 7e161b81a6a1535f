"""Structured Streaming ingestion of landed pages and running indicators."""
