"""Structured Streaming jobs for lake ingestion and incrementally updated tables."""
