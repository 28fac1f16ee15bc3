"""Validate CSV exports and publish their rows to topics."""
