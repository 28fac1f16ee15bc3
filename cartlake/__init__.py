"""Marketplace data pipeline on Spark: publish CSV exports to topics, ingest them into a lake, build KPIs and models."""
