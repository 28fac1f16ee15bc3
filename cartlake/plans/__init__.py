"""Batch jobs. Each module defines DataFrame transformations, followed by the jobs that run them on a data directory."""
