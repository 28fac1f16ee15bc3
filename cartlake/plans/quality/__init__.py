"""Data quality reports for the topics and the lake."""
