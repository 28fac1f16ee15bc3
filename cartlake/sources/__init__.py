"""Data sources and sinks: export folders, topics, the lake, the mart and scratch space."""
