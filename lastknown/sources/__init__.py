"""Data sources and storage: logs, topics, the schema registry and stored tables."""
