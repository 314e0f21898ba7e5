"""Streaming jobs that maintain tables other than plain latest values."""
