"""Batch jobs that compute latest values from a stored log."""
