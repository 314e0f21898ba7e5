"""Maintenance jobs that keep a stored latest-value table correct across restarts, backfills and invalid readings."""
