"""Jobs that serve lookups by sensor ID."""
