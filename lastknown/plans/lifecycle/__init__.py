"""Jobs that add and remove sensor types."""
