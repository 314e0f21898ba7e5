"""Jobs that analyze current drone positions."""
