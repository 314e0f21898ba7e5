"""Jobs that write, read and rewrite topics."""
