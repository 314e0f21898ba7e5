"""Jobs that train models on latest values."""
