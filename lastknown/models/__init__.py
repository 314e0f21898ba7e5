"""MLlib models trained on latest values."""
