"""Jobs that show how latest values changed over time."""
