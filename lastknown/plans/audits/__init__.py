"""Jobs that audit log data quality and estimate table sizes."""
