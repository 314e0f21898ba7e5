"""Jobs that process raw Avro messages and their schemas."""
