"""Raw table schemas and ingestion into the warehouse."""
