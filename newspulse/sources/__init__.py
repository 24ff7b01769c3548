"""Table readers, ingest jobs, stage caches and the embedding store."""
