"""DataFrame -> DataFrame operators of the ingest path and the warehouse."""
