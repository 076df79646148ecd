"""Jobs over a data folder: the store, its reads, ingest, monitoring and reports."""
