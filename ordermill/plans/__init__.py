"""Jobs that write to stored tables: ingestion, refreshes, incremental loads and the daily run."""
