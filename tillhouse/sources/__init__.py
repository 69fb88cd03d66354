"""Sources and sinks: CSV feeds, raw shop files, Parquet snapshots, catalog tables and databases."""
