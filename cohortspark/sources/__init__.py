"""Table sources and sinks: the clinical extract, Parquet snapshots and delimited text."""
