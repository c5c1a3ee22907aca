"""Sources: landed Parquet tables and the message topic as a stream."""
