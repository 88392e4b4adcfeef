"""Sources and sinks: typed Parquet tables and JSON snapshot folders."""
