"""Data sources and sinks: delimited files, Parquet tables, databases and message feeds."""
