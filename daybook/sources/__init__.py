"""Data sources and sinks: daily partition directories, Parquet tables and relational databases."""
