"""Data sources and sinks: Parquet directories, target schemas and relational databases."""
