"""Sources and sinks for ride data: CSV files, topics and Parquet tables."""
