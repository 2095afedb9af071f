"""Data sources and sinks: snapshots, the landing zone and Parquet tables."""
