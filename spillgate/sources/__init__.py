"""Data sources: Parquet tables with declared schemas, stored logs and Kafka topics."""
