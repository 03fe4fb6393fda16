"""Output sinks: atomically updated Parquet tables, topic tables and external destinations."""
