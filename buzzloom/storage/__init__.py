"""Output storage: atomically published Parquet tables and shared working folders."""
