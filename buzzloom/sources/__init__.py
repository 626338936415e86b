"""Data sources for posts: Parquet tables, the landing zone and the search service."""
