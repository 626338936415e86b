"""Batch jobs. Each module pairs DataFrame transformations with jobs that run them on a folder."""
