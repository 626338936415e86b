"""Structured Streaming jobs that update tables incrementally and resume after a restart."""
