"""Sinks for job results: Parquet tables with atomic commits, and file exports."""
