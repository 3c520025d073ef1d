"""Input sources: batch and streaming readers for Parquet tables and directories of raw files."""
