"""Readers of raw inputs (Parquet, CSV files, CSV text lines, run logs, listings) and the job's sinks."""
