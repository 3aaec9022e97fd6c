"""Parquet table and warehouse storage on any file system that Spark supports."""
