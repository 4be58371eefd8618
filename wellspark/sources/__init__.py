"""I/O for Parquet tables, SQL databases, CSV and text files, and the survey service."""
