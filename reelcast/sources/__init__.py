"""Reading and writing: named Parquet tables, CSV feeds and files, JSON documents, models."""
