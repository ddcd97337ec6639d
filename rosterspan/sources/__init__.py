"""Readers for Parquet tables, relational databases and folders of documents."""
