"""Readers and writers: CSV folders, Parquet, catalog tables and relational databases."""
