"""Readers and writers for Parquet, CSV files, CSV string columns and relational databases."""
