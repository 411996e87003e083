"""Readers and writers for Parquet folders and relational databases."""
