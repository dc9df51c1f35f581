"""Readers and writers for raw tables: Parquet folders, CSV exports and JDBC."""
