"""Readers and writers: Parquet tables, CSV files, landing areas and JDBC."""
