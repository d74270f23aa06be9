"""Readers and writers for the source database, Parquet datasets and data lake layers."""
