"""Readers and writers: CSV exports, Parquet tables, the catalog and scratch space."""
