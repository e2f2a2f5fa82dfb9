"""Readers and writers: the Parquet tables, zipped CSV archives, index pages."""
