"""Readers and writers: Parquet tables, CSV, directory trees, listing pages, hosts, ZIP and SPSS."""
