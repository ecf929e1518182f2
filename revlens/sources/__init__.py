"""Readers and writers: Parquet tables, CSV exports, CSV reports and tables that grow by batches."""
