"""Readers for CSV, JSON, workbooks, Parquet and database tables."""
