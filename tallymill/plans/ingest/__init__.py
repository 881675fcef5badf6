"""Ingestion queries for CSV, JSON and workbook source files."""
