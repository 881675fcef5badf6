"""Queries for profiling, cleaning, reshaping and aggregating tables."""
