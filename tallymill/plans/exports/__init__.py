"""Table exports to files, workbooks and databases."""
