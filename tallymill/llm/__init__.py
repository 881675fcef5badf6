"""Operators that turn a raw text corpus into training data for language models.

A corpus is a DataFrame with an integer ``doc_id`` column and a ``text`` column. Unless an operator
documents otherwise:

- null text is treated as an empty string, and text is never truncated;
- a null ``doc_id`` is passed through, and a duplicate row counts as a separate document;
- empty input produces an empty result with the usual schema;
- extra columns are allowed under any name. Operators that pass through their input columns
  overwrite any that share a name with an output column.

Intermediate tables are written to the shared ``spark.checkpoint.dir`` directory, so losing an
executor only requires rerunning its own tasks. Nothing else in the library depends on this package.
"""
