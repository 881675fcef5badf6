"""Column expressions shared by the corpus operators."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text"), F.lit(""))


def split_words(text: Column) -> Column:
    """Split ``text`` on ASCII whitespace. Equivalent to matching ``WORD``, at half the cost."""
    for char in WHITESPACE[1:]:
        text = F.replace(text, F.lit(char), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def indexes(count: Column) -> Column:
    """Return the array ``0 .. count - 1``, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often a lambda references it."""
    return F.transform(F.array(value), body)[0]


def constant(value: object, data_type: str) -> Column:
    """Build a single literal from nested lists and dicts, avoiding a JVM call per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)
