"""Small synthetic corpora for testing the corpus operators."""

import random
import re
import string

import pyarrow as pa
from pyspark.sql import functions as F

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = "row_key _work position count copies size line kept fingerprint document nth ids".split()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_random_text(seed, num_words):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase + "éß", k=rng.randint(2, 8)))
        for _ in range(num_words)
    )


def make_corpus(spark, rows, partitions=2):
    """Build a DataFrame from ``(doc_id, text[, source])`` rows, plus conflicting and dotted columns."""
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    extra_columns = {name: F.lit("extra") for name in [*CONFLICTING_COLUMNS, "a.b"]}
    return spark.createDataFrame(table).coalesce(partitions).withColumns(extra_columns)


def make_edge_case_rows():
    """Return rows with nulls, empty, blank and very long texts, exact duplicates and a duplicate ID."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\x0b\x0c"),
        (None, make_random_text("nameless", 120)),
        (903, make_random_text("long", 60_000)),
        (904, make_random_text("repeated", 120)),
        (904, make_random_text("repeated", 120)),
        (905, make_random_text("one", 90)),
        (905, make_random_text("other", 90)),
        (-906, "ÀB 😀\N{NO-BREAK SPACE}x\x00y 日本語"),
    ]


def sort_rows(rows):
    return sorted(map(tuple, rows), key=repr)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def assert_no_python_udfs(df):
    assert not re.search("EvalPython|InPandas|InArrow", get_physical_plan(df))
