"""Writers for Parquet, CSV and JSON directories.

Each writer returns a DataFrame that reads its output back. It is lazy, so it is free unless used.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import islice
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.columns import Names, as_names, column, columns
from tallymill.functions.csv_lines import CSV_DIALECT
from tallymill.functions.missing import finite, is_floating
from tallymill.functions.positions import row_number_in_partition
from tallymill.session import run_concurrently
from tallymill.staging import stage

Result = TypeVar("Result")


def write_parquet(df: DataFrame, folder: str, **options: object) -> DataFrame:
    """Overwrite ``folder`` with one Parquet file per partition of ``df``."""
    df.write.options(**options).parquet(str(folder), mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(str(folder))


def write_csv(df: DataFrame, folder: str) -> DataFrame:
    """Overwrite ``folder`` with UTF-8 CSV files, each with a header row.

    Nulls and empty strings are both written as empty fields. All other strings are preserved,
    including line breaks.
    """
    df.write.options(**CSV_DIALECT).csv(str(folder), mode="overwrite", emptyValue="")
    reader = df.sparkSession.read.schema(df.schema).options(**CSV_DIALECT)
    return reader.csv(str(folder), multiLine=True, lineSep="\n", mode="FAILFAST")


def write_json(df: DataFrame, folder: str) -> DataFrame:
    """Overwrite ``folder`` with JSON Lines. NaN and infinity are not valid JSON and become null."""
    _nullify_non_finite(df).write.json(
        str(folder), mode="overwrite", ignoreNullFields=False
    )
    return df.sparkSession.read.json(str(folder), df.schema, mode="FAILFAST")


def write_json_arrays(
    df: DataFrame, folder: str, max_records: int = 100_000
) -> DataFrame:
    """Overwrite ``folder`` with one JSON array per file, each of up to ``max_records`` records."""
    record = F.to_json(F.struct(columns(df.columns)), {"ignoreNullFields": "false"})
    to_arrays = partial(_to_json_arrays, size=max_records)
    arrays_df = (
        _nullify_non_finite(df)
        .select(record.alias("value"))
        .mapInArrow(to_arrays, "value string")
    )
    arrays_df.write.mode("overwrite").option("maxRecordsPerFile", 1).text(str(folder))
    return df.sparkSession.read.json(
        str(folder), df.schema, multiLine=True, mode="FAILFAST"
    )


def write_json_envelopes(
    df: DataFrame, folder: str, by: Names, status: str = "success"
) -> DataFrame:
    """Write one JSON line per group with its keys, ``status`` and a ``data`` array of records.

    Records hold the non-key columns and are sorted by them. Each document is streamed from sorted
    rows and never held in memory, although a reader must load the whole line.
    """
    keys = as_names(by)
    data_cols = [name for name in df.columns if name not in keys]
    envelope = F.struct(*columns(keys), F.lit(status).alias("status"))
    record = F.struct(columns(data_cols))
    group_window = Window.partitionBy(columns(keys)).orderBy(columns(data_cols))
    fragments_df = _nullify_non_finite(df).select(
        F.when(
            F.row_number().over(group_window) == 1, _to_unclosed_json(envelope)
        ).alias("head"),
        _to_unclosed_json(record).alias("record"),
        F.lead(F.lit(True)).over(group_window).isNull().alias("is_last"),
    )
    # lineSep appends a brace to every row, which closes either the record or the document.
    newline = F.when(row_number_in_partition() > 1, "\n").otherwise("")
    prefix = F.coalesce(F.concat(newline, "head", F.lit(',"data":[')), F.lit(","))
    text_df = fragments_df.select(
        F.concat_ws("", prefix, "record", F.when(F.col("is_last"), "}]"))
    )
    text_df.write.mode("overwrite").option("maxRecordsPerFile", 0).text(
        str(folder), lineSep="}"
    )
    template_df = df.select(
        envelope.alias("head"), F.array(record).alias("data")
    ).select("head.*", "data")
    return df.sparkSession.read.json(str(folder), template_df.schema, mode="FAILFAST")


def write_to_all(
    df: DataFrame, writers: Sequence[Callable[[DataFrame], Result]]
) -> list[Result]:
    """Materialize ``df`` once, run the writers on it concurrently and return their results."""
    staged_df = stage(df, "fan-out")
    return run_concurrently(
        df.sparkSession, [partial(writer, staged_df) for writer in writers]
    )


def _nullify_non_finite(df: DataFrame) -> DataFrame:
    float_cols = [field.name for field in df.schema if is_floating(field.dataType)]
    return df.withColumns({name: finite(column(name)) for name in float_cols})


def _to_unclosed_json(struct: Column) -> Column:
    """Serialize a struct to JSON without its closing brace."""
    return F.regexp_replace(
        F.to_json(struct, {"ignoreNullFields": "false"}), r"\}\z", ""
    )


def _to_json_arrays(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    records = (record for batch in batches for record in batch["value"].to_pylist())
    while elements := ",\n".join(islice(records, size)):
        yield pa.record_batch({"value": [f"[\n{elements}\n]"]})
