"""Read JSON record arrays, API envelopes and JSON Lines."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType, StructType, VariantType

from tallymill.functions.columns import (
    Schema,
    as_schema,
    with_optimizer_barrier,
    columns,
)
from tallymill.functions.json_repair import repair_json
from tallymill.functions.json_values import (
    json_envelope,
    json_kind,
    json_records,
    json_value,
    to_variant_schema,
    may_be_rounded,
)
from tallymill.functions.parsing import EMPTY_TYPE
from tallymill.operators.joins import global_aggregate
from tallymill.sources.deliveries import (
    CONTENT,
    FILE_ID,
    MAX_COLUMNS,
    RECORD,
    RECORDS,
    IngestResult,
    explode_records,
    select_rejected_files,
)
from tallymill.staging import collect_or_stage, stage

_PARSED_COL = "_parsed"
# An empty schema makes the parser validate records without materializing their fields.
_EMPTY_STRUCT = StructType()
# Maps inferred types that are not valid Spark type names to the Spark types used to store them.
_STORAGE_TYPES = {EMPTY_TYPE: "double", "struct": "variant", "array": "variant"}


def read_json(
    spark: SparkSession, path: str, schema: Schema | None = None, *, lines: bool = True
) -> DataFrame:
    """Read trusted JSON files: one record per line, or else one array of records per file.

    A malformed record is an error. Use ``ingest_json_arrays`` for files that may be damaged.
    """
    return spark.read.json(str(path), schema, multiLine=not lines, mode="FAILFAST")


def ingest_json_arrays(deliveries_df: DataFrame, schema: Schema) -> IngestResult:
    """Parse one JSON array per file into rows with ``file_id`` and the schema's columns.

    Unknown fields are ignored; missing fields and type mismatches become null. A file that is not a
    valid array is rejected with reason ``json``, including any records before the parse error.
    """
    schema = as_schema(schema)
    parsed_df = _parse(
        deliveries_df, partial(json_records, record=to_variant_schema(schema))
    )
    records_df = explode_records(parsed_df.toDF(FILE_ID, RECORDS)).select(
        FILE_ID, *_extract_typed_columns(schema)
    )
    return IngestResult(
        records_df,
        _select_malformed_files(
            _parse(deliveries_df, partial(json_records, record=_EMPTY_STRUCT))
        ),
    )


def ingest_envelopes(
    deliveries_df: DataFrame,
    schema: Schema,
    *,
    data: str = "data",
    copied: Sequence[str] = ("status",),
) -> IngestResult:
    """Parse JSON envelopes that wrap a record array, such as ``{"status": ..., "data": [...]}``.

    Each element becomes a row with ``file_id``, ``record_no``, the schema's columns and the
    ``copied`` envelope fields as strings. A payload that is not a valid object is rejected with
    reason ``json``; a valid object without a record array is treated as empty.
    """
    schema = as_schema(schema)
    parse_envelope = partial(json_envelope, data=data, others=copied)
    parsed_df = _parse(
        deliveries_df, partial(parse_envelope, record=to_variant_schema(schema)), data
    )
    flattened_df = parsed_df.select(FILE_ID, f"{_PARSED_COL}.*").toDF(
        FILE_ID, RECORDS, *copied
    )
    records_df = explode_records(flattened_df).select(
        FILE_ID, "record_no", *_extract_typed_columns(schema), *columns(copied)
    )
    validation_df = _parse(
        deliveries_df, partial(parse_envelope, record=_EMPTY_STRUCT), data
    )
    return IngestResult(records_df, _select_malformed_files(validation_df))


@dataclass(frozen=True)
class InferredIngestResult(IngestResult):
    """An ingest result whose ``column_types`` describes the inferred schema of ``records``."""

    column_types: DataFrame


def infer_json_arrays(deliveries_df: DataFrame) -> InferredIngestResult:
    """Parse JSON record arrays using a single schema inferred from all valid files.

    Each record field becomes a column. Duplicate keys keep their last value, and non-object
    elements are skipped. ``column_types`` contains ``column_name``, ``inferred_type``,
    ``value_count`` and ``missing_count``. Mixed-type columns are inferred as ``string`` unless all
    values are numeric. ``struct`` and ``array`` columns are read as variants.
    """
    record_type = MapType(StringType(), VariantType())
    parsed_df = stage(
        _parse(deliveries_df, partial(json_records, record=record_type)), "json-records"
    )
    keys = F.map_keys(RECORD)

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return ~F.array_contains(F.slice(keys, index + 2, F.size(keys)), entry["key"])

    deduplicated_fields = F.map_from_entries(
        F.filter(F.map_entries(RECORD), is_last_occurrence)
    )
    elements_df = explode_records(parsed_df.toDF(FILE_ID, RECORDS))
    records_df = elements_df.filter(F.col(RECORD).isNotNull()).select(
        deduplicated_fields.alias(RECORD)
    )
    column_types_df = collect_or_stage(_infer_column_types(records_df), "json-columns")

    type_rows = column_types_df.orderBy("column_name").take(MAX_COLUMNS + 1)
    if len(type_rows) > MAX_COLUMNS:
        raise ValueError(
            "the records do not share their member names; declare a schema"
        )
    typed_cols = [
        F.col(RECORD)[name]
        .try_cast(_STORAGE_TYPES.get(type_name, type_name))
        .alias(name)
        for name, type_name, *_ in type_rows
    ]
    return InferredIngestResult(
        records_df.select(typed_cols),
        _select_malformed_files(parsed_df),
        column_types_df,
    )


def _infer_column_types(records_df: DataFrame) -> DataFrame:
    observed_types = F.col("kinds")
    value_count = F.col("value_count")
    common_type = (
        F.when(value_count == 0, EMPTY_TYPE)
        .when(F.size(observed_types) == 1, observed_types[0])
        .when(F.sort_array(observed_types) == F.lit(["bigint", "double"]), "double")
        .otherwise("string")
    )
    missing_count = (global_aggregate(records_df, F.count("*")) - value_count).alias(
        "missing_count"
    )
    return (
        records_df.select(F.explode(RECORD).alias("column_name", "value"))
        .withColumn("kind", json_kind(F.col("value")))
        .groupBy("column_name")
        .agg(F.collect_set("kind").alias("kinds"), F.count("kind").alias("value_count"))
        .select(
            "column_name",
            common_type.alias("inferred_type"),
            value_count,
            missing_count,
        )
    )


def _parse(
    deliveries_df: DataFrame,
    parse_fn: Callable[[Column], Column],
    data: str | None = None,
) -> DataFrame:
    """Return each file's ID and ``parse_fn`` result. Only unparsed files are repaired in Python."""

    @F.arrow_udf("string")
    def repair_json_udf(json_strings: pa.Array) -> pa.Array:
        results = [
            text and repair_json(text, data) for text in json_strings.to_pylist()
        ]
        return pa.array(results, pa.string())

    text = F.try_validate_utf8(F.col(CONTENT).cast("string"))
    parsed = F.col(_PARSED_COL)
    return (
        deliveries_df.withColumn(
            _PARSED_COL,
            with_optimizer_barrier(F.when(~may_be_rounded(text), parse_fn(text))),
        )
        .withColumn("_repaired", repair_json_udf(F.when(parsed.isNull(), text)))
        .select(
            FILE_ID, F.coalesce(parsed, parse_fn(F.col("_repaired"))).alias(_PARSED_COL)
        )
    )


def _extract_typed_columns(schema: StructType) -> list[Column]:
    record = F.col(RECORD)
    return [
        json_value(record[field.name], field.dataType).alias(field.name)
        for field in schema
    ]


def _select_malformed_files(parsed_df: DataFrame) -> DataFrame:
    return select_rejected_files(parsed_df, F.when(F.col(_PARSED_COL).isNull(), "json"))
