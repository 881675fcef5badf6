"""Read folders of CSV files with headers. Large files are split, so there is no file size limit."""

import codecs
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, DoubleType, LongType, StructType

from tallymill.errors import EncodingError
from tallymill.functions.columns import Schema, as_schema, column, require_columns
from tallymill.functions.csv_lines import header_indexes, split_csv_line
from tallymill.functions.parsing import (
    inferred_schema,
    inferred_type,
    null_tokens_as_null,
    parse_as,
)
from tallymill.functions.text import LATIN_1, UTF_8
from tallymill.operators.joins import lookup_join
from tallymill.sources.csv_deliveries import CsvDeliveries, collect_header_names
from tallymill.sources.deliveries import FILE_ID, read_deliveries
from tallymill.sources.lines import FILE_ORDER, TextFiles
from tallymill.staging import collect_or_stage

_FILE_COL = "_file"
# Maps Python's canonical name for each supported encoding to its Spark charset name.
_CHARSETS = {"utf-8": "UTF-8", "iso8859-1": "ISO-8859-1"}
NUMBER_TYPES = (LongType(), DoubleType())


def read_csv(
    spark: SparkSession,
    path: str,
    schema: Schema | None = None,
    *,
    columns: Sequence[str] | None = None,
    null_markers: Iterable[str] = (),
    encoding: str = "utf-8",
    check_encoding: bool = True,
    skip_rows: int = 0,
    head: int | None = None,
    multiline: bool = False,
    line_end: str | None = None,
    file_column: str | None = None,
    in_schema_order: bool = False,
    inferable: Sequence[DataType] = (*NUMBER_TYPES, BooleanType()),
) -> DataFrame:
    """Read a CSV file or folder into a typed DataFrame.

    Columns are resolved by name against each file's header. A value is null if the column is
    missing from the file, the line has too few fields, the value cannot be parsed as its type, or
    it matches a default null token or one of ``null_markers``. Strings are not trimmed; blank lines
    and extra fields are ignored. An error is raised if the path does not exist, a column is missing
    from every file, or a file has none of the columns.

    Args:
        schema: Column names and types. If omitted, all columns are read and their types are
            inferred from all records, which requires an extra scan; dates remain strings.
        columns: The columns to return; the others are not converted.
        encoding: UTF-8 or Latin-1, or any of their standard aliases.
        check_encoding: Scan UTF-8 files in full during header detection and raise
            ``EncodingError`` for invalid bytes, which Spark would silently replace.
        skip_rows: The number of lines before the header in each file, including empty lines.
        head: The maximum number of records to return from the start of each file.
        multiline: Allow line breaks within quoted fields. Each file is then read by a single task.
        line_end: A custom line separator. By default, LF, CRLF and CR are all accepted.
        file_column: If set, prepend a column with this name containing the source file name.
        in_schema_order: Assume every file has exactly the schema's columns, in order, and is
            correctly encoded. This skips the header detection scan.
        inferable: Candidate types for inference, tried in order before falling back to string.
    """
    path = str(path)
    charset = _resolve_charset(encoding)
    markers = tuple(null_markers)
    needs_line_order = skip_rows > 0 or head is not None
    if needs_line_order and multiline:
        raise ValueError("skip_rows and head need one record per line")
    declared_schema = None if schema is None else as_schema(schema)
    schema_cols = declared_schema.names if declared_schema else []
    if declared_schema:
        require_columns(schema_cols, columns or [])

    if multiline:
        fields_df = _read_whole_file_fields(
            spark, path, charset, schema_cols, list(columns or schema_cols)
        )
    else:
        files = TextFiles(spark, path, charset, line_end, skip_rows)
        if declared_schema and in_schema_order:
            headers = _Headers(schema_cols, schema_cols, ",".join(schema_cols))
        else:
            headers = _find_headers(files, schema_cols, check_encoding)
        lines_df = (
            _limit_records_per_file(files, head)
            if needs_line_order
            else files.records(headers.usual_line)
        )
        fields_df = headers.fields_of(
            lines_df, list(columns or schema_cols or headers.names)
        )
    selected_cols = fields_df.columns[1:]
    strings_df = fields_df.withColumns(
        {n: null_tokens_as_null(column(n), markers) for n in selected_cols}
    )
    resolved_schema = declared_schema or _infer_schema(
        strings_df, selected_cols, inferable
    )
    file_name_cols = [F.col(_FILE_COL).alias(file_column)] if file_column else []
    typed_cols = [
        parse_as(column(name), resolved_schema[name].dataType).alias(name)
        for name in selected_cols
    ]
    return strings_df.select(*file_name_cols, *typed_cols)


def _resolve_charset(encoding: str) -> str:
    name = codecs.lookup(encoding).name
    if name not in _CHARSETS:
        raise ValueError(f"unsupported encoding {encoding!r}; use UTF-8 or Latin-1")
    return _CHARSETS[name]


@dataclass(frozen=True)
class _Headers:
    """All column ``names``, the most common header (``usual``), and any ``others`` by file path."""

    names: list[str]
    usual: list[str]
    usual_line: str
    others: DataFrame | None = None

    def fields_of(self, lines_df: DataFrame, selected_cols: list[str]) -> DataFrame:
        """Return the file name and the selected fields of each line as strings."""
        require_columns(self.names, selected_cols)
        field_indexes = header_indexes(F.lit(self.usual), selected_cols)
        max_fields = (
            None if self.others else max(map(self.usual.index, selected_cols)) + 1
        )
        if self.others:
            indexes_df = self.others.select(
                "path", header_indexes(F.col("header"), selected_cols).alias("places")
            )
            lines_df = lookup_join(lines_df, indexes_df, "path", stored=True)
            field_indexes = F.coalesce("places", field_indexes)
        return lines_df.withColumn(
            "fields", split_csv_line(F.col("line"), max_fields)
        ).select(
            F.col("file_name").alias(_FILE_COL),
            *(
                F.get("fields", field_indexes[i]).alias(name)
                for i, name in enumerate(selected_cols)
            ),
        )


def _find_headers(
    files: TextFiles, schema_cols: list[str], check_encoding: bool
) -> _Headers:
    headers_df = files.headers(check_utf_8=check_encoding and files.charset == "UTF-8")
    headers_df = collect_or_stage(
        headers_df.withColumn("header", split_csv_line(F.col("line"))), "csv-headers"
    )
    if invalid_file := headers_df.filter(~F.col("is_valid")).first():
        raise EncodingError(
            f"{invalid_file.path} is not valid UTF-8; it may be Latin-1"
        )
    if schema_cols and (
        mismatched_file := headers_df.filter(
            ~F.arrays_overlap("header", F.lit(schema_cols))
        ).first()
    ):
        raise ValueError(
            f"{mismatched_file.path} has none of the columns {schema_cols}"
        )

    header_counts_df = headers_df.dropna().groupBy("line", "header").count()
    top_headers = header_counts_df.orderBy(F.desc("count"), "line").take(2)
    if not top_headers:
        if not schema_cols:
            raise ValueError(f"no header line in {files.path}")
        return _Headers(schema_cols, schema_cols, ",".join(schema_cols))
    line, header, _ = top_headers[0]
    if len(top_headers) == 1:
        return _Headers(list(dict.fromkeys(header)), header, line)
    names = list(
        dict.fromkeys([*header, *collect_header_names(headers_df.select("header"))])
    )
    return _Headers(names, header, line, headers_df.filter(F.col("line") != line))


def _limit_records_per_file(files: TextFiles, head: int | None) -> DataFrame:
    records_df = files.records_in_order()
    if head is None:
        return records_df
    record_no = F.row_number().over(Window.partitionBy("path").orderBy(*FILE_ORDER))
    return records_df.withColumn("record_no", record_no).filter(
        F.col("record_no") <= head
    )


def _read_whole_file_fields(
    spark: SparkSession,
    path: str,
    charset: str,
    schema_cols: list[str],
    selected_cols: list[str],
) -> DataFrame:
    encoding = UTF_8 if charset == "UTF-8" else LATIN_1
    files = CsvDeliveries(read_deliveries(spark, path), encoding, multiline=True)
    names = files.column_names()
    if (
        rejected_file := files.rejects(schema_cols or names)
        .filter(F.col("reason") != "empty")
        .first()
    ):
        error_cls = EncodingError if rejected_file.reason == "encoding" else ValueError
        raise error_cls(
            f"{rejected_file[FILE_ID]} in {path} cannot be read: {rejected_file.reason}"
        )
    require_columns(names, selected_cols)
    selected_cols = selected_cols or names
    return (
        files.raw_fields(selected_cols)
        .toDF(_FILE_COL, "_record_no", *selected_cols)
        .drop("_record_no")
    )


def _infer_schema(
    strings_df: DataFrame, names: list[str], inferable: Sequence[DataType]
) -> StructType:
    column_types = strings_df.agg(
        *(inferred_type(column(name), inferable) for name in names)
    ).first()
    return inferred_schema(dict(zip(names, column_types)))
