"""Read delivered CSV files that may differ in encoding, preamble and column order."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType

from tallymill.functions.columns import Schema, as_schema, bind, column
from tallymill.functions.csv_lines import (
    header_indexes,
    quote_csv_field,
    split_csv_line,
    split_csv_record,
    split_csv_records,
)
from tallymill.functions.missing import empty_as_null
from tallymill.functions.parsing import inferred_type, null_tokens_as_null, parse_as
from tallymill.functions.positions import row_number_in_partition
from tallymill.functions.text import (
    UTF_8,
    decode_text,
    non_ascii_count,
    split_lines,
    strip_byte_order_mark,
)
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


def ingest_csv(
    deliveries: DataFrame,
    schema: Schema,
    *,
    encoding: str = UTF_8,
    skip_rows: int = 0,
    multiline: bool = False,
    null_markers: Iterable[str] | None = (),
) -> IngestResult:
    """Ingest CSV files with the same encoding and preamble length. See ``CsvDeliveries``."""
    reader = CsvDeliveries(deliveries, encoding, skip_rows, multiline=multiline)
    return reader.ingest(schema, null_markers=null_markers)


def ingest_csv_exports(deliveries: DataFrame, schema: Schema) -> IngestResult:
    """Ingest ``write_csv`` output: quoted fields may span lines and only empty fields mean null."""
    return ingest_csv(deliveries, schema, multiline=True, null_markers=None)


def collect_header_names(headers_df: DataFrame) -> list[str]:
    """Return the distinct names in a column of header arrays, ordered by lowest position."""
    positions_df = headers_df.select(F.posexplode(headers_df[0]).alias("place", "name"))
    names_df = (
        positions_df.groupBy("name")
        .agg(F.min("place").alias("place"))
        .orderBy("place", "name")
    )
    names = [row.name for row in names_df.take(MAX_COLUMNS + 1)]
    if len(names) > MAX_COLUMNS:
        raise ValueError("the files do not share their header names")
    return names


class CsvDeliveries:
    """A reader for delivered CSV files with a header row.

    ``encoding`` and ``skip_rows`` (the number of lines before the header) each accept a constant
    for all files or a column of ``deliveries``. A file that fails to decode yields no records.
    Empty lines are skipped, and columns are resolved by header name.

    By default each line is a record, so an unmatched quote corrupts at most one field. With
    ``multiline``, quoted fields may span lines, and a file ending inside quotes yields no records.
    """

    def __init__(
        self,
        deliveries: DataFrame,
        encoding: str | Column = UTF_8,
        skip_rows: int | Column = 0,
        *,
        multiline: bool = False,
    ):
        self._split = split_csv_record if multiline else split_csv_line
        text = strip_byte_order_mark(F.col("_text"))
        lines = F.col("_lines")
        lines_expr = (
            F.array_remove(split_csv_records(text), "")
            if multiline
            else split_lines(text)
        )
        header_offset = F.greatest(F.lit(skip_rows), F.lit(0))
        self._files = (
            deliveries.withColumn("_text", decode_text(F.col(CONTENT), F.lit(encoding)))
            .withColumn("_lines", lines_expr)
            .select(
                FILE_ID,
                "_text",
                self._split(empty_as_null(F.get(lines, header_offset))).alias(
                    "_header"
                ),
                F.array_remove(
                    F.slice(lines, header_offset + 2, F.array_size(lines)), ""
                ).alias(RECORDS),
            )
        )

    def ingest(
        self,
        schema: Schema,
        *,
        null_markers: Iterable[str] | None = (),
        head: int | None = None,
    ) -> IngestResult:
        """Read ``file_id``, ``record_no`` and the schema's columns, parsed to their types.

        A value is null if it is missing, fails to parse, or matches a default null token or one of
        ``null_markers``. If ``null_markers`` is None, tokens such as ``NA`` are treated as ordinary
        strings. ``head`` limits the number of records read from each file.
        """
        schema = as_schema(schema)
        raw_cols = {name: column(name) for name in schema.names}
        if null_markers is not None:
            markers = tuple(null_markers)
            raw_cols = {
                name: null_tokens_as_null(raw_col, markers)
                for name, raw_col in raw_cols.items()
            }
        typed_cols = {
            field.name: parse_as(raw_cols[field.name], field.dataType)
            for field in schema
        }
        records_df = self.raw_fields(schema.names, head=head).withColumns(typed_cols)
        return IngestResult(records_df, self.rejects(schema.names))

    def raw_fields(self, names: Sequence[str], *, head: int | None = None) -> DataFrame:
        """Read the named columns as unquoted strings. Only empty and missing fields are null.

        A file whose header contains none of the names yields no rows.
        """
        lines = F.col(RECORDS) if head is None else F.slice(RECORDS, 1, head)
        files_df = self._files.select(
            FILE_ID,
            header_indexes(F.col("_header"), names).alias("_places"),
            F.when(_header_contains_any(names), lines).alias(RECORDS),
        )
        fields = [
            empty_as_null(F.get("_fields", F.col("_places")[index])).alias(name)
            for index, name in enumerate(names)
        ]
        return self._with_fields(explode_records(files_df)).select(
            FILE_ID, "record_no", *fields
        )

    def column_names(self) -> list[str]:
        """Return the distinct column names across all file headers."""
        return collect_header_names(self._files.select("_header"))

    def column_types(self) -> DataFrame:
        """Infer each column's type per file from all its values, and count missing values.

        The type is ``bigint``, ``double``, ``string``, or ``empty`` if there are no values.
        """
        exploded_header = F.posexplode("_header").alias("_place", "column_name")
        is_missing = F.col("record_no").isNotNull() & F.col("_value").isNull()
        return (
            self._with_fields(explode_records(self._files, keep_empty=True))
            .select(FILE_ID, "record_no", "_fields", exploded_header)
            .withColumn(
                "_value", null_tokens_as_null(F.get("_fields", F.col("_place")))
            )
            .groupBy(FILE_ID, "column_name")
            .agg(
                inferred_type(F.col("_value"), [LongType(), DoubleType()]).alias(
                    "inferred_type"
                ),
                F.count_if(is_missing).alias("missing_count"),
            )
        )

    def decoding_report(self) -> DataFrame:
        """Return each file's decoding status, record count and non-ASCII character count."""
        return self._files.select(
            FILE_ID,
            F.when(F.col("_text").isNull(), "encoding_error")
            .otherwise("ok")
            .alias("status"),
            F.array_size(RECORDS).cast("bigint").alias("record_count"),
            non_ascii_count(F.col("_text")).alias("non_ascii_chars"),
        )

    def rejects(self, names: Sequence[str] | None = None) -> DataFrame:
        """Return the files that fail to decode, with the rejection reason ``encoding``.

        Given the expected column ``names``, also reject files that end inside quotes
        (``cut_short``), have no header (``empty``) or match none of the names (``unknown_header``).
        """
        reason = F.when(F.col("_text").isNull(), "encoding")
        if names is not None:
            reason = (
                reason.when(F.col(RECORDS).isNull(), "cut_short")
                .when(F.col("_header").isNull(), "empty")
                .when(~_header_contains_any(names), "unknown_header")
            )
        return select_rejected_files(self._files, reason)

    def write_bundles(
        self, folder: str, header: Sequence[str], *, tagged: bool = False
    ) -> None:
        """Compact all records into a few large CSV files with one header, overwriting ``folder``.

        Listing and opening millions of small files would cost more than parsing them. Lines are
        copied verbatim unless their file's columns differ from ``header``; a file with no matching
        columns raises an error. Lines end in LF and start with ``file_id`` if ``tagged`` is set.
        """
        error_message = F.concat(
            F.lit(f"none of the columns {list(header)} in file "), FILE_ID
        )
        validated_records = F.when(
            ~_header_contains_any(header), F.raise_error(error_message)
        ).otherwise(F.col(RECORDS))
        file_header = F.col("_header")
        field_indexes = F.when(
            file_header != F.lit(list(header)), header_indexes(file_header, header)
        )
        files_df = self._files.select(
            FILE_ID, field_indexes.alias("_places"), validated_records.alias(RECORDS)
        )
        lines_df = files_df.withColumn(RECORD, F.explode(RECORDS)).withColumn(
            RECORD, self._rearranged()
        )
        # Spark's reader skips whitespace-only lines, so append an empty field to preserve them.
        line = F.when(F.col(RECORD).contains(","), F.col(RECORD))
        line = line.otherwise(F.concat(RECORD, F.lit(",")))
        if tagged:
            header = [FILE_ID, *header]
            line = F.concat_ws(",", quote_csv_field(F.col(FILE_ID)), line)

        header_line = F.concat_ws(
            ",", *(quote_csv_field(F.lit(name)) for name in header)
        )
        # Each task writes one file, so prepend the header to the first row of each partition.
        text_df = lines_df.select(
            F.concat_ws("\n", F.when(row_number_in_partition() == 1, header_line), line)
        )
        text_df.write.mode("overwrite").option("maxRecordsPerFile", 0).text(str(folder))

    def _rearranged(self) -> Column:
        """Reorder the record's fields by the indexes in ``_places``, unless it is null."""

        def reorder_fields(fields: Column) -> Column:
            quoted_fields = F.transform(
                "_places", lambda index: quote_csv_field(F.get(fields, index))
            )
            return F.array_join(quoted_fields, ",", "")

        reordered_record = bind(self._split(F.col(RECORD)), reorder_fields)
        return F.when(F.col("_places").isNull(), F.col(RECORD)).otherwise(
            reordered_record
        )

    def _with_fields(self, records_df: DataFrame) -> DataFrame:
        return records_df.withColumn("_fields", self._split(F.col(RECORD)))


def _header_contains_any(names: Sequence[str]) -> Column:
    return F.arrays_overlap("_header", F.lit(list(names)))
