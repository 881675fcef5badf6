"""Read XLSX workbooks in parallel, one task per file.

A Python helper parses the cells. Header matching, type casting and reshaping use Spark
expressions. XLSX is not splittable, so each workbook is read in chunks by a single task.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegralType,
    LongType,
    NumericType,
    StructType,
)

from tallymill.functions.columns import Schema, as_schema, bind
from tallymill.functions.parsing import (
    EMPTY_TYPE,
    inferred_schema,
    is_whole_number,
    parse_as,
)
from tallymill.sources.deliveries import (
    CONTENT,
    FILE_ID,
    IngestResult,
    select_rejected_files,
    repartition_for_parsing,
)
from tallymill.sources.xlsx_cells import (
    BOOLEAN,
    CORRUPT_WORKBOOK_ERRORS,
    NUMBER,
    TEXT,
    read_sheets,
)
from tallymill.staging import stage

# A sheet is selected by its exact name or its zero-based index.
Sheet = str | int

# Inferred type of a column with more than one cell type (text, number, boolean).
MIXED_TYPE = "mixed"

# Each file produces chunks of sheet rows and a summary row, whose ``tabs`` is null if the file is
# unreadable. Every chunk includes its sheet's header rows, which avoids a join to look them up.
_CHUNK_SCHEMA = """
    tabs array<string>, sheet string, tab_no int, headers array<array<string>>,
    rows array<struct<row_no: bigint, kinds: string, texts: array<string>>>
"""
_ROWS_PER_CHUNK = 1_000
_HELD_BLOCKS = 250
_HEADER_ROW_NUMBERS = (1, 2)
# The XLSX column limit per sheet, and the epoch for Excel serial dates.
_MAX_COLUMNS = 16_384
_EXCEL_EPOCH = "1899-12-30"


def ingest_workbooks(
    deliveries: DataFrame, schema: Schema | None = None, *, sheet: Sheet | None = 0
) -> IngestResult:
    """Read one sheet of each workbook (the first by default), or all if ``sheet`` is None.

    If ``schema`` is omitted, column names and types are inferred from all cells.
    """
    workbooks = Workbooks.open(deliveries, None if sheet is None else [sheet]).staged()
    return workbooks.ingest(
        workbooks.infer_schema(sheet) if schema is None else schema, sheet
    )


@dataclass(frozen=True)
class Workbooks:
    """Parsed cell data for a set of workbooks."""

    blocks: DataFrame

    @classmethod
    def open(
        cls, deliveries: DataFrame, sheets: Sequence[Sheet] | None = None
    ) -> "Workbooks":
        """Parse the given sheets of each input file, or all sheets by default."""
        schema = StructType([deliveries.schema[FILE_ID], *as_schema(_CHUNK_SCHEMA)])
        parse_fn = partial(
            _parse_workbook_batches, sheets=sheets, schema=to_arrow_schema(schema)
        )
        files = repartition_for_parsing(deliveries.select(FILE_ID, CONTENT), FILE_ID)
        return cls(files.mapInArrow(parse_fn, schema))

    def staged(self) -> "Workbooks":
        """Materialize the cells so that multiple queries can reuse them without reparsing."""
        return Workbooks(stage(self.blocks, "workbook-cells"))

    def ingest(self, schema: Schema, sheet: Sheet | None = None) -> IngestResult:
        """Read one sheet or all sheets, using the first row as the header.

        Each non-empty data row produces ``file_id``, ``sheet``, ``row_no`` and the schema's
        columns. Cells that are missing, empty or do not match the column type become null.
        """
        records = self.values(schema, sheet, origin=(FILE_ID, "sheet", "row_no"))
        return IngestResult(records, self.rejects(sheet))

    def values(
        self, schema: Schema, sheet: Sheet | None = None, origin: Sequence[str] = ()
    ) -> DataFrame:
        """Read the same rows as ``ingest``, prepending only the ``origin`` metadata columns."""
        schema = as_schema(schema)
        positions = F.array(
            [F.array_position(F.col("headers")[0], name) for name in schema.names]
        )
        values = [
            _get_cell_value(F.col("places")[i], field.dataType).alias(field.name)
            for i, field in enumerate(schema)
        ]
        return self._rows(sheet, positions).select(*origin, *values)

    def ingest_crosstab(
        self,
        sheet: Sheet | None,
        label_col: str,
        layout: Mapping[str, Sequence[str]],
        cell_type: DataType,
    ) -> IngestResult:
        """Read one sheet or all sheets as a crosstab with labels in column A and two header rows.

        ``layout`` maps each upper header to the lower headers to select, regardless of position.
        Each data row produces ``file_id``, ``label_col`` and one struct per upper header.
        """
        pairs = [
            [upper, lower]
            for upper, subheaders in layout.items()
            for lower in subheaders
        ]
        positions = F.transform(
            F.lit(pairs), lambda pair: F.array_position(_get_header_pairs(), pair)
        )
        cells = F.transform(
            "places", lambda position: _get_cell_value(position, cell_type)
        )

        def build_group_struct(upper: str) -> Column:
            fields = [
                (i, lower) for i, (parent, lower) in enumerate(pairs) if parent == upper
            ]
            return F.struct(
                [F.col("_cells")[i].alias(lower) for i, lower in fields]
            ).alias(upper)

        records = (
            self._rows(sheet, positions, header_rows=2)
            .withColumn("_cells", cells)
            .select(
                FILE_ID,
                F.get("texts", 0).alias(label_col),
                *map(build_group_struct, layout),
            )
        )
        return IngestResult(records, self.rejects(sheet))

    def discover_crosstab(
        self, sheet: Sheet | None, cell_type: DataType
    ) -> IngestResult:
        """Unpivot a crosstab with labels in column A and two rows of arbitrary headers.

        Every column after A with a lower header is included. Each of its data cells produces
        ``file_id``, ``row_no``, ``column_no``, ``label``, ``upper``, ``lower`` and ``value``.
        """
        # Cell A1 is the label column's header, so exclude it from the forward fill.
        pairs = F.transform(
            _get_header_pairs(first=2), lambda pair, i: F.struct(i + 1, pair)
        )
        position, pair = F.col("column_no"), F.col("pair")
        cells = (
            self._rows(sheet, F.array(), header_rows=2, pairs=pairs)
            .select("*", F.inline("pairs").alias("column_no", "pair"))
            .where((position > 1) & pair[1].isNotNull())
            .select(
                FILE_ID,
                "row_no",
                position,
                F.get("texts", 0).alias("label"),
                pair[0].alias("upper"),
                pair[1].alias("lower"),
                _get_cell_value(position, cell_type).alias("value"),
            )
        )
        return IngestResult(cells, self.rejects(sheet))

    def column_types(self, sheet: Sheet | None = None) -> DataFrame:
        """Count cells by type for each column name and infer the column's data type.

        The type is ``string``, ``bigint``, ``double``, ``boolean``, ``empty`` or ``mixed``.
        ``column_no`` is the lowest one-based position at which the name appears.
        """
        # Keep the header row but ignore its values, so header-only sheets still report columns.
        position = F.when(F.col("row_no") > 1, F.col("_at") + 1)
        type_codes = {
            "text_cells": TEXT,
            "number_cells": NUMBER,
            "boolean_cells": BOOLEAN,
        }
        text_count, number_count, boolean_count = map(F.col, type_codes)
        non_empty_count = text_count + number_count + boolean_count
        inferred_type = (
            F.when(non_empty_count == 0, EMPTY_TYPE)
            .when(non_empty_count == text_count, "string")
            .when(non_empty_count == F.col("_whole_numbers"), "bigint")
            .when(non_empty_count == number_count, "double")
            .when(non_empty_count == boolean_count, "boolean")
            .otherwise(MIXED_TYPE)
        )
        return (
            self._rows(sheet, F.array(), header_rows=0)
            .select("*", F.posexplode(F.col("headers")[0]).alias("_at", "column_name"))
            .where(F.col("column_name").isNotNull())
            .groupBy("column_name")
            .agg(
                (F.min("_at") + 1).alias("column_no"),
                *(
                    F.count_if(_get_cell_type(position) == code).alias(name)
                    for name, code in type_codes.items()
                ),
                F.count(_get_cell_value(position, LongType())).alias("_whole_numbers"),
            )
            .select(
                "column_no",
                "column_name",
                inferred_type.alias("inferred_type"),
                *type_codes,
            )
        )

    def infer_schema(self, sheet: Sheet | None = None) -> StructType:
        """Infer a schema from ``column_types``; raise on mixed types or too many columns."""
        columns = (
            self.column_types(sheet)
            .orderBy("column_no", "column_name")
            .take(_MAX_COLUMNS + 1)
        )
        if len(columns) > _MAX_COLUMNS:
            raise ValueError(
                "the sheets do not share their header names; declare a schema"
            )
        mixed = [row.column_name for row in columns if row.inferred_type == MIXED_TYPE]
        if mixed:
            raise ValueError(
                f"the columns {mixed} hold several kinds of cells; declare a schema"
            )
        return inferred_schema({row.column_name: row.inferred_type for row in columns})

    def rejects(self, sheet: Sheet | None = None) -> DataFrame:
        """Return rejected files: ``workbook`` if unreadable, ``no_sheet`` if missing the sheet."""
        reason = F.when(F.col("tabs").isNull(), "workbook")
        if isinstance(sheet, str):
            reason = reason.when(~F.array_contains("tabs", sheet), "no_sheet")
        elif sheet is not None:
            reason = reason.when(F.get("tabs", sheet).isNull(), "no_sheet")
        return select_rejected_files(self.tabs(), reason)

    def tabs(self) -> DataFrame:
        """Return each ``file_id`` with its sheet names in ``tabs``, or null if it is unreadable."""
        return self.blocks.where(F.col("sheet").isNull()).select(FILE_ID, "tabs")

    def _rows(
        self,
        sheet: Sheet | None,
        positions: Column,
        header_rows: int = 1,
        **chunk_cols: Column,
    ) -> DataFrame:
        """Explode chunks into data rows, with column positions in ``places`` (0 if missing)."""
        chunks = self.blocks
        if sheet is not None:
            chunks = chunks.where(
                F.col("sheet" if isinstance(sheet, str) else "tab_no") == sheet
            )
        return (
            chunks.withColumns({"places": positions.cast("array<int>"), **chunk_cols})
            .select(
                FILE_ID, "sheet", "headers", "places", *chunk_cols, F.inline("rows")
            )
            .where(F.col("row_no") > header_rows)
        )


def _get_header_pairs(first: int = 1) -> Column:
    """Return each column's upper and lower header, forward-filling merged upper headers."""
    upper_row = F.col("headers")[0]
    lower_row = F.col("headers")[1]

    def build_pair(lower: Column, i: Column) -> Column:
        upper = F.try_element_at(
            F.array_compact(F.slice(upper_row, first, i + 2 - first)), F.lit(-1)
        )
        return F.array(upper, lower)

    return F.transform(lower_row, build_pair)


def _get_cell_type(position: Column) -> Column:
    return F.substr("kinds", position, F.lit(1))


def _get_cell_value(position: Column, data_type: DataType) -> Column:
    """Cast the cell at a one-based position to ``data_type``, returning null on a mismatch."""
    text = F.get("texts", position - 1)
    type_code = _get_cell_type(position)
    if isinstance(data_type, BooleanType):
        return F.when(type_code == BOOLEAN, text.try_cast("boolean"))
    if isinstance(data_type, IntegralType):
        # Integers may also be stored in decimal or scientific notation.
        number = text.try_cast("decimal(38,0)").try_cast(data_type)
        integer_value = F.when(bind(text, is_whole_number), number)
        return F.when(
            type_code == NUMBER, F.coalesce(text.try_cast(data_type), integer_value)
        )
    if isinstance(data_type, NumericType):
        return F.when(type_code == NUMBER, parse_as(text, data_type))
    value = F.when(type_code == TEXT, parse_as(text, data_type))
    if isinstance(data_type, DateType):
        days = text.try_cast("decimal(12,6)").cast("int")
        return value.when(type_code == NUMBER, F.date_add(F.lit(_EXCEL_EPOCH), days))
    return value


def _parse_workbook_batches(
    batches: Iterator[pa.RecordBatch], sheets: Sequence[Sheet] | None, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        for file_id, content in zip(batch[FILE_ID].to_pylist(), batch[CONTENT]):
            for chunk in _parse_workbook(content.as_py(), sheets):
                buffer.append({FILE_ID: file_id, **chunk})
                if len(buffer) == _HELD_BLOCKS:
                    yield pa.RecordBatch.from_pylist(buffer, schema)
                    buffer = []
    yield pa.RecordBatch.from_pylist(buffer, schema)


def _parse_workbook(content: bytes, sheets: Sequence[Sheet] | None) -> Iterable[dict]:
    """Return a file's chunks, or only its summary row if any part of it is corrupt.

    A workbook too large to buffer is parsed twice: once to validate it and once to emit its rows.
    """
    chunks = _iter_chunks(content, sheets)
    try:
        buffer = list(islice(chunks, _HELD_BLOCKS))
        overflow_count = sum(1 for _ in chunks)
    except CORRUPT_WORKBOOK_ERRORS:
        return [{"tabs": None}]
    return _iter_chunks(content, sheets) if overflow_count else buffer


def _iter_chunks(content: bytes, sheets: Sequence[Sheet] | None) -> Iterator[dict]:
    def is_selected(sheet_index: int, name: str) -> bool:
        return sheets is None or sheet_index in sheets or name in sheets

    sheet_names = []
    for name, rows in read_sheets(content, is_selected):
        header_rows = {}
        while chunk := list(islice(rows, _ROWS_PER_CHUNK)):
            header_rows |= {
                row_no: values
                for row_no, _, values in chunk
                if row_no in _HEADER_ROW_NUMBERS
            }
            headers = [header_rows.get(row_no, []) for row_no in _HEADER_ROW_NUMBERS]
            yield {
                "sheet": name,
                "tab_no": len(sheet_names),
                "headers": headers,
                "rows": chunk,
            }
        sheet_names.append(name)
    yield {"tabs": sheet_names}
