"""Write one XLSX workbook per group on the executors.

Spark serializes each row to XML before the shuffle, then partitions the rows by workbook and sorts
them. Each task only fills in the row numbers and streams the rows to the file.
"""

import hashlib
import json
import logging
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, NumericType, StringType, StructType

from tallymill.functions.columns import (
    Names,
    as_names,
    column,
    columns,
    require_columns,
)
from tallymill.functions.missing import empty_as_null, finite, is_floating
from tallymill.functions.positions import row_block_id
from tallymill.operators.joins import lookup_join
from tallymill.sinks.task_files import TaskFolder
from tallymill.sinks.xlsx_package import (
    MAX_SHEET_ROWS,
    MAX_SHEET_NAME_LENGTH,
    ROW_NUMBER_PLACEHOLDER,
    SheetLayout,
    column_letters,
    write_workbook,
)
from tallymill.sources.deliveries import FILE_ID, read_deliveries
from tallymill.sources.literal import create_literal_table
from tallymill.sources.workbooks import Workbooks
from tallymill.sources.xlsx_cells import BOOLEAN, NUMBER
from tallymill.storage import get_qualified_uri, join_path, make_dirs

log = logging.getLogger(__name__)

_SUBFOLDER = "xlsx"
# Characters that are invalid in XML, and those that must be escaped as entities.
_INVALID_XML_CHAR_PATTERN = r"[\x00-\x08\x0b\x0c\x0e-\x1f\ufffe\uffff]"
_XML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", "\r": "&#13;"}
_SHEET_NAME_PATTERN = re.compile(
    rf"[^\x00-\x1f\[\]:*?/\\]{{1,{MAX_SHEET_NAME_LENGTH}}}"
)


@dataclass(frozen=True)
class WrittenWorkbooks:
    """The output ``folder`` and a ``manifest`` of ``file_id``, ``tabs`` and the group keys."""

    folder: str
    manifest: DataFrame

    def open(self) -> Workbooks:
        """Read the workbooks back."""
        return Workbooks.open(
            read_deliveries(self.manifest.sparkSession, self.folder, "*.xlsx")
        )

    def with_keys(self, records_df: DataFrame) -> DataFrame:
        """Join the manifest's group keys onto records read from the workbooks."""
        return lookup_join(records_df, self.manifest.drop("tabs"), FILE_ID, stored=True)


def write_workbooks(
    sheets: Mapping[str, DataFrame],
    folder: str,
    by: Names,
    order: Names = (),
    *,
    max_sheet_rows: int = MAX_SHEET_ROWS,
) -> WrittenWorkbooks:
    """Overwrite ``folder`` with a Parquet manifest and one workbook per group in ``<folder>/xlsx``.

    ``sheets`` maps sheet names to DataFrames containing the ``by`` and ``order`` columns. All
    columns except ``by`` are written. A struct column becomes a merged header above its fields.

    File names depend only on the group keys, so a retried task overwrites its own files.
    Rows beyond a sheet's limit continue on overflow sheets, which are listed in the manifest.
    A warning reports the number of affected workbooks.
    """
    keys, order = as_names(by), as_names(order)
    layouts, sheet_dfs = [], []
    for sheet_index, (name, df) in enumerate(sheets.items()):
        require_columns(df.columns, [*keys, *order])
        layout, row_xml = _build_sheet_layout(name, df.drop(*keys))
        layouts.append(layout)
        fields = (
            F.struct(columns(keys)),
            F.lit(sheet_index),
            F.struct(columns(order)),
            row_xml,
        )
        sheet_dfs.append(df.select(*fields).toDF("group", "tab_no", "order", "xml"))

    partitioned_df = reduce(DataFrame.union, sheet_dfs).repartition("group")
    sorted_df = partitioned_df.sortWithinPartitions("group", "tab_no", "order")
    return _write_sorted_rows(sorted_df, layouts, folder, max_sheet_rows)


def write_workbook_parts(df: DataFrame, folder: str, sheet: str) -> DataFrame:
    """Overwrite ``folder`` with workbooks of at most 65,536 rows each and read them back.

    No shuffle is needed. ``df`` should be read from files so that row order is deterministic
    across task attempts.
    """
    layout, row_xml = _build_sheet_layout(sheet, df)
    part_key = F.struct(row_block_id(log2_rows=16).alias("part"))
    xml_df = df.select(part_key, F.lit(0), row_xml).toDF("group", "tab_no", "xml")
    return (
        _write_sorted_rows(xml_df, [layout], folder, MAX_SHEET_ROWS)
        .open()
        .values(df.schema)
    )


def _write_sorted_rows(
    rows: DataFrame, forms: list[SheetLayout], folder: str, max_rows: int
) -> WrittenWorkbooks:
    """Write ``xml`` rows that are already sorted by ``group`` and ``tab_no`` within partitions."""
    spark = rows.sparkSession
    write_partition = partial(
        _write_groups,
        uri=get_qualified_uri(spark, folder),
        forms=forms,
        max_rows=max_rows,
    )
    manifest_df = (
        rows.select(F.to_json("group").alias("group"), "tab_no", "xml")
        .mapInArrow(
            write_partition, f"{FILE_ID} string, tabs array<string>, group string"
        )
        .withColumn("group", F.from_json("group", rows.schema["group"].dataType))
        .select(FILE_ID, "tabs", "group.*")
    )
    # Spark clears the directory before starting the tasks that write the workbooks into it.
    manifest_df.write.parquet(str(folder), mode="overwrite")

    workbook_dir = join_path(folder, _SUBFOLDER)
    make_dirs(spark, workbook_dir)
    saved_manifest_df = spark.read.schema(manifest_df.schema).parquet(
        str(folder), pathGlobFilter="*.parquet"
    )
    if overflow_count := saved_manifest_df.filter(F.size("tabs") > len(forms)).count():
        log.warning(
            "%d workbooks in %s continue a sheet on further tabs",
            overflow_count,
            workbook_dir,
        )
    return WrittenWorkbooks(workbook_dir, saved_manifest_df)


def _build_sheet_layout(name: str, df: DataFrame) -> tuple[SheetLayout, Column]:
    """Return the sheet layout for ``df`` and an expression that serializes each row to XML."""
    if not _SHEET_NAME_PATTERN.fullmatch(name):
        raise ValueError(f"{name!r} is not a valid sheet name")
    group_labels, column_labels, merged_ranges, values = [], [], [], []
    for field in df.schema:
        if isinstance(field.dataType, StructType):
            first_index = len(column_labels)
            last_index = len(column_labels) + len(field.dataType) - 1
            group_labels += [field.name] + [None] * (last_index - first_index)
            column_labels += field.dataType.names
            values += [
                (column(field.name)[subfield.name], subfield.dataType)
                for subfield in field.dataType
            ]
            if last_index > first_index:
                merged_ranges.append(
                    f"{column_letters(first_index)}1:{column_letters(last_index)}1"
                )
        else:
            group_labels.append(None)
            column_labels.append(field.name)
            values.append((column(field.name), field.dataType))

    headers = [
        _build_row_xml(
            [(F.lit(label).cast("string"), StringType()) for label in labels]
        )
        for labels in (
            [group_labels, column_labels] if any(group_labels) else [column_labels]
        )
    ]
    single_row_df = create_literal_table(df.sparkSession, [(1,)], "one int")
    return SheetLayout(
        name, tuple(single_row_df.select(headers).first()), merged_ranges
    ), _build_row_xml(values)


def _build_row_xml(values: list[tuple[Column, DataType]]) -> Column:
    cells = [
        _build_cell_xml(column_letters(index) + ROW_NUMBER_PLACEHOLDER, *value)
        for index, value in enumerate(values)
    ]
    return F.concat_ws(
        "", F.lit(f'<row r="{ROW_NUMBER_PLACEHOLDER}">'), *cells, F.lit("</row>")
    )


def _build_cell_xml(address: str, value: Column, data_type: DataType) -> Column:
    """Return a cell's XML, or null if the value is null, empty or non-finite."""
    if isinstance(data_type, (BooleanType, NumericType)):
        is_boolean = isinstance(data_type, BooleanType)
        cell_type, value = (
            (BOOLEAN, value.cast("int")) if is_boolean else (NUMBER, value)
        )
        text = (finite(value) if is_floating(data_type) else value).cast("string")
        return F.concat(
            F.lit(f'<c r="{address}" t="{cell_type}"><v>'), text, F.lit("</v></c>")
        )
    opening_tags = f'<c r="{address}" t="inlineStr"><is><t xml:space="preserve">'
    text = _escape_xml(empty_as_null(value.cast("string")))
    return F.concat(F.lit(opening_tags), text, F.lit("</t></is></c>"))


def _escape_xml(text: Column) -> Column:
    """Escape XML text. Invalid characters become ``_xHHHH_``, so that literal is escaped too."""

    def escape_invalid_char(char: Column) -> Column:
        escape_sequence = F.format_string("_x%04X_", F.ascii(char))
        return F.when(char.rlike(_INVALID_XML_CHAR_PATTERN), escape_sequence).otherwise(
            char
        )

    escaped = F.regexp_replace(text, "_(?=x[0-9A-Fa-f]{4})", "_x005F_")
    for char, entity in _XML_ENTITIES.items():
        escaped = F.replace(escaped, F.lit(char), F.lit(entity))
    fully_escaped = F.array_join(
        F.transform(F.split(escaped, ""), escape_invalid_char), ""
    )
    return F.when(text.rlike(_INVALID_XML_CHAR_PATTERN), fully_escaped).otherwise(
        escaped
    )


def _write_groups(
    batches: Iterator[pa.RecordBatch], uri: str, forms: list[SheetLayout], max_rows: int
) -> Iterator[pa.RecordBatch]:
    folder = TaskFolder(uri)
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for group, group_rows in groupby(rows, itemgetter(0)):
        file_name = _build_file_name(group)
        with folder.create(f"{_SUBFOLDER}/{file_name}") as stream:
            sheet_names = write_workbook(
                stream, _group_rows_by_sheet(group_rows, forms), max_rows
            )
        yield pa.record_batch(
            {FILE_ID: [file_name], "tabs": [sheet_names], "group": [group]}
        )


def _group_rows_by_sheet(
    rows: Iterator[tuple], forms: list[SheetLayout]
) -> Iterator[tuple]:
    """Split a workbook's sorted rows into one (layout, rows) pair per sheet, even if empty."""
    sheet_groups = groupby(rows, itemgetter(1))
    next_sheet_index, sheet_rows = next(sheet_groups)
    for sheet_index, layout in enumerate(forms):
        if sheet_index == next_sheet_index:
            yield layout, map(itemgetter(2), sheet_rows)
            next_sheet_index, sheet_rows = next(sheet_groups, (None, None))
        else:
            yield layout, iter(())


def _build_file_name(group: str) -> str:
    """Build a file name from the group keys, with a hash suffix to avoid collisions."""
    words = re.findall(r"[A-Za-z0-9]+", " ".join(map(str, json.loads(group).values())))
    digest = hashlib.sha256(group.encode()).hexdigest()[:24]
    return f"{'-'.join(words)[:60] or 'group'}-{digest}.xlsx"
