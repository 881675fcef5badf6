"""Stream rows into a single XLSX file within a task. See ``workbooks`` for the Spark logic."""

import zipfile
from collections.abc import Iterable, Iterator, Sequence
from io import TextIOWrapper
from itertools import chain, islice
from typing import BinaryIO, NamedTuple
from xml.sax.saxutils import quoteattr

# XLSX limits on rows per sheet and sheet name length.
MAX_SHEET_ROWS = 1_048_576
MAX_SHEET_NAME_LENGTH = 31

# Office Open XML namespaces and content types.
_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_DOCUMENT_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_NS = "http://schemas.openxmlformats.org/package/2006"
_CONTENT_TYPE = "application/vnd.openxmlformats-officedocument.spreadsheetml"
_RELATIONSHIPS_CONTENT_TYPE = "application/vnd.openxmlformats-package.relationships+xml"

# Rows arrive as serialized XML, with this character in place of the row number.
ROW_NUMBER_PLACEHOLDER = "\x00"


class SheetLayout(NamedTuple):
    """A sheet's name, header row XML and merged cell ranges."""

    name: str
    headers: Sequence[str]
    merged: Sequence[str] = ()


def write_workbook(
    stream: BinaryIO, sheets: Iterable[tuple[SheetLayout, Iterator[str]]], max_rows: int
) -> list[str]:
    """Write the sheets and return their names. ``Sales`` overflows to ``Sales (2)`` and so on."""
    sheet_names = []
    with zipfile.ZipFile(stream, "w", zipfile.ZIP_DEFLATED) as archive:
        for layout, rows in sheets:
            for page_number, page in enumerate(
                _paginate_rows(rows, max_rows - len(layout.headers)), start=1
            ):
                suffix = f" ({page_number})" if page_number > 1 else ""
                sheet_names.append(
                    layout.name[: MAX_SHEET_NAME_LENGTH - len(suffix)] + suffix
                )
                part = archive.open(f"xl/worksheets/sheet{len(sheet_names)}.xml", "w")
                with TextIOWrapper(part, "utf-8", newline="") as writer:
                    writer.writelines(_iter_sheet_xml(layout, page))
        for name, content in _build_index_parts(sheet_names).items():
            archive.writestr(name, content)
    return sheet_names


def column_letters(index: int) -> str:
    """Convert a 0-based column index to Excel column letters: A, B, ..., Z, AA and so on."""
    return (column_letters(index // 26 - 1) if index >= 26 else "") + chr(
        ord("A") + index % 26
    )


def _paginate_rows(rows: Iterator[str], size: int) -> Iterator[Iterator[str]]:
    yield islice(rows, size)
    for first_row in rows:
        yield chain([first_row], islice(rows, size - 1))


def _iter_sheet_xml(layout: SheetLayout, rows: Iterator[str]) -> Iterator[str]:
    yield f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>'
    for row_number, row in enumerate(chain(layout.headers, rows), start=1):
        yield row.replace(ROW_NUMBER_PLACEHOLDER, str(row_number))
    yield "</sheetData>"
    if layout.merged:
        merge_cells_xml = "".join(
            f'<mergeCell ref="{cell_range}"/>' for cell_range in layout.merged
        )
        yield f"<mergeCells>{merge_cells_xml}</mergeCells>"
    yield "</worksheet>"


def _build_index_parts(sheet_names: list[str]) -> dict[str, str]:
    """Build the workbook, relationship and content type parts that reference the sheets."""
    sheet_paths = [
        f"worksheets/sheet{sheet_id}.xml" for sheet_id in range(1, len(sheet_names) + 1)
    ]
    sheets_xml = "".join(
        f'<sheet name={quoteattr(name)} sheetId="{sheet_id}" r:id="rId{sheet_id}"/>'
        for sheet_id, name in enumerate(sheet_names, start=1)
    )
    overrides_xml = "".join(
        f'<Override PartName="/xl/{path}" ContentType="{_CONTENT_TYPE}.{part_type}+xml"/>'
        for path, part_type in [
            ("workbook.xml", "sheet.main"),
            *((path, "worksheet") for path in sheet_paths),
        ]
    )
    return {
        "[Content_Types].xml": (
            f'<Types xmlns="{_PACKAGE_NS}/content-types">'
            f'<Default Extension="rels" ContentType="{_RELATIONSHIPS_CONTENT_TYPE}"/>{overrides_xml}</Types>'
        ),
        "_rels/.rels": _build_relationships_xml("officeDocument", ["xl/workbook.xml"]),
        "xl/_rels/workbook.xml.rels": _build_relationships_xml(
            "worksheet", sheet_paths
        ),
        "xl/workbook.xml": (
            f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_DOCUMENT_RELATIONSHIPS_NS}">'
            f"<sheets>{sheets_xml}</sheets></workbook>"
        ),
    }


def _build_relationships_xml(rel_type: str, targets: list[str]) -> str:
    relationships_xml = "".join(
        f'<Relationship Id="rId{rel_id}" Type="{_DOCUMENT_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for rel_id, target in enumerate(targets, start=1)
    )
    return f'<Relationships xmlns="{_PACKAGE_NS}/relationships">{relationships_xml}</Relationships>'
