"""Parse the cells of one XLSX file within a task. See ``workbooks`` for the Spark transforms."""

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Callable, Iterator
from functools import cache
from string import digits
from xml.etree import ElementTree
from xml.parsers import expat

# Single-character cell type codes.
TEXT, NUMBER, BOOLEAN, BLANK = "t", "n", "b", " "

# Exceptions raised by a corrupt file: an invalid archive, malformed XML or inconsistent parts.
CORRUPT_WORKBOOK_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    EOFError,
    OSError,
    RuntimeError,
    ElementTree.ParseError,
    expat.ExpatError,
    LookupError,
    ValueError,
)

SheetRow = tuple[int, str, list[str | None]]

_ESCAPED_CHARACTER = re.compile(r"_x((?![Dd][89A-Fa-f])[0-9A-Fa-f]{4})_")


def read_sheets(
    content: bytes, sheet_filter: Callable[[int, str], bool]
) -> Iterator[tuple[str, Iterator[SheetRow]]]:
    """Yield each sheet's name and non-empty rows in workbook order; raise on corrupt data.

    Each row is (row number, cell type codes, raw values). Consume a sheet's rows before advancing
    to the next sheet. Sheets excluded by ``sheet_filter`` are only checked for corruption.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        workbook_part = dict(_read_relationships(archive, "").values())[
            "officeDocument"
        ]
        relationships = _read_relationships(archive, workbook_part)
        shared_strings = [
            _extract_text(item)
            for rel_type, part in relationships.values()
            if rel_type == "sharedStrings"
            for item in _iter_elements(archive, part, "si")
        ]
        for sheet_index, sheet in enumerate(
            _iter_elements(archive, workbook_part, "sheet")
        ):
            name = _unescape(sheet.attrib["name"])
            (rel_id,) = (value for key, value in sheet.items() if key.endswith("}id"))
            _, part = relationships[rel_id]
            if sheet_filter(sheet_index, name):
                yield name, _rows(archive, part, shared_strings)
            else:
                expat.ParserCreate().ParseFile(archive.open(part))
                yield name, iter(())


def _iter_elements(
    archive: zipfile.ZipFile, part: str, tag: str
) -> Iterator[ElementTree.Element]:
    suffix = "}" + tag
    for _, element in ElementTree.iterparse(archive.open(part)):
        if element.tag.endswith(suffix):
            yield element
            element.clear()


def _read_relationships(
    archive: zipfile.ZipFile, part: str
) -> dict[str, tuple[str, str]]:
    """Map each of a part's relationship IDs to its type and target part."""
    directory, name = posixpath.split(part)
    rels_path = posixpath.join(directory, "_rels", f"{name}.rels")
    return {
        rel.attrib["Id"]: (
            posixpath.basename(rel.attrib["Type"]),
            posixpath.normpath(posixpath.join(directory, rel.attrib["Target"])).lstrip(
                "/"
            ),
        )
        for rel in _iter_elements(archive, rels_path, "Relationship")
    }


def _rows(
    archive: zipfile.ZipFile, part: str, shared_strings: list[str]
) -> Iterator[SheetRow]:
    get_col_index = cache(_column_letters_to_index)
    row_no = 0
    for row in _iter_elements(archive, part, "row"):
        row_no = int(row.get("r", row_no + 1))
        type_codes, values, col_index = [], [], -1
        for cell in row:
            address = cell.get("r")
            col_index = (
                get_col_index(address.rstrip(digits)) if address else col_index + 1
            )
            type_code, text = _parse_cell(cell, shared_strings)
            if text:
                while len(values) <= col_index:
                    type_codes.append(BLANK)
                    values.append(None)
                type_codes[col_index], values[col_index] = type_code, text
        if values:
            yield row_no, "".join(type_codes), values


def _parse_cell(
    cell: ElementTree.Element, shared_strings: list[str]
) -> tuple[str, str | None]:
    xlsx_type = cell.get("t", "n")
    for child in cell:
        if child.tag.endswith("}is"):
            return TEXT, _extract_text(child)
        if child.tag.endswith("}v") and child.text:
            if xlsx_type == "s":
                return TEXT, shared_strings[int(child.text)]
            if xlsx_type in ("str", "d"):
                return TEXT, _unescape(child.text)
            return {"n": NUMBER, "b": BOOLEAN}.get(xlsx_type, BLANK), child.text
    return BLANK, None


def _extract_text(element: ElementTree.Element) -> str:
    """Concatenate plain text and rich text runs, skipping phonetic hints."""
    text = ""
    for child in element:
        if child.tag.endswith("}t"):
            text += _unescape(child.text or "")
        elif child.tag.endswith("}r"):
            text += _extract_text(child)
    return text


def _unescape(text: str) -> str:
    if "_x" not in text:
        return text
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)


def _column_letters_to_index(letters: str) -> int:
    if not re.fullmatch("[A-Z]{1,3}", letters):
        raise ValueError(f"invalid column {letters!r}")
    position = 0
    for letter in letters:
        position = position * 26 + ord(letter) - ord("A") + 1
    return position - 1
