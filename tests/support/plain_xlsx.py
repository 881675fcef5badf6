"""Minimal XLSX writer and reader, used as an independent reference for testing the library."""

import io
import re
import zipfile
from xml.dom import minidom
from xml.sax.saxutils import escape, quoteattr

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
DOCUMENT_RELS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"


def make_workbook(sheets, *, shared=True):
    """Build XLSX bytes from a mapping of sheet names to lists of rows or raw row XML.

    Worksheet parts are numbered in reverse tab order to simulate reordered tabs.
    """
    shared_strings = {}
    parts = {}
    sheet_elements = []
    relationships = []
    for tab_index, (name, rows) in enumerate(sheets.items()):
        sheet_id = len(sheets) - tab_index
        rows_xml = (
            rows
            if isinstance(rows, str)
            else _build_rows_xml(rows, shared_strings if shared else None)
        )
        parts[f"xl/worksheets/sheet{sheet_id}.xml"] = (
            f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'
        )
        sheet_elements.append(
            f'<sheet name={quoteattr(name)} sheetId="{sheet_id}" r:id="s{sheet_id}"/>'
        )
        relationships.append(
            _build_relationship_xml(
                f"s{sheet_id}", "worksheet", f"worksheets/sheet{sheet_id}.xml"
            )
        )
    if shared_strings:
        items = "".join(f"<si>{_build_text_xml(text)}</si>" for text in shared_strings)
        parts["xl/sharedStrings.xml"] = f'<sst xmlns="{SPREADSHEET_NS}">{items}</sst>'
        relationships.append(
            _build_relationship_xml("texts", "sharedStrings", "/xl/sharedStrings.xml")
        )
    parts["xl/workbook.xml"] = (
        f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{DOCUMENT_RELS_NS}"><sheets>{"".join(sheet_elements)}</sheets></workbook>'
    )
    parts["xl/_rels/workbook.xml.rels"] = _build_relationships_xml(relationships)
    parts["_rels/.rels"] = _build_relationships_xml(
        [_build_relationship_xml("book", "officeDocument", "xl/workbook.xml")]
    )

    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def read_workbook(content):
    """Return ``{sheet: {row_no: {column letter: value}}}`` in tab order, or None for a corrupt ZIP."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
    except zipfile.BadZipFile:
        return None

    def find_elements(part, tag):
        part_exists = part in archive.namelist()
        return (
            minidom.parseString(archive.read(part)).getElementsByTagName(tag)
            if part_exists
            else []
        )

    relationships = find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    targets = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    shared_strings = [
        _extract_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    sheets = {}
    for sheet in find_elements("xl/workbook.xml", "sheet"):
        rows = sheets[sheet.getAttribute("name")] = {}
        for cell in find_elements("xl/" + targets[sheet.getAttribute("r:id")], "c"):
            col_letters, row_no = re.fullmatch(
                r"([A-Z]+)(\d+)", cell.getAttribute("r")
            ).groups()
            if (value := _parse_cell_value(cell, shared_strings)) != "":
                rows.setdefault(int(row_no), {})[col_letters] = value
    return sheets


def _build_rows_xml(rows, shared_strings):
    def build_cell_xml(address, value):
        if isinstance(value, bool):
            return f'<c r="{address}" t="b"><v>{int(value)}</v></c>'
        if not isinstance(value, str):
            return f'<c r="{address}"><v>{value}</v></c>'
        if shared_strings is None:
            return (
                f'<c r="{address}" t="inlineStr"><is>{_build_text_xml(value)}</is></c>'
            )
        return f'<c r="{address}" t="s"><v>{shared_strings.setdefault(value, len(shared_strings))}</v></c>'

    return "".join(
        f'<row r="{row_no}">'
        + "".join(
            build_cell_xml(f"{chr(65 + col_index)}{row_no}", v)
            for col_index, v in enumerate(row)
            if v is not None
        )
        + "</row>"
        for row_no, row in enumerate(rows, start=1)
    )


def _build_text_xml(text):
    return '<t xml:space="preserve">' + escape(text, {"\r": "&#13;"}) + "</t>"


def _build_relationship_xml(rel_id, rel_type, target):
    return f'<Relationship Id="{rel_id}" Type="{DOCUMENT_RELS_NS}/{rel_type}" Target="{target}"/>'


def _build_relationships_xml(relationships):
    return f'<Relationships xmlns="{PACKAGE_RELS_NS}">{"".join(relationships)}</Relationships>'


def _extract_text(element, tag):
    nodes = element.getElementsByTagName(tag)
    return "".join(child.data for node in nodes for child in node.childNodes)


def _parse_cell_value(cell, shared_strings):
    cell_type = cell.getAttribute("t")
    text = _extract_text(cell, "v")
    if cell_type == "inlineStr":
        return _extract_text(cell, "t")
    if cell_type == "s":
        return shared_strings[int(text)]
    if cell_type == "b":
        return {"0": False, "1": True}[text]
    return int(text) if re.fullmatch(r"-?\d+", text) else float(text)
