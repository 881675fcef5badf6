"""The library's CSV dialect for reads and writes, and parsing helpers shared by all its readers."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark options for standard CSV with a header: embedded quotes are escaped by doubling, and
# whitespace is preserved.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    # The parser miscounts escaped quotes in pruned fields, which shifts the remaining columns.
    "columnPruning": False,
}

# Possessive quantifiers prevent regex stack overflows on long fields and files.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
_FIELD_IN_LINE = rf"({_QUOTED}|[^,]*+),"
_FIELD_IN_RECORD = rf"((?:{_QUOTED})?+[^,]*+),"
_FIELD_IN_FILE = rf'(?>{_QUOTED}|(?!"))(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"{_FIELD_IN_FILE}(?:,{_FIELD_IN_FILE})*+"


def split_csv_line(line: Column, num_fields: int | None = None) -> Column:
    """Split a CSV line into an array of unquoted fields.

    Unlike ``from_csv``, this needs no schema, so the field count can vary by line. A quote that is
    not closed at the end of a field is treated as a literal and does not affect other fields. If
    ``num_fields`` is set, the text after that many fields may be left unsplit.
    """
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_FIELD_IN_LINE), 1
    )
    plain_fields = F.split(line, ",", num_fields + 1 if num_fields else -1)
    return F.when(line.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        plain_fields
    )


def split_csv_records(text: Column) -> Column:
    """Split file contents on each unquoted LF or CRLF; return null if a quote is unterminated.

    Only a quote at the start of a field begins a quoted value. Empty lines produce empty records.
    """
    records = F.regexp_extract_all(text, F.lit(rf"\G({_RECORD})(?:\r?\n|\z)"), 1)
    return F.when(text.rlike(rf"\A{_RECORD}(?:\r?\n{_RECORD})*+\z"), records)


def split_csv_record(record: Column) -> Column:
    """Split a record from ``split_csv_records`` into fields, keeping text after a closing quote."""

    def unquote(field: Column) -> Column:
        quoted = F.regexp_extract(field, rf"\A{_QUOTED}", 0)
        suffix = F.regexp_replace(field, rf"\A{_QUOTED}", "")
        return F.when(
            field.startswith('"'), F.concat(_unescape_quoted(quoted), suffix)
        ).otherwise(field)

    fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(_FIELD_IN_RECORD), 1
    )
    unquoted = F.transform(fields, unquote)
    return F.when(record.contains('"'), unquoted).otherwise(F.split(record, ","))


def header_indexes(header: Column, names: Sequence[str]) -> Column:
    """Return the zero-based index of each name's first match in the header, or -1 if missing."""
    return F.array([F.array_position(header, name).cast("int") - 1 for name in names])


def quote_csv_field(text: Column) -> Column:
    """Quote a CSV field, escaping embedded quotes by doubling them."""
    return F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))


def _unquote(field: Column) -> Column:
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    return F.when(is_quoted, _unescape_quoted(field)).otherwise(field)


def _unescape_quoted(quoted: Column) -> Column:
    return F.replace(
        F.substr(quoted, F.lit(2), F.length(quoted) - 2), F.lit('""'), F.lit('"')
    )
