"""Text decoding and splitting."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

UTF_8, LATIN_1 = "utf-8", "latin-1"

_BYTE_ORDER_MARK = "\ufeff"


def decode_text(content: Column, encoding: Column) -> Column:
    """Decode bytes as ``utf-8`` or ``latin-1``; the encoding name is case-insensitive.

    Invalid bytes and unsupported encodings yield null; bytes are never replaced or skipped.
    """
    encoding_name = F.lower(encoding)
    as_utf_8 = F.try_validate_utf8(content.cast("string"))
    as_latin_1 = F.decode(content.cast("binary"), "ISO-8859-1")
    return F.when(encoding_name == UTF_8, as_utf_8).when(
        encoding_name == LATIN_1, as_latin_1
    )


def strip_byte_order_mark(text: Column) -> Column:
    """Remove a leading byte order mark (BOM) from a string."""
    return F.when(
        text.startswith(_BYTE_ORDER_MARK), F.substr(text, F.lit(2))
    ).otherwise(text)


def non_ascii_count(text: Column) -> Column:
    """Count the code points above 127."""
    return F.length(F.regexp_replace(text, r"[\x00-\x7F]+", "")).cast("bigint")


def split_lines(text: Column) -> Column:
    """Split a string on LF or CRLF line endings."""
    return F.split(F.replace(text, F.lit("\r\n"), F.lit("\n")), "\n")


def split_literal(text: Column, separator: str) -> Column:
    """Split a string on a literal separator, keeping empty elements."""
    if not separator:
        raise ValueError("the separator must not be empty")
    return F.split(text, re.escape(separator))
