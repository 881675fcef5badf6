"""Recursively decode encoded text, mapping decoded spans back to offsets in the original."""

import base64
import bz2
import html
import lzma
import re
import unicodedata
import zlib
from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from typing import Any
from urllib.parse import unquote

import numpy as np
import zstandard
from xxhash import xxh3_128_digest

from tallymill.llm.batches import concat_ranges

_PERCENT_ESCAPE = re.compile(
    r"%[c-fC-F][0-9a-fA-F](?:%[89abAB][0-9a-fA-F]){1,3}|%[0-9a-fA-F]{2}"
)
_UNICODE_ESCAPE = re.compile(
    r"\\(?:u[0-9a-fA-F]{4}|u\{[0-9a-fA-F]{1,5}\}|U000[0-9a-fA-F]{5}|x[0-9a-fA-F]{2}|[\"'/])"
    r"|&(?:#[0-9]{1,7}|#[xX][0-9a-fA-F]{1,6}|amp|quot|apos|equals|colon);"
)
# JSON and string-literal escapes for line breaks, tabs and backslashes.
_LITERAL_ESCAPE = re.compile(r"\\[nrt\\]")
# Full-width ASCII variants and zero-width characters.
_OBFUSCATED_CHAR = re.compile(
    "[\N{FULLWIDTH EXCLAMATION MARK}-\N{FULLWIDTH TILDE}\N{ZERO WIDTH SPACE}-\N{ZERO WIDTH JOINER}"
    "\N{WORD JOINER}\N{ZERO WIDTH NO-BREAK SPACE}\N{SOFT HYPHEN}]"
)
# ASCII encoded as UTF-16 (either byte order) and read byte by byte.
_WIDE_TEXT = re.compile(r"(?:[\t-\r -~]\x00){8,}[\t-\r -~]?")
# Standard or URL-safe base64, on one line or wrapped at the usual 64 or 76 columns.
_BASE64 = re.compile(
    r"(?<![\w+/-])(?=[\w+/-]{16})(?:[\w+/-]{64}(?:[\w+/-]{12})?\r?\n)*[\w+/-]+={0,2}",
    re.ASCII,
)
# Magic bytes of gzip, zlib, bzip2, xz and Zstandard streams.
_DECOMPRESSORS = (
    (
        (b"\x1f\x8b", b"x\x01", b"x\x5e", b"x\x9c", b"x\xda"),
        lambda: zlib.decompressobj(wbits=47),
    ),
    ((b"BZh",), lambda: bz2.BZ2Decompressor()),
    ((b"\xfd7zXZ",), lambda: lzma.LZMADecompressor()),
    ((b"\x28\xb5\x2f\xfd",), lambda: zstandard.ZstdDecompressor().decompressobj()),
)
# The header of a deflated ZIP member, which ends with the lengths of its name and extra field.
_ZIP_MAGIC = b"PK\x03\x04"
_ZIP_MEMBER = re.compile(_ZIP_MAGIC + rb".{4}\x08\x00.{16}(..)(..)", re.DOTALL)
_MAGICS = [_ZIP_MAGIC, *(magic for magics, _ in _DECOMPRESSORS for magic in magics)]
# A run of printable text, or the magic bytes of a compressed stream.
_TEXT_OR_MAGIC = re.compile(
    b"|".join([rb"(?:[ -~]\x00?){12}", *map(re.escape, _MAGICS)])
)
# Decompress in small chunks to bound the output of any single call.
_CHUNK_BYTES = 32


@dataclass(frozen=True)
class DecodedLayer:
    """Decoded text and its ``encodings``. ``locate`` maps its spans to the original text."""

    text: str
    encodings: tuple[str, ...] = ()
    locate: Callable[[int, int], tuple[int, int]] = lambda start, end: (start, end)
    # True if decompression was truncated because the size budget ran out.
    opaque: bool = False


def decode_layers(text: str, budget: int) -> Iterator[DecodedLayer]:
    """Yield ``text`` and every layer recursively decoded from it, until a fixpoint is reached.

    Layers are deduplicated by content and source span, which breaks cycles and merges different
    decoding orders. Escapes and base64 only shrink the text and are always decoded. Decompression
    stops once decoded blocks total ``budget`` characters. A stream that exceeds the budget, such
    as a decompression bomb, is truncated and marked ``opaque``. Each truncated layer halves the
    remaining budget, so repeated bombs cannot stall the scan.
    """
    queue, seen = deque([DecodedLayer(text)]), set()
    while queue:
        layer = queue.popleft()
        yield layer
        for child in _decode_once(layer, lambda: budget):
            digest = xxh3_128_digest(child.text.encode(errors="surrogatepass"))
            dedup_key = digest, child.locate(0, len(child.text)), child.opaque
            is_new = dedup_key not in seen
            has_grown = len(child.text) > len(layer.text)
            seen.add(dedup_key)
            if child.opaque:
                budget //= 2
            elif child.encodings[-1] in ("base64", "compressed") and (
                is_new or has_grown
            ):
                budget = max(budget - len(child.text), 0)
            if is_new:
                queue.append(child)


def _decode_once(
    layer: DecodedLayer, get_budget: Callable[[], int]
) -> Iterator[DecodedLayer]:
    yield from _unescape_lines(layer, "url", _PERCENT_ESCAPE, _decode_percent_escape)
    yield from _unescape_lines(
        layer, "unicode", _UNICODE_ESCAPE, _decode_unicode_escape
    )
    yield from _unescape_lines(
        layer, "literal", _LITERAL_ESCAPE, _decode_literal_escape
    )
    if not layer.text.isascii():
        yield from _unescape_lines(
            layer, "unicode", _OBFUSCATED_CHAR, _deobfuscate_char
        )
    if "\x00" in layer.text:
        for match in _WIDE_TEXT.finditer(layer.text):
            yield _make_block_layer(
                layer, "unicode", match.span(), match[0][::2].encode()
            )
    for match in _BASE64.finditer(layer.text):
        encoded = "".join(match[0].split()).rstrip("=")
        # Try all four alignments, since a leading path or prefix shifts the 4-character groups.
        for data in (_decode_base64(encoded[offset:]) for offset in range(4)):
            if _is_text_or_compressed(data):
                yield _make_block_layer(layer, "base64", match.span(), data)
    if layer.encodings:
        yield from _decompress_layer(layer, get_budget)


def _is_text_or_compressed(data: bytes) -> bool:
    """Return whether ``data`` contains text (possibly obfuscated) or a compressed stream."""
    if _TEXT_OR_MAGIC.search(data):
        return True
    try:
        return bool(data.decode())
    except UnicodeDecodeError:
        return bool(_OBFUSCATED_CHAR.search(data.decode(errors="surrogateescape")))


def _make_block_layer(
    parent: DecodedLayer, encoding: str, span: tuple[int, int], data: bytes
) -> DecodedLayer:
    """Build a layer from decoded bytes, mapping every offset to the entire encoded span."""
    source_span = parent.locate(*span)
    text = data.decode(errors="surrogateescape")
    return DecodedLayer(
        text, (*parent.encodings, encoding), lambda start, end: source_span
    )


def _decompress_layer(
    layer: DecodedLayer, get_budget: Callable[[], int]
) -> Iterator[DecodedLayer]:
    """Yield the decompressed content of each stream in a layer, up to any corrupt data."""
    data = layer.text.encode(errors="surrogateescape")
    full_span = (0, len(layer.text))
    for stream_start, decompressor in _find_compressed_streams(data):
        if not (limit := get_budget()):
            yield replace(
                _make_block_layer(layer, "compressed", full_span, b""), opaque=True
            )
            return
        content = bytearray()
        for start in range(stream_start, len(data), _CHUNK_BYTES):
            try:
                content += decompressor.decompress(data[start : start + _CHUNK_BYTES])
            except (zlib.error, lzma.LZMAError, zstandard.ZstdError, OSError):
                break
            if decompressor.eof or len(content) > limit:
                break
        if content:
            decompressed = _make_block_layer(
                layer, "compressed", full_span, content[:limit]
            )
            yield replace(decompressed, opaque=len(content) > limit)


def _find_compressed_streams(data: bytes) -> Iterator[tuple[int, Any]]:
    """Yield the start offset and a decompressor for each candidate compressed stream."""
    for magics, make_decompressor in _DECOMPRESSORS:
        for match in re.finditer(b"|".join(map(re.escape, magics)), data):
            yield match.start(), make_decompressor()
    for match in _ZIP_MEMBER.finditer(data):
        metadata_size = sum(
            int.from_bytes(length, "little") for length in match.groups()
        )
        yield match.end() + metadata_size, zlib.decompressobj(-zlib.MAX_WBITS)


def _unescape_lines(
    layer: DecodedLayer, encoding: str, escape: re.Pattern, decode: Callable[[str], str]
) -> Iterator[DecodedLayer]:
    """Yield entire lines with their escapes decoded, since a secret may be only partly escaped."""
    end = 0
    while match := escape.search(layer.text, end):
        start = layer.text.rfind("\n", 0, match.start()) + 1
        end = layer.text.find("\n", match.end()) + 1 or len(layer.text)
        child = _unescape_layer(
            layer, encoding, escape.finditer(layer.text, start, end), decode
        )
        if child.text:
            yield child


def _unescape_layer(
    parent: DecodedLayer,
    encoding: str,
    escapes: Iterator[re.Match],
    decode: Callable[[str], str],
) -> DecodedLayer:
    parts, origins, cursor = [], [], 0
    for match in escapes:
        cursor = max(cursor, match.pos)
        parts += [parent.text[cursor : match.start()], decode(match[0])]
        origins += [cursor, match.start()]
        cursor = match.end()
    parts.append(parent.text[cursor : match.endpos])
    # Resolve offsets to the original text eagerly, to avoid chained lookups in nested layers.
    offsets = concat_ranges(
        np.array([*origins, cursor, match.endpos]), np.array([*map(len, parts), 1])
    )
    starts, ends = (
        np.broadcast_to(pos, offsets.shape) for pos in parent.locate(offsets, offsets)
    )
    encodings = (*parent.encodings, encoding)
    return DecodedLayer(
        "".join(parts), encodings, lambda start, end: (starts[start], ends[end])
    )


def _decode_base64(encoded: str) -> bytes:
    return base64.urlsafe_b64decode(
        encoded[: len(encoded) - (len(encoded) % 4 == 1)] + "=="
    )


def _decode_percent_escape(escape: str) -> str:
    return unquote(escape, errors="surrogateescape")


def _decode_unicode_escape(escape: str) -> str:
    if escape[0] == "&":
        return html.unescape(escape)
    if len(escape) == 2:
        return escape[1]
    return chr(int(escape[2:].strip("{}"), 16)).encode(errors="replace").decode()


def _decode_literal_escape(escape: str) -> str:
    return escape.encode().decode("unicode_escape")


def _deobfuscate_char(character: str) -> str:
    normalized = unicodedata.normalize("NFKC", character)
    return normalized if normalized.isascii() else ""
