"""Credential detection in text, including any nesting of the encodings ``decoding`` supports."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tallymill.llm.decoding import decode_layers
from tallymill.llm.expressions import text_or_empty

# Finding kind for a span whose encoded content was too large to scan completely.
OPAQUE = "opaque"
_FINDINGS_TYPE = (
    "array<struct<kind: string, start: long, end: long, encodings: array<string>>>"
)


@dataclass(frozen=True)
class Detector:
    """A regex rule for one kind of secret. ``group`` must be at least ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    def spans(self, text: str) -> list[tuple[int, int]]:
        """Return the spans of leftmost non-overlapping matches, skipping any that are too short."""
        matches = re.finditer(self.pattern, text, re.ASCII)
        return [
            match.span()
            for match in matches
            if len(match[self.group]) >= self.min_length
        ]


BASIC_DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    Detector("access", r"AKIA[A-Z0-9]{12,}"),
    Detector("hex", r"[0-9a-f]{32,}"),
)
DEFAULT_DETECTORS = (
    *BASIC_DETECTORS,
    Detector(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
        r"(?:\s+(?:Proc-Type|DEK-Info|Version|Comment): .*)*"
        r"(?:[\sA-Za-z0-9+/=]*-----END [A-Z ]{1,32}-----"
        # A truncated key has no END line.
        r"|(?:\s*[A-Za-z0-9+/=]{16,})*)",
    ),
    Detector("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{16,}"),
    Detector("url_password", r"://[^\s/:@]+:[^\s/:@]{3,}@"),
)


class Finding(NamedTuple):
    """A secret's span in code points (end-exclusive) and its encodings, outermost first."""

    kind: str
    start: int
    end: int
    encodings: tuple[str, ...]


def find_secrets(
    text: str, detectors: Sequence[Detector], decode_budget: int
) -> list[Finding]:
    """Scan every decoding layer of a text and return findings sorted by start, then detector order.

    A secret found at the same span in several layers is reported only for the outermost layer.
    """
    encodings_by_match: dict[tuple[int, int, int], tuple[str, ...]] = {}
    for layer in decode_layers(text, decode_budget):
        spans = [
            (detector_index, span)
            for detector_index, detector in enumerate(detectors)
            for span in detector.spans(layer.text)
        ]
        if layer.opaque:
            spans.append((len(detectors), (0, len(layer.text))))
        for detector_index, span in spans:
            start, end = map(int, layer.locate(*span))
            encodings_by_match.setdefault((start, detector_index, end), layer.encodings)
    kinds = [*(detector.kind for detector in detectors), OPAQUE]
    return [
        Finding(kinds[detector_index], start, end, encodings)
        for (start, detector_index, end), encodings in sorted(
            encodings_by_match.items()
        )
    ]


def scan_secrets(
    docs_df: DataFrame,
    detectors: Sequence[Detector] = DEFAULT_DETECTORS,
    *,
    max_expansion: int = 8,
    spare_chars: int = 2**24,
) -> DataFrame:
    """Add a ``secrets`` column listing each row's findings as ``kind, start, end, encodings``.

    Spans refer to the original text. An escaped secret spans exactly its escaped form; a secret in
    base64 or compressed data spans the whole encoded block. A text's blocks may decode to at most
    ``max_expansion`` times its length plus ``spare_chars``. A block that exceeds this limit is
    scanned up to the limit and reported as an ``opaque`` finding. Null and empty texts have no
    findings. Rows are scanned independently, in a single pass.
    """
    result_type = DataType.fromDDL(_FINDINGS_TYPE)
    arrow_type = to_arrow_type(result_type)

    @F.arrow_udf(result_type)
    def scan(texts: pa.Array) -> pa.Array:
        findings = [
            find_secrets(text, detectors, max_expansion * len(text) + spare_chars)
            for text in (scalar.as_py() for scalar in texts)
        ]
        return pa.array(findings, arrow_type)

    return docs_df.withColumn("secrets", scan(F.make_valid_utf8(text_or_empty())))


def redact_secrets(text: Column, secrets: Column, marker: str = "[REDACTED]") -> Column:
    """Replace each run of overlapping ``secrets`` in ``text`` with ``marker``."""

    def make_state(redacted: Column, offset: Column) -> Column:
        return F.struct(redacted.alias("kept"), offset.cast("int").alias("done"))

    def redact_next(acc: Column, secret: Column) -> Column:
        gap = (secret["start"] - acc["done"]).cast("int")
        segment = F.concat(F.substring(text, acc["done"] + 1, gap), F.lit(marker))
        redacted = F.concat_ws("", acc["kept"], F.when(gap >= 0, segment))
        return make_state(redacted, F.greatest(acc["done"], secret["end"]))

    def append_remainder(acc: Column) -> Column:
        return F.concat(acc["kept"], F.substr(text, acc["done"] + 1))

    return F.aggregate(
        secrets, make_state(F.lit(""), F.lit(0)), redact_next, append_remainder
    )
