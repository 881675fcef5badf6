"""Expected schemas and unique keys that consumers of the built-in queries rely on."""

from pathlib import Path

_LINES = Path(__file__).with_suffix(".txt").read_text().splitlines()
EXPECTED_SCHEMAS = dict(line.split(": ") for line in _LINES if not line.startswith("#"))


def assert_schema_and_unique_key(query_name, dtypes, rows):
    expected = EXPECTED_SCHEMAS[query_name].split(", ")
    assert [" ".join(column) for column in dtypes] == [
        column.lstrip("*") for column in expected
    ]
    if key_indices := [
        idx for idx, column in enumerate(expected) if column.startswith("*")
    ]:
        assert len({tuple(row[idx] for idx in key_indices) for row in rows}) == len(
            rows
        )
