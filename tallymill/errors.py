"""Exception types that callers can handle separately."""

from collections.abc import Sequence


class UnknownColumnError(ValueError):
    """Raised when a setting references columns that are missing from the table."""

    def __init__(self, unknown: Sequence[str], available: Sequence[str]):
        super().__init__(
            f"unknown columns {list(unknown)}; the table has {list(available)}"
        )
        self.unknown = tuple(unknown)


class NullKeyError(ValueError):
    """Raised when a key column contains nulls; the table must not be published."""

    def __init__(self, key: str, null_count: int, row_count: int):
        super().__init__(f"{key} is null in {null_count} of {row_count} rows")
        self.key = key
        self.null_count = null_count
        self.row_count = row_count


class EncodingError(ValueError):
    """Raised when a file contains bytes that are invalid in its encoding."""


class StageError(RuntimeError):
    """Raised when a job stage fails; the original exception is available as ``__cause__``."""

    def __init__(self, stage: str, reason: str):
        super().__init__(f"stage '{stage}' failed: {reason}")
        self.stage = stage


class VerificationError(RuntimeError):
    """Raised when written output does not match its source or fails a data test."""
