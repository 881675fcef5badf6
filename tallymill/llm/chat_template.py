"""Render chat turns as text and parse them back, using only SQL functions."""

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``opening``, role, ``divider``, text and ``closing``.

    These markers and the ``reserved`` strings are escaped inside roles and texts: a backslash is
    inserted after their first character, and literal backslashes are doubled.
    """

    opening: str = "<s>"
    divider: str = "[TEXT]"
    closing: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")

    def __post_init__(self):
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "a control string needs two or more characters and no backslash"
            )
        markers = self.opening, self.divider, self.closing
        if any(
            marker.endswith(marker[:i])
            for marker in markers
            for i in range(1, len(marker))
        ):
            raise ValueError(
                "a marker must not end as it begins, or a text could complete it"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        """Return all control strings that need escaping."""
        return self.opening, self.divider, self.closing, *self.reserved

    def escape(self, text: Column) -> Column:
        """Reversibly escape every control string in ``text``."""
        doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
        control_pattern = "|".join(map(re.escape, self.controls))
        return F.regexp_replace(doubled, f"(?s)(?={control_pattern}).", r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Undo ``escape``."""
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def header(self, role: Column) -> Column:
        """Return a turn's prefix: the opening marker, escaped role and divider."""
        return F.concat(F.lit(self.opening), self.escape(role), F.lit(self.divider))

    def parse(self, formatted: Column) -> Column:
        """Return the ``role`` and ``text`` of each turn in a formatted text."""

        def parse_turn(rendered: Column) -> Column:
            role = F.substring_index(rendered, self.divider, 1)
            text = F.substr(rendered, F.length(role) + len(self.divider) + 1)
            role = F.substr(role, F.lit(len(self.opening) + 1))
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return F.transform(
            F.array_remove(F.split(formatted, re.escape(self.closing)), ""), parse_turn
        )
