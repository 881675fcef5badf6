"""Shared equi-join helper used by the other operators."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import column


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    match_nulls: bool = True,
) -> DataFrame:
    """Equi-join on shared key columns, keeping only the left side's join keys.

    The join is null-safe by default, consistent with how ``groupBy`` treats null keys.
    """
    aliases = {key: f"_right_key_{i}" for i, key in enumerate(keys)}
    renamed = right.toDF(*(aliases.get(name, name) for name in right.columns))
    conditions = [
        (
            column(key).eqNullSafe(F.col(alias))
            if match_nulls
            else column(key) == F.col(alias)
        )
        for key, alias in aliases.items()
    ]
    return left.join(renamed, conditions, how).drop(*aliases.values())
