import datetime

import pytest
from pyspark.sql import functions as F

from tallymill.sources.dumps import split_daily_snapshots
from tallymill.sources.literal import create_literal_table
from tests.support.results import assert_same_rows

FIRST_DAY = datetime.date(2024, 1, 1)


def test_snapshot_dates_with_mistyped_years_are_preserved(spark):
    rows = [
        (datetime.date(24, 1, 1), 1),
        (datetime.date(1024, 1, 1), 2),
        (FIRST_DAY, 3),
    ]
    snapshots = split_daily_snapshots(
        create_literal_table(spark, [*rows, (None, 4)], "snapshot_date date, id int")
    )
    assert [(day, df.first().id) for day, df in snapshots.items()] == rows


@pytest.mark.parametrize("scattered", [False, True])
def test_only_unclustered_snapshots_are_staged_by_date(spark, scattered):
    def get_day_offset(row_id):
        return row_id % 7 if scattered else row_id / 100

    day = F.date_add(F.lit(FIRST_DAY), get_day_offset(F.col("id")).cast("int"))
    snapshots = split_daily_snapshots(
        spark.range(700, numPartitions=8).select(day.alias("snapshot_date"), "id")
    )
    assert list(snapshots) == [
        FIRST_DAY + datetime.timedelta(offset) for offset in range(7)
    ]
    for offset, df in enumerate(snapshots.values()):
        assert_same_rows(
            df, [(i,) for i in range(700) if int(get_day_offset(i)) == offset]
        )
        assert bool(df.inputFiles()) == scattered
