"""Test that skewed groups are split and skew-aware operators match native windows and joins."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallymill.functions.columns import SortKey, ascending, descending
from tallymill.operators.joins import (
    lookup_join,
    global_aggregate,
    with_group_aggregates,
)
from tallymill.operators.ranking import (
    filter_to_group_max,
    get_group_max,
    rank_rows,
    get_top_k_rows,
)
from tallymill.operators.salting import (
    SALT,
    count_group_rows,
    find_skewed_keys,
    with_salt,
)
from tallymill.operators.sequences import (
    with_sequence_columns,
    build_sequence_slices,
    summarize_runs,
)
from tallymill.operators.slicing import SLICE, slice_groups
from tallymill.session import session_settings
from tallymill.sources.literal import create_literal_table
from tests.support.results import assert_same_rows, rows_of
from tests.support.samples import make_skewed_rows


@pytest.fixture(params=["whole groups", "split groups"])
def rows(request, spark):
    if request.param == "split groups":
        request.getfixturevalue("tight_limits")
    return make_skewed_rows(spark)


@pytest.fixture
def one_hot_key(spark):
    """Return 300,000 rows, a third of which share the same (null) key and value."""
    is_hot = F.col("id") % 3 == 0
    key = F.when(~is_hot, F.col("id") % 1_000)
    ids = spark.range(300_000, numPartitions=24)
    return ids.select("id", key.alias("key"), F.lit(5).alias("value"))


def test_slice_groups_splits_hot_key_into_balanced_slices(one_hot_key):
    slices = slice_groups(
        one_hot_key, ["key"], [descending("value"), ascending("id")], pieces=30
    )
    sizes = rows_of(slices.cut_rows().groupBy("key", SLICE).count())
    assert {key for key, _, _ in sizes} == {None}
    assert sum(count for _, _, count in sizes) == 100_000
    assert max(count for _, _, count in sizes) < 20_000


def test_salting_distributes_duplicate_rows_for_hot_key_only(one_hot_key):
    df = one_hot_key.drop("id")
    salted = with_salt(df, find_skewed_keys(count_group_rows(df, ["key"]), pieces=30))
    sizes = rows_of(salted.groupBy("key", SALT).count())
    assert max(count for _, _, count in sizes) < 20_000
    assert {salt for key, salt, _ in sizes if key is not None} == {0}


def test_salting_distributes_single_partition_independently_of_row_order(one_hot_key):
    skewed_keys = find_skewed_keys(count_group_rows(one_hot_key, ["key"]), pieces=30)
    hot_key_df = one_hot_key.filter("key IS NULL").coalesce(1)
    asc_stats, desc_stats = (
        rows_of(with_salt(df, skewed_keys).groupBy(SALT).agg(F.count("*"), F.sum("id")))
        for df in (hot_key_df, hot_key_df.sortWithinPartitions(F.desc("id")))
    )
    assert_same_rows(asc_stats, desc_stats)
    assert max(count for _, count, _ in asc_stats) < 12_000


def test_large_lookup_is_computed_once(spark, tight_limits):
    rows_computed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_computed.add(batch.num_rows)
            yield batch

    lookup = spark.range(0, 50, 1, 2).mapInArrow(count_rows, "id long")
    assert lookup_join(spark.range(80), lookup, "id", "inner").count() == 50
    assert rows_computed.value == 50


def test_sequence_matches_window_functions(rows):
    window = Window.partitionBy("key").orderBy("value", "id")
    functions = [F.lag("value"), F.lead("id"), F.row_number()]
    lag_lead_kwargs = {"previous": {"before": "value"}, "following": {"after": "id"}}
    actual = with_sequence_columns(
        rows, "key", ["value", "id"], number="n", **lag_lead_kwargs
    )
    assert_same_rows(
        actual, rows.select("*", *(function.over(window) for function in functions))
    )


@pytest.mark.parametrize(
    "typed",
    [
        # Timestamps around the end of daylight saving time in New York.
        "timestamp_seconds(1699164000 + {} * 600)",
        "timestamp_seconds(1699164000 + {} * 600)::timestamp_ntz",
        "date_from_unix_date(({} * 900)::int)",
        "CASE {0} WHEN 5 THEN 'NaN'::double WHEN 1 THEN -0.0d ELSE {0} / 7 END",
        "concat(if(id % 2 = 0, 'a', 'A'), {}) COLLATE UTF8_LCASE",
        "named_struct('n', {})",
    ],
)
def test_group_and_sort_keys_support_any_data_type(spark, tight_limits, typed):
    key = typed.format("value % 2")
    value = typed.format("value")
    window = Window.partitionBy("key").orderBy("value", "id")
    with session_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        df = make_skewed_rows(spark).selectExpr(
            "id", f"{key} AS key", f"{value} AS value"
        )
        actual = with_sequence_columns(
            df, "key", ["value", "id"], number="n", previous={"before": "id"}
        )
        expected = df.select(
            "id", F.lag("id").over(window), F.row_number().over(window)
        )
        assert_same_rows(actual.select("id", "before", "n"), expected)


def test_sequence_without_group_keys_assigns_global_row_numbers(rows):
    ids = sorted(row_id for (row_id,) in rows_of(rows.select("id")))
    actual = with_sequence_columns(rows, [], "id", number="n").select("n", "id")
    assert_same_rows(actual, list(enumerate(ids, start=1)))


@pytest.mark.parametrize("is_descending", [False, True])
def test_ranks_match_window_functions(rows, is_descending):
    sort_key = SortKey("value", is_descending)
    window = Window.partitionBy("key").orderBy(sort_key.expression())
    row_number = F.row_number().over(window.orderBy(sort_key.expression(), "id"))
    expected = rows.select(
        "*", F.rank().over(window), F.dense_rank().over(window), row_number
    )
    assert_same_rows(rank_rows(rows, "key", sort_key, "id"), expected)


def test_rank_rows_handles_group_with_1000_slices(spark, tight_limits):
    df = spark.range(4_000).selectExpr("id", "id < 0 AS key", "id DIV 10 AS value")
    with session_settings(spark, {"spark.sql.shuffle.partitions": 250}):
        actual = rank_rows(df, "key", ascending("value"), "id").drop("key", "value")
        assert_same_rows(
            actual, [(n, n // 10 * 10 + 1, n // 10 + 1, n + 1) for n in range(4_000)]
        )


def test_runs_are_merged_across_slice_boundaries(spark, tight_limits):
    patterns = {
        "long": "01" + "1" * 150 + "0" + "1" * 40,
        "all": "1" * 90,
        "none": "0" * 50,
        "one": "1",
    }
    records = [
        (key, idx, flag == "1")
        for key, flags in patterns.items()
        for idx, flag in enumerate(flags)
    ]
    slices = build_sequence_slices(
        create_literal_table(spark, records, "key string, at int, flag boolean"),
        "key",
        "at",
    )
    assert slices.count > 5
    actual = summarize_runs(slices, F.col("flag"), "longest", {"ones": F.col("flag")})
    assert_same_rows(
        actual, [("long", 191, 151), ("all", 90, 90), ("none", 0, 0), ("one", 1, 1)]
    )


@pytest.mark.parametrize("stored", [True, False])
def test_filter_to_group_max_returns_rank_one_rows(rows, stored):
    rank = F.rank().over(Window.partitionBy("key").orderBy(F.desc("value")))
    expected = rows.withColumn("rank", rank).filter("rank = 1").drop("rank")
    group_max = get_group_max(rows, "key", "value")
    assert_same_rows(filter_to_group_max(rows, group_max, stored=stored), expected)


def test_top_k_is_prefix_of_full_ranking(spark):
    sort_keys = [descending("value"), ascending("id")]
    full_ranking = rows_of(get_top_k_rows(make_skewed_rows(spark), 1_000, sort_keys))
    assert (
        rows_of(get_top_k_rows(make_skewed_rows(spark), 7, sort_keys))
        == full_ranking[:7]
    )
    assert full_ranking[-1][2:] == (None, 600)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_native_join(spark, rows, how):
    labels = [("hot", 1), ("hot", 2), (None, 3), ("key 1", None), ("unused", 5)]
    lookup = create_literal_table(spark, labels, "key string, label int")
    actual = lookup_join(rows, lookup, "key", how)
    assert_same_rows(actual, rows.join(lookup, "key", how).select(actual.columns))


def test_group_and_global_aggregates_match_window_aggregates(rows):
    total = F.sum("value")
    with_group_totals = with_group_aggregates(rows, "key", total=total)
    actual = with_group_totals.withColumn("all", global_aggregate(rows, total))
    windows = [Window.partitionBy("key"), Window.partitionBy()]
    assert_same_rows(
        actual, rows.select("*", *(total.over(window) for window in windows))
    )
