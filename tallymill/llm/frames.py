"""DataFrame transformations shared by the corpus operators. All of them run in the JVM."""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.llm.expressions import constant
from tallymill.session import session_settings, get_shuffle_parallelism
from tallymill.staging import stage

ROW_KEY = "row_key"
# Maximum number of hot keys to broadcast, and minimum rows per hot key in ``join_skewed``.
_HOT_KEYS, _MIN_HOT_ROWS = 2048, 64
# ``monotonically_increasing_id`` stores the partition id above this many row-number bits.
_ROW_NUMBER_BITS = 33
# Maximum number of copies of a row that ``expand_rows`` generates in one chunk.
_RUN_ROWS = 4096
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def checkpoint(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` in the shared directory and let Spark clean up its shuffle files."""
    with session_settings(df.sparkSession, SHUFFLE_CLEANUP_CONF):
        return stage(df, label)


def row_key(*extra_cols: str) -> Column:
    """Build a key from a document's id and content hash, tolerating null or duplicate ids."""
    return F.struct(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("id"),
        F.xxhash64("doc_id", "text", *extra_cols).alias("content"),
    )


def temp_column_name(df: DataFrame) -> str:
    """Return a temporary column name that is not already in ``df``, ignoring case."""
    existing, name = {name.lower() for name in df.columns}, "_work"
    while name in existing:
        name += "_"
    return name


def with_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Evaluate a struct once and add its fields as columns, replacing any with the same name."""
    temp_col = temp_column_name(df)
    struct_df = df.withColumn(temp_col, struct)
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def with_annotations(
    docs: DataFrame, annotations: DataFrame, build_outputs: Callable[[Column], Column]
) -> DataFrame:
    """Left-join ``annotations`` on ``ROW_KEY`` and add the fields of ``build_outputs(annotation)``.

    ``annotation`` is the matching row as a struct, or null if the document has no match.
    """
    temp_col = temp_column_name(docs)
    annotation = F.col(temp_col)
    joined = docs.join(
        annotations.select(F.struct("*").alias(temp_col)),
        row_key() == annotation[ROW_KEY],
        "left",
    )
    return with_fields(joined, build_outputs(annotation)).drop(temp_col)


def join_one_per_row(staged: DataFrame, keyed: DataFrame) -> DataFrame:
    """Inner-join a checkpointed DataFrame to ``keyed`` on ``ROW_KEY``, keeping one row per key."""
    # The join keeps the staged key. Spark casts the other, and would shuffle again to group by it.
    row_num = F.row_number().over(Window.partitionBy(ROW_KEY).orderBy(ROW_KEY))
    return (
        staged.join(keyed, ROW_KEY)
        .withColumn("nth", row_num)
        .filter(F.col("nth") == 1)
        .drop("nth")
    )


def repeat_rows(
    docs: DataFrame, key: Column, copy_counts: DataFrame, all_keys: DataFrame
) -> DataFrame:
    """For each ``ROW_KEY`` in ``copy_counts``, repeat a document with that key ``copies`` times.

    ``key`` computes a document's ``ROW_KEY``, and ``all_keys`` holds it for every row of ``docs``.
    Rows with hot keys are deduplicated before the shuffle, and their copies are distributed
    across tasks.
    """

    def replicate(df: DataFrame) -> DataFrame:
        copy_index = F.explode(F.sequence(F.lit(1), "copies"))
        return (
            join_one_per_row(copy_counts, df)
            .withColumn("nth", copy_index)
            .select("document.*")
        )

    keyed = docs.select(key.alias(ROW_KEY), F.struct("*").alias("document"))
    copy_counts = copy_counts.filter(F.col("copies") > 0)
    skewed_keys = all_keys.groupBy(ROW_KEY).count().filter(F.col("count") > _RUN_ROWS)
    hot_keys = checkpoint(
        skewed_keys.orderBy(F.desc("count"), ROW_KEY).limit(_HOT_KEYS), "hot-rows"
    )
    if hot_keys.isEmpty():
        return replicate(keyed)
    hot_docs = keyed.join(F.broadcast(hot_keys), ROW_KEY, "left_semi").dropDuplicates(
        [ROW_KEY]
    )
    hot_copies = expand_rows(
        checkpoint(hot_docs.join(copy_counts, ROW_KEY), "hot-documents"), "copies"
    )
    other_docs = keyed.join(F.broadcast(hot_keys), ROW_KEY, "left_anti")
    return replicate(other_docs).union(hot_copies.select("document.*"))


def expand_rows(staged: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row of a checkpointed DataFrame ``count_col`` times, adding a 0-based ``nth``.

    Counts must be at least 1. Rows with high counts are split into chunks and repartitioned
    across tasks; other rows are not shuffled.
    """
    copies = F.col(count_col)
    copy_index = F.col("nth")
    chunks = staged.withColumn(
        "nth", F.explode(F.sequence(F.lit(0), copies - 1, F.lit(_RUN_ROWS)))
    )
    repartitioned = chunks.filter(copies > _RUN_ROWS).repartition(
        get_shuffle_parallelism(staged.sparkSession)
    )
    chunk_indexes = F.sequence(copy_index, F.least(copy_index + _RUN_ROWS, copies) - 1)
    return (
        chunks.filter(copies <= _RUN_ROWS)
        .unionByName(repartitioned)
        .withColumn("nth", F.explode(chunk_indexes))
    )


def join_skewed(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], size: str
) -> DataFrame:
    """Inner-join ``df`` to a narrow lookup table with one row per key, handling key skew.

    ``size`` names the ``lookup`` column holding each key's row count. A fixed number of the
    hottest keys are broadcast, so their rows avoid the shuffle and no remaining key holds more
    than a small fraction of the rows. Both inputs are read twice and should be checkpointed.
    """
    keys = list(keys)
    skewed_keys = lookup.filter(F.col(size) >= _MIN_HOT_ROWS).orderBy(
        F.desc(size), *keys
    )
    hot_keys = F.broadcast(skewed_keys.limit(_HOT_KEYS))
    return df.join(hot_keys, keys).unionByName(
        df.join(hot_keys, keys, "left_anti").join(lookup, keys)
    )


def with_position(
    df: DataFrame, *order: Column | str, keep: Sequence[str] = ("*",)
) -> DataFrame:
    """Add ``position``, each row's 0-based index in the global order, using range partitioning.

    Only the ``keep`` columns are checkpointed and returned. One count per partition is collected
    to the driver.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order).select(*keep)
    numbered = checkpoint(
        sorted_df.withColumn("position", F.monotonically_increasing_id()), "ranges"
    )
    partition_id = F.shiftright("position", _ROW_NUMBER_BITS).cast("int")
    sizes = dict(numbered.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=0
    )
    local_index = F.col("position") % (1 << _ROW_NUMBER_BITS)
    return numbered.withColumn(
        "position", constant(list(offsets), "array<bigint>")[partition_id] + local_index
    )
