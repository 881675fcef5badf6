"""Formatting conversations as training windows within a token budget, with SQL functions only.

Prefix sums of the turns' tokens decide which window introduces a turn, so no step walks through a
conversation. After the first window, windows advance by the budget less the system turn and the
history. Each starts with the system turn and as many of the preceding turns as fit. The loss covers
an assistant's text only in the window that introduces it.

A very long conversation is cut into slices by turn number, and so spread over many tasks. Each
slice is given the system turn and the turns just before it, and lays out its windows alone. The
texts are therefore shuffled only once.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tallymill.functions.columns import bind
from tallymill.llm.chat_template import ChatTemplate
from tallymill.llm.expressions import text_or_empty
from tallymill.llm.frames import checkpoint

# Without a tokenizer, up to four letters or digits, or another visible character, make a token.
_APPROX_TOKEN_PATTERN = r"[\p{L}\p{N}]{1,4}|\S"
# The three markers of a turn and its role.
_MARKER_TOKENS = 4
_SLICE_KEYS = ["conv_id", "slice"]
_UNBOUNDED_FRAME = Window.unboundedPreceding, Window.unboundedFollowing
# Where a slice's rows come from, in order: the conversation's start, the slice before, itself,
# and a last row that only tells a first slice that others follow.
_OPENING, _HANDED_ON, _OWN, _CONTINUED = range(4)
# What the digest of a conversation adds up, and what it joins and hashes.
_COUNT_COLUMNS = ("n_turns", "loss_chars", "formatted_chars", "n_windows")
_TEXT_COLUMNS = ("turns", "loss_text")


@dataclass(frozen=True)
class WindowBudget:
    """How many ``tokens`` a window may have, and how much of it may repeat earlier turns."""

    tokens: int = 1024
    history_tokens: int = 256
    history_turns: int = 2

    def __post_init__(self):
        if not 0 <= self.history_tokens < self.tokens or self.history_turns < 0:
            raise ValueError(
                "the history must be smaller than the budget, and not negative"
            )


def format_chats(
    turns: DataFrame,
    budget: WindowBudget = WindowBudget(),
    template: ChatTemplate = ChatTemplate(),
    *,
    text_tokens: Column | None = None,
    slice_turns: int = 1024,
) -> DataFrame:
    """Turn rows of ``conv_id, turn, role, text`` into one row per training window.

    Returns ``conv_id``, ``slice`` and ``window`` (which give the order), the formatted ``text``,
    ``loss_spans`` (``start`` and exclusive ``end`` in code points), ``n_tokens``, ``over_budget``,
    ``repeated_turns``, the number of leading turns that an earlier window introduced, and the
    conversation's ``n_slices``. ``text_tokens`` gives each row's exact token count; without it the
    count is estimated. A new slice and window start at every multiple of ``slice_turns``.

    A conversation's system turn is its first, if that has the role ``system``. Turns are never cut:
    one that cannot fit beside the system turn gets a window of its own, marked ``over_budget``.
    Null roles and texts are empty. Rows go by ``turn`` with nulls last, then by role and text, and
    repeated rows are turns like any other. Rows without a ``conv_id`` form one conversation.
    """
    if text_tokens is None:
        text_tokens = F.regexp_count(text_or_empty(), F.lit(_APPROX_TOKEN_PATTERN))
    rows = turns.select(
        "conv_id",
        F.coalesce(F.floor(F.col("turn") / slice_turns), F.lit(2**63 - 1)).alias(
            "slice"
        ),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        text_or_empty().alias("text"),
        (F.greatest(text_tokens, F.lit(0)).cast("long") + _MARKER_TOKENS).alias(
            "tokens"
        ),
    )
    sliced = _with_slice_overlap(rows, slice_turns, budget)
    sliced = sliced.unionByName(_slice_metadata(rows), allowMissingColumns=True)
    members = F.col("members")
    n_tokens = F.col("n_tokens")
    return (
        _collect_window_turns(_with_window(_with_prefix_sums(sliced), budget), budget)
        .withColumns(
            {
                "written": _render_window(members, F.col("repeated_turns"), template),
                "n_tokens": F.aggregate(
                    members["tokens"], F.lit(0).cast("long"), F.try_add
                ),
            }
        )
        .withColumn("over_budget", n_tokens > budget.tokens)
        .select(
            *_SLICE_KEYS,
            "window",
            "written.*",
            n_tokens,
            "over_budget",
            "repeated_turns",
            "n_slices",
        )
    )


def parse_windows(
    windows: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Add what each window's text and mask say: its ``new_turns`` and plain ``loss_text``."""

    def masked(span: Column) -> Column:
        return template.unescape(
            F.substring("text", span.start + 1, span.end - span.start)
        )

    new_turns = F.filter(
        template.parse(F.col("text")), lambda _, at: at >= F.col("repeated_turns")
    )
    loss_text = F.array_join(F.transform("loss_spans", masked), "")
    return windows.withColumns({"new_turns": new_turns, "loss_text": loss_text})


def conversation_digests(
    windows: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Sum up each conversation as read back from its windows, to audit the formatting.

    A conversation of one slice is hashed where it was formatted. No SQL function hashes in
    parts, so the slices of a longer one are stored and then streamed, in order, through a SHA-256
    in Python. One task reads them all, but never holds more than a batch of them.
    """
    listed = F.transform(
        "new_turns", lambda it: F.concat_ws("\n", it.role, it.text, F.lit(""))
    )
    parts = parse_windows(windows, template).withColumns(
        {
            "turns": F.array_join(listed, ""),
            "n_turns": F.size("new_turns"),
            "loss_chars": F.length("loss_text"),
            "formatted_chars": F.length("text"),
            "n_windows": F.lit(1),
        }
    )
    in_one_slice = F.col("n_slices") == 1
    slices = checkpoint(
        _merge_parts(parts, _SLICE_KEYS, "window", hash_if=in_one_slice), "chat-slices"
    )
    digests = slices.where(in_one_slice).select(
        "conv_id", *_COUNT_COLUMNS, *_TEXT_COLUMNS
    )
    longer = slices.where(~in_one_slice)
    if not longer.isEmpty():
        as_bytes = longer.withColumns(
            {name: F.col(name).cast("binary") for name in _TEXT_COLUMNS}
        )
        in_order = as_bytes.repartition("conv_id").sortWithinPartitions(_SLICE_KEYS)
        stream = partial(_stream_digests, schema=to_arrow_schema(digests.schema))
        digests = digests.union(in_order.mapInArrow(stream, digests.schema))
    return digests.select(
        "conv_id",
        "n_turns",
        F.col("turns").alias("turns_sha256"),
        "loss_chars",
        F.col("loss_text").alias("loss_sha256"),
        "formatted_chars",
        "n_windows",
    )


def _stream_digests(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Add up the counts and hash the texts of slices that are sorted by conversation and slice."""
    rows = (
        batch.slice(at, 1).to_pylist()[0]
        for batch in batches
        for at in range(batch.num_rows)
    )
    for conv_id, slices in groupby(rows, itemgetter("conv_id")):
        totals, hashes = dict.fromkeys(_COUNT_COLUMNS, 0), {
            name: sha256() for name in _TEXT_COLUMNS
        }
        for row in slices:
            for name in _COUNT_COLUMNS:
                totals[name] += row[name]
            for name in _TEXT_COLUMNS:
                hashes[name].update(row[name])
        digests = {name: state.hexdigest() for name, state in hashes.items()}
        yield pa.RecordBatch.from_pylist(
            [{"conv_id": conv_id, **totals, **digests}], schema
        )


def _merge_parts(
    parts: DataFrame, keys: list[str], order: str, hash_if: Column
) -> DataFrame:
    """Add up each group's counts, and join its texts in order or replace them by their hashes."""

    def joined(name: str) -> Column:
        text = F.array_join(F.col("parts")[name], "")
        return F.when(hash_if, F.sha2(text, 256)).otherwise(text)

    in_order = F.sort_array(F.collect_list(F.struct(order, *_TEXT_COLUMNS))).alias(
        "parts"
    )
    totals = [F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    gathered = parts.groupBy(*keys, "n_slices").agg(in_order, *totals)
    return gathered.withColumns({name: joined(name) for name in _TEXT_COLUMNS}).drop(
        "parts"
    )


def _with_slice_overlap(
    rows: DataFrame, slice_turns: int, budget: WindowBudget
) -> DataFrame:
    """Add each row's ``origin``, and copy the last turns of every slice into the next."""
    is_late = F.pmod("turn", F.lit(slice_turns)) >= slice_turns - budget.history_turns
    origins = F.when(is_late, F.lit([_OWN, _HANDED_ON])).otherwise(F.lit([_OWN]))
    moved = F.col("slice") + (F.col("origin") == _HANDED_ON).cast("long")
    return rows.withColumn("origin", F.explode(origins)).withColumn("slice", moved)


def _slice_metadata(rows: DataFrame) -> DataFrame:
    """Tell each slice of a longer conversation its ``n_slices`` and the system turn, if any."""
    if_system = F.when(F.col("role") == "system", F.struct("role", "text", "tokens"))
    earliest = F.min(F.struct("turn", "role", if_system.alias("system")))["system"]
    by_slice = Window.partitionBy("conv_id").orderBy("slice")
    return (
        rows.groupBy(_SLICE_KEYS)
        .agg(earliest.alias("system"))
        .withColumns(
            {
                "system": F.first("system").over(by_slice),
                "origin": F.when(F.rank().over(by_slice) > 1, _OPENING).otherwise(
                    _CONTINUED
                ),
                "n_slices": F.count("*").over(by_slice.rowsBetween(*_UNBOUNDED_FRAME)),
            }
        )
        .where(F.col("n_slices") > 1)
        .select(*_SLICE_KEYS, "system.*", "origin", "n_slices")
    )


def _with_prefix_sums(rows: DataFrame) -> DataFrame:
    """Add ``n_slices``, the ``system_tokens``, and each turn's ``start`` and ``end`` after them."""
    order = "origin", F.asc_nulls_last("turn"), "role", "text"
    in_order = Window.partitionBy(_SLICE_KEYS).orderBy(*order)
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    if_system = F.when(F.col("role") == "system", F.col("tokens")).otherwise(0)
    system_tokens = F.first(if_system).over(so_far)
    end = F.sum("tokens").over(so_far) - system_tokens
    n_slices = F.coalesce(
        F.max("n_slices").over(in_order.rowsBetween(*_UNBOUNDED_FRAME)), F.lit(1)
    )
    return (
        rows.withColumns(
            {"system_tokens": system_tokens, "end": end, "n_slices": n_slices}
        )
        .where(F.col("origin") != _CONTINUED)
        .withColumn("start", F.col("end") - F.col("tokens"))
    )


def _with_window(turns: DataFrame, budget: WindowBudget) -> DataFrame:
    """Add the ``window`` that introduces each turn.

    Span ``n`` of a slice's tokens is ``room`` long and starts at ``n * stride``. A turn goes
    to the first span that holds its end, or alone just before it if it starts outside that span.
    """
    room = F.greatest(budget.tokens - F.col("system_tokens"), F.lit(1))
    stride = F.greatest(room - budget.history_tokens, F.ceil(room / 2))
    span = F.greatest(F.ceil((F.col("end") - room) / stride), F.lit(0))
    start = F.col("start")
    window = 2 * span - (start < span * stride).cast("long")
    # The turn after the system turn stays with it, whatever its length.
    return turns.withColumn("window", F.when(start <= 0, 0).otherwise(window))


def _collect_window_turns(turns: DataFrame, budget: WindowBudget) -> DataFrame:
    """Return each window's ``members``, of which the first ``repeated_turns`` are not new."""
    turn = F.struct("start", "end", "tokens", "role", "text")
    in_order = Window.partitionBy(_SLICE_KEYS).orderBy("start")
    recent = [
        F.lag(turn, back).over(in_order) for back in range(budget.history_turns, 0, -1)
    ]
    first = F.first(turn).over(in_order)
    new = F.col("new")
    start = F.col("new")[0]["start"]

    def is_repeated(old: Column, at: Column) -> Column:
        needed = F.col("system_tokens") + F.element_at(new, -1)["end"] - old["start"]
        is_recent = old["start"] >= F.greatest(start - budget.history_tokens, F.lit(0))
        # The system turn comes first, and is repeated unless it is itself new.
        as_system = F.when(at == 0, old["start"] < start)
        return as_system.otherwise(is_recent & (needed <= budget.tokens))

    return (
        turns.withColumn("earlier", F.array(F.when(first["end"] == 0, first), *recent))
        .where(F.col("origin") == _OWN)
        .groupBy(*_SLICE_KEYS, "window", "system_tokens", "n_slices")
        .agg(
            F.sort_array(F.collect_list(turn)).alias("new"),
            F.min_by("earlier", "start").alias("earlier"),
        )
        .withColumn("members", F.concat(F.filter("earlier", is_repeated), new))
        .withColumn("repeated_turns", F.size("members") - F.size(new))
    )


def _render_window(members: Column, repeated: Column, template: ChatTemplate) -> Column:
    """Return the ``text`` and ``loss_spans`` of a window's turns."""

    def written(member: Column, at: Column) -> Column:
        return F.struct(
            template.header(member["role"]).alias("header"),
            template.escape(member["text"]).alias("body"),
            ((member["role"] == "assistant") & (at >= repeated)).alias("learned"),
        )

    def state(length: Column, spans: Column) -> Column:
        return F.struct(length.alias("length"), spans.alias("spans"))

    def pass_turn(so_far: Column, turn: Column) -> Column:
        start = so_far["length"] + F.length(turn["header"])
        end = start + F.length(turn["body"])
        marked = F.array_append(
            so_far["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(turn["learned"], marked).otherwise(so_far["spans"])
        return state(end + len(template.closing), spans)

    def whole_turn(turn: Column) -> Column:
        return F.concat(turn["header"], turn["body"], F.lit(template.closing))

    nothing = state(F.lit(0), F.array().cast("array<struct<start: int, end: int>>"))
    return bind(
        F.transform(members, written),
        lambda turns: F.struct(
            F.array_join(F.transform(turns, whole_turn), "").alias("text"),
            F.aggregate(turns, nothing, pass_turn)["spans"].alias("loss_spans"),
        ),
    )
