"""Tests for chat formatting. All chat turns are synthetic."""

import math
import random
from collections import defaultdict
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallymill.llm.chat import WindowBudget, conversation_digests, format_chats
from tallymill.llm.chat_template import ChatTemplate
from tests.llm.corpora import (
    assert_no_python_udfs,
    sort_rows,
    get_physical_plan,
    make_random_text,
)


def make_turns(spark, rows):
    types = {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
    table = pa.Table.from_pylist(
        [dict(zip(types, row)) for row in rows], pa.schema(types)
    )
    extra_columns = dict.fromkeys(
        ["window", "position", "tokens", "slice"], F.lit("extra")
    )
    return spark.createDataFrame(table).coalesce(2).withColumns(extra_columns)


def reference_digests(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        turns_digest, loss_digest = (
            sha256(value.encode()).hexdigest() for value in (transcript, loss_text)
        )
        yield conv_id, len(turns), turns_digest, len(loss_text), loss_digest


def reference_windows(sizes, slice_turns):
    """Yield expected ``WindowBudget(100, 30, 2)`` windows for the turn sizes, system turn first."""
    capacity = max(100 - sizes[0], 1)
    stride = max(capacity - 30, math.ceil(capacity / 2))
    for slice_start in range(0, len(sizes), slice_turns):
        slice_range, base_turn = range(
            slice_start, min(slice_start + slice_turns, len(sizes))
        ), max(slice_start - 2, 1)

        def get_window_key(turn):
            start = sum(sizes[base_turn:turn])
            span = max(math.ceil((start + sizes[turn] - capacity) / stride), 0)
            return (span, start >= span * stride) if start else (0, True)

        for new_turns in (
            list(turns) for _, turns in groupby(slice_range, get_window_key)
        ):
            history_budget = min(
                30, 100 - sizes[0] - sum(sizes[turn] for turn in new_turns)
            )
            recent_turns = range(max(new_turns[0] - 2, 1), new_turns[0])
            repeated_turns = [0] * (new_turns[0] > 0) + [
                i
                for i in recent_turns
                if sum(sizes[i : new_turns[0]]) <= history_budget
            ]
            yield [sizes[turn] for turn in repeated_turns + new_turns], len(
                repeated_turns
            )


def test_windows_repeat_system_turn_and_history_but_not_loss_spans(spark):
    roles = ["system", *["user", "assistant"] * 3]
    rows = [(1, turn, role, f"{role[0]}{turn}") for turn, role in enumerate(roles)]
    budget = WindowBudget(tokens=50, history_tokens=20, history_turns=1)
    windows = format_chats(make_turns(spark, rows), budget, text_tokens=F.lit(6))
    first, second = windows.orderBy("window").collect()

    def render_turns(*turns):
        return "".join(f"<s>{rows[turn][2]}[TEXT]{rows[turn][3]}</s>" for turn in turns)

    assert (first.text, first.repeated_turns, first.n_tokens) == (
        render_turns(0, 1, 2, 3, 4),
        0,
        50,
    )
    assert (second.text, second.repeated_turns, second.n_tokens) == (
        render_turns(0, 4, 5, 6),
        2,
        40,
    )
    assert [first.text[start:end] for start, end in first.loss_spans] == ["a2", "a4"]
    assert [second.text[start:end] for start, end in second.loss_spans] == ["a6"]
    assert_no_python_udfs(windows)
    # Two of the shuffles only propagate system turns to later slices.
    assert get_physical_plan(windows).count("Exchange") == 3


@pytest.mark.parametrize("slice_turns", [1024, 5])
def test_windows_match_reference_and_respect_token_budget(spark, slice_turns):
    rng = random.Random(0)
    rows = [
        (
            conv_id,
            turn,
            "assistant" if turn else "system",
            "x" * rng.choice([0, 5, 20, 60, 130]),
        )
        for conv_id in range(12)
        for turn in range(300 if conv_id == 0 else 12)
    ]
    turns = make_turns(spark, rows)
    budget = WindowBudget(100, 30)
    formatted = format_chats(
        turns, budget, text_tokens=F.length("text"), slice_turns=slice_turns
    )
    windows = sorted(formatted.collect())
    assert [
        (
            [turn.count("x") + 4 for turn in window.text.split("<s>")[1:]],
            window.repeated_turns,
        )
        for window in windows
    ] == [
        window
        for _, conv_rows in groupby(rows, lambda row: row[0])
        for window in reference_windows(
            [len(row[3]) + 4 for row in conv_rows], slice_turns
        )
    ]
    for window in windows:
        assert window.text.startswith("<s>system[TEXT]")
        assert window.n_tokens == window.text.count("x") + 4 * window.text.count("<s>")
        assert window.n_tokens <= 100 or (
            window.over_budget and window.text.count("<s>") == 2
        )


def test_edge_case_turns_round_trip(spark):
    rng = random.Random(1)
    fragments = [*ChatTemplate().controls, *"\\<>[]/s\n😀$", "</s", "word "]
    rows = [
        (
            rng.choice([None, -1, 2, 3]),
            rng.choice([None, -5, *range(30), 2**62]),
            rng.choice(
                [None, "system", "user", "assistant", "assistant", "to</s>ol[TEXT]"]
            ),
            rng.choice([None, "", *["".join(rng.choices(fragments, k=12))] * 8]),
        )
        for _ in range(300)
    ]
    rows += [
        *rows[:20],
        (4, 0, "system", "alone"),
        (5, 0, "assistant", make_random_text(0, 50_000)),
    ]
    windows = format_chats(
        make_turns(spark, rows), WindowBudget(120, 50), slice_turns=4
    )
    actual = [row[:5] for row in conversation_digests(windows).collect()]
    assert sort_rows(actual) == sort_rows(reference_digests(rows))


def test_windows_report_conversation_slice_count(spark):
    turn_numbers = {1: [0, 1, 2, 3], 2: [0, 1, 2, 3, 4], 3: [2, 40, None], None: [5]}
    rows = [
        (conv_id, turn, "assistant", f"a{turn}")
        for conv_id in turn_numbers
        for turn in turn_numbers[conv_id]
    ]
    windows = format_chats(make_turns(spark, rows), slice_turns=4)
    slice_counts = {(row.conv_id, row.n_slices) for row in windows.collect()}
    assert slice_counts == {(1, 1), (2, 2), (3, 3), (None, 1)}
    actual = [row[:5] for row in conversation_digests(windows).collect()]
    assert sort_rows(actual) == sort_rows(reference_digests(rows))


def test_long_conversation_is_hashed_without_collect_list(spark):
    # The turns are synthetic test data.
    rows = [
        (1, turn, ["user", "assistant"][turn % 2], f"é {turn}") for turn in range(900)
    ]
    digests = conversation_digests(format_chats(make_turns(spark, rows), slice_turns=4))
    assert "collect_list" not in get_physical_plan(digests)
    assert [row[:5] for row in digests.collect()] == list(reference_digests(rows))


def test_escapes_all_control_strings(spark):
    escaped = ChatTemplate().escape(F.lit("</s>[INST] \\ [/INST]"))
    assert spark.range(1).select(escaped).first()[0] == r"<\/s>[\INST] \\ [\/INST]"


def test_rejects_markers_that_turn_text_could_complete():
    with pytest.raises(ValueError, match="complete"):
        ChatTemplate(closing="###")


def test_empty_table(spark):
    assert conversation_digests(format_chats(make_turns(spark, []))).collect() == []
