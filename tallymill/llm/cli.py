"""Apply one corpus operator to a Parquet table, and write its result to a new folder."""

import json
from argparse import ArgumentParser
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.llm.chat import WindowBudget, format_chats
from tallymill.llm.licences import scan_licences, train_licence_model
from tallymill.llm.line_dedup import drop_common_lines
from tallymill.llm.mixing import apply_mix, fixed_weights, plan_mix
from tallymill.llm.neighbours import CurveSearchConfig, nearest_neighbours
from tallymill.llm.packing import assemble_sequences, pack_documents
from tallymill.llm.quality import keep_good_documents
from tallymill.llm.secret_scan import redact_secrets, scan_secrets
from tallymill.llm.simhash import drop_near_duplicates
from tallymill.llm.suffix_dedup import remove_repeated_strings
from tallymill.session import build_session


def _scan_licences(docs: DataFrame, **options) -> DataFrame:
    return scan_licences(docs, train_licence_model(docs.sparkSession), **options)


def _redact(docs: DataFrame, **options) -> DataFrame:
    return scan_secrets(docs, **options).withColumn(
        "text", redact_secrets(F.col("text"), F.col("secrets"))
    )


def _mix(docs: DataFrame, weights: Mapping[str, float], **options) -> DataFrame:
    return apply_mix(docs, plan_mix(docs, fixed_weights(weights), **options))


def _pack(docs: DataFrame, window: int = 1024, **options) -> DataFrame:
    return assemble_sequences(pack_documents(docs, window, **options), window)


def _format_chats(turns: DataFrame, **budget_options) -> DataFrame:
    return format_chats(turns, WindowBudget(**budget_options))


def _find_neighbours(
    vectors: DataFrame, queries: str = "true", k: int = 10, **search
) -> DataFrame:
    return nearest_neighbours(vectors, F.expr(queries), k, CurveSearchConfig(**search))


COMMANDS: dict[str, tuple[Callable[..., DataFrame], str]] = {
    "quality": (keep_good_documents, "Keep the documents that break no quality rule."),
    "lines": (drop_common_lines, "Drop the lines that many documents share."),
    "near-duplicates": (
        drop_near_duplicates,
        "Keep one document of each group of near copies.",
    ),
    "repeats": (
        remove_repeated_strings,
        "Add the spans of long repeats, and the bytes outside.",
    ),
    "licences": (_scan_licences, "Add each document's licence notices."),
    "redact": (_redact, "Replace credentials in the texts, and list where they were."),
    "mix": (
        _mix,
        "Repeat or leave out documents to meet the 'weights' of their sources.",
    ),
    "pack": (
        _pack,
        "Pack related documents into token sequences of one 'window' each.",
    ),
    "chats": (
        _format_chats,
        "Format conversations as windows of so many 'tokens', with loss masks.",
    ),
    "neighbours": (
        _find_neighbours,
        "Find the 'k' nearest to each row that meets the SQL 'queries'.",
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command. Existing output is never overwritten."""
    parser = ArgumentParser(prog="tallymill.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (operator, help_text) in COMMANDS.items():
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.add_argument("input", help="a Parquet file or folder")
        subparser.add_argument("output", help="a new folder for the result")
        subparser.add_argument(
            "--options",
            type=json.loads,
            default={},
            required=operator is _mix,
            help="the operator's settings, as JSON",
        )
        subparser.set_defaults(operator=operator)
    args = parser.parse_args(argv)
    input_df = build_session(f"tallymill {args.command}").read.parquet(args.input)
    args.operator(input_df, **args.options).write.parquet(args.output)
