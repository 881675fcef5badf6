"""Queries that run each corpus operator on a data directory and summarize its output for validation."""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.llm.expressions import text_or_empty
from tallymill.llm.licences import scan_licences, train_licence_model
from tallymill.llm.line_dedup import drop_common_lines
from tallymill.llm.mixing import cyclic_weights, plan_mix
from tallymill.llm.neighbours import nearest_neighbours
from tallymill.llm.packing import pack_documents
from tallymill.llm.quality import REPEATED_PHRASES, TOO_SHORT, apply_quality_rules
from tallymill.llm.secret_scan import BASIC_DETECTORS, scan_secrets
from tallymill.llm.simhash import near_duplicate_groups
from tallymill.llm.suffix_dedup import remove_repeated_strings
from tallymill.storage import join_path

# Weights for the standard mix, assigned round-robin to the sources sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(join_path(data_dir, f"{name}.parquet"))


def statement(name: str) -> str:
    """Read the DuckDB statement from ``<name>.sql`` in this package."""
    return Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id among its near duplicates."""
    groups = near_duplicate_groups(load(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def hilbert_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is a multiple of 100."""
    return nearest_neighbours(
        load(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0
    )


def retrieval_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens and return the pieces with checksums."""
    pieces = pack_documents(load(spark, data_dir, "documents"))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def balanced_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a mix the same size as the corpus."""
    plan = plan_mix(load(spark, data_dir, "documents"), cyclic_weights(SOURCE_WEIGHTS))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def repeated_string_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every repeated 400-byte substring and hash each document's remaining text."""
    n_bytes = F.octet_length(text_or_empty()).cast("long")
    return remove_repeated_strings(load(spark, data_dir, "documents")).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        _sha256("kept").alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic text metrics and whether it passes the quality rules."""
    metrics = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    quality_df = apply_quality_rules(load(spark, data_dir, "documents"), report=metrics)
    base_failed = TOO_SHORT.rejects(quality_df) | REPEATED_PHRASES.rejects(quality_df)
    return quality_df.select(
        "doc_id", *metrics, base_failed.alias("base_failed"), "kept"
    )


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's confirmed licence families and notice counts."""
    scanned_df = scan_licences(
        load(spark, data_dir, "documents"), train_licence_model(spark)
    )
    notices = F.col("notices")
    return scanned_df.select(
        "doc_id",
        F.array_join("licences", ",").alias("licences"),
        F.size(notices).cast("long").alias("n_predicted"),
        F.size(F.array_remove(notices["confirmed"], False))
        .cast("long")
        .alias("n_confirmed"),
        F.array_max(notices["probability"]).alias("top_probability"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secret spans, and count and hash the basic detectors' plaintext matches."""
    basic_kinds = [detector.kind for detector in BASIC_DETECTORS]

    def filter_plaintext(*kinds: str) -> Column:
        return F.filter(
            "secrets",
            lambda secret: secret.kind.isin(*kinds) & (F.size(secret.encodings) == 0),
        )

    def format_spans(secrets: Column) -> Column:
        spans = F.transform(
            secrets,
            lambda secret: F.concat_ws(":", secret.kind, secret.start, secret.end),
        )
        return F.array_join(spans, ",")

    return scan_secrets(load(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_plaintext(kind)).cast("long").alias(f"n_{kind}")
            for kind in basic_kinds
        ),
        _sha256(format_spans(filter_plaintext(*basic_kinds))).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines shared by three or more documents and hash each document's remaining text."""
    deduped_df = drop_common_lines(load(spark, data_dir, "documents"))
    return deduped_df.select(
        "doc_id", "n_lines", "n_dropped", _sha256("text").alias("kept_sha256")
    )


def _sha256(content: Column | str) -> Column:
    return F.sha2(content, 256)
