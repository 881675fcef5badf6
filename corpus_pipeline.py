"""Pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``. Its output is checkpointed to Parquet and
read back as the next stage's ``docs``, so a failure never recomputes more than one stage. All
stages except the last preserve their input columns.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.llm.frames import checkpoint
from tallymill.llm.line_dedup import drop_common_lines
from tallymill.llm.mixing import apply_mix, cyclic_weights, plan_mix
from tallymill.llm.packing import pack_documents
from tallymill.llm.quality import keep_good_documents
from tallymill.llm.queries import SOURCE_WEIGHTS, load
from tallymill.llm.simhash import drop_near_duplicates
from tallymill.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including all null and empty documents."""
    return keep_good_documents(docs)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove common lines from each document and recompute ``n_chars``; no rows are dropped."""
    metadata = F.struct("*").withField("text", F.lit("")).alias("row")
    cleaned = drop_common_lines(docs.select("doc_id", "text", metadata))
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.length("text").cast("long"))
    return cleaned.select(row.alias("row")).select("row.*")


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicate documents, keeping the lowest id in each group."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the source weights; a document appears up to three times with the same id."""
    return apply_mix(docs, plan_mix(docs, cyclic_weights(SOURCE_WEIGHTS)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack into 1,024-token sequences and return the segments with token ids and their checksum."""
    return pack_documents(docs).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_documents),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed segments."""
    docs = load(spark, sf_dir, "documents")
    *preprocessing_stages, (_, final_stage) = STAGES
    for name, stage in preprocessing_stages:
        docs = checkpoint(stage(spark, docs, sf_dir), name)
    return final_stage(spark, docs, sf_dir)


def main() -> None:
    """Run the pipeline from the command line."""
    parser = ArgumentParser(description=__doc__)
    parser.add_argument("input", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
