from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallymill.staging import stage
from tests.llm.corpora import make_corpus, make_edge_case_rows, make_random_text

FOOTER = "read more in our weekly newsletter"


def test_each_stage_processes_previous_stage_output(spark):
    rows = [(n, f"{make_random_text(n, 100)}\n{FOOTER}", "a") for n in (1, 2, 3)]
    rows += [
        (4, make_random_text("twin", 900), "b"),
        (5, make_random_text("twin", 901).replace("a", "A"), "b"),
    ]
    rows += [(6, "far too short", "a"), *make_edge_case_rows()]
    docs = make_corpus(spark, rows).withColumn("n_chars", F.length("text").cast("long"))
    results = []
    for name, stage_fn in corpus_pipeline.STAGES:
        results.append(
            stage(stage_fn(spark, results[-1] if results else docs, ""), name)
        )
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    filtered, line_deduped, doc_deduped, mixed, chunks = (
        result.collect() for result in results
    )

    def count_ids(stage_rows):
        return Counter(row.doc_id for row in stage_rows)

    assert (
        count_ids(filtered)
        == count_ids(line_deduped)
        == Counter([1, 2, 3, 4, 5, None, 903, 904, 904, 905, 905])
    )
    assert [row.doc_id for row in line_deduped if FOOTER in row.text] == [3]
    assert all(row.n_chars == len(row.text) for row in line_deduped)
    assert count_ids(doc_deduped) == Counter([1, 2, 3, 4, None, 903, 904, 905, 905])
    assert [count_ids(mixed)[n] for n in (1, 2, 3, 4, 5)] == [3, 3, 3, 3, 0]
    assert count_ids(chunk for chunk in chunks if chunk.start == 0) == count_ids(mixed)


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "")]], ids=["empty", "all rejected"]
)
def test_output_is_empty_without_valid_documents(spark, tmp_path, rows):
    make_corpus(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
