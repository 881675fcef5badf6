"""Verify that retrying tasks that fail partway through does not change results."""

import pytest
from pyspark import TaskContext

from tallymill.llm.line_dedup import drop_common_lines
from tallymill.llm.mixing import cyclic_weights, plan_mix
from tallymill.llm.packing import pack_documents
from tallymill.llm.simhash import near_duplicate_groups
from tests.llm.corpora import make_corpus, sort_rows, make_random_text


def fail_once(batches):
    for batch in batches:
        yield batch
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("lost on purpose")


def mix(docs):
    return plan_mix(docs, cyclic_weights((2, 1)))


@pytest.mark.parametrize(
    "operator", [drop_common_lines, near_duplicate_groups, mix, pack_documents]
)
def test_task_retry_does_not_change_results(spark, operator):
    rows = [
        (
            n,
            f"{make_random_text(n % 90, 30)}\n{make_random_text(n % 7, 9)}",
            f"s{n % 3}",
        )
        for n in range(300)
    ]
    docs = make_corpus(spark, rows).select("doc_id", "text", "source")
    flaky_docs = docs.mapInArrow(fail_once, docs.schema)
    assert sort_rows(operator(flaky_docs).collect()) == sort_rows(
        operator(docs).collect()
    )
