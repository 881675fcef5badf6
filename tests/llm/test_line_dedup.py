from tallymill.llm.line_dedup import drop_common_lines
from tests.llm.corpora import (
    assert_no_python_udfs,
    make_corpus,
    sort_rows,
    make_edge_case_rows,
)

FOOTER = "subscribe to our newsletter"
OUTPUT_COLUMNS = ("doc_id", "text", "n_lines", "n_dropped")


def run_line_dedup(spark, rows):
    return sort_rows(
        drop_common_lines(make_corpus(spark, rows)).select(*OUTPUT_COLUMNS).collect()
    )


def test_keeps_common_line_only_in_document_with_max_id(spark):
    rows = [
        (1, f"a\n{FOOTER}\nb\n{FOOTER}"),
        (2, f"\t{FOOTER.upper()} \r"),
        (3, f"{FOOTER}\n\n{FOOTER}\n"),
        (None, f"{FOOTER}\nc"),
    ]
    expected = [
        (1, "a\nb", 4, 2),
        (2, "", 1, 1),
        (3, rows[2][1], 4, 0),
        (None, "c", 2, 1),
    ]
    assert run_line_dedup(spark, rows) == sort_rows(expected)


def test_keeps_short_lines_rare_lines_and_non_ascii_case_variants(spark):
    rows = [
        (1, f"{'é' * 19}\n{FOOTER}\n{FOOTER}\n{'É' * 20}"),
        (2, f"{'é' * 19}\n{FOOTER}\n{'É' * 20}"),
        (2, f"{FOOTER}"),
        (3, f" {'é' * 19} \n{'é' * 20}"),
    ]
    assert run_line_dedup(spark, rows) == sort_rows(
        (*row, row[1].count("\n") + 1, 0) for row in rows
    )


def test_rows_with_duplicate_ids_are_cleaned_independently(spark):
    rows = [
        (1, f"{FOOTER}\nx"),
        (1, f"y\n{FOOTER}"),
        (1, f"y\n{FOOTER}"),
        (2, FOOTER),
        (3, FOOTER),
    ]
    assert [row[1] for row in run_line_dedup(spark, rows)] == [
        "x",
        "y",
        "y",
        "",
        FOOTER,
    ]


def test_handles_line_in_every_document_and_very_long_document(spark):
    rows = [(n, f"own {n}\n{FOOTER}") for n in range(1, 300)] + [
        (0, f"{FOOTER}\nx\n" * 20_000)
    ]
    expected = [(n, f"own {n}", 2, 1) for n in range(1, 299)]
    expected += [(299, f"own 299\n{FOOTER}", 2, 0), (0, "x\n" * 20_000, 40_001, 20_000)]
    assert run_line_dedup(spark, rows) == sort_rows(expected)


def test_preserves_edge_case_rows_and_extra_columns(spark):
    docs = make_corpus(spark, make_edge_case_rows())
    result = drop_common_lines(docs)
    assert result.columns == [*docs.columns, "n_lines", "n_dropped"]
    expected = [
        (doc_id, text or "", "extra", 0) for doc_id, text in make_edge_case_rows()
    ]
    actual = result.select("doc_id", "text", "row_key", "n_dropped").collect()
    assert sort_rows(actual) == sort_rows(expected)
    assert_no_python_udfs(result)


def test_empty_table(spark):
    assert run_line_dedup(spark, []) == []
