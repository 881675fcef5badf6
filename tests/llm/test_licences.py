import textwrap

import pytest

from tallymill.llm.licence_notices import (
    TEMPLATES,
    UNKNOWN,
    generate_labelled_paragraphs,
)
from tallymill.llm.licences import scan_licences, train_licence_model
from tests.llm.corpora import (
    assert_no_python_udfs,
    make_corpus,
    make_edge_case_rows,
    get_physical_plan,
    make_random_text,
)

# Synthetic paragraphs that the model was not trained on.
HELD_OUT_SAMPLES = {
    "Our little library is released under the MIT licence, see the file beside it.": "MIT",
    '# Licensed under the Apache License, Version 2.0 (the "License");': "Apache",
    "It is distributed under the terms of the GNU General Public License.": "GPL",
    "Parts are licensed under the GNU Lesser General Public License.": "LGPL",
    "The server is released under the GNU Affero General Public License.": "AGPL",
    "Photo by a friend, licensed under CC BY-NC 2.0": "CC-BY-NC",
    "Photo by a friend, licensed under CC BY-SA 2.0": "CC-BY-SA",
    "Photo by a friend, licensed under CC BY 4.0": "CC-BY",
    "// SPDX-License-Identifier: BSD-3-Clause": "BSD",
    "© 2031 Some Company. ALL RIGHTS RESERVED.": "proprietary",
    "He lost his license after the race and moved to MIT.": None,
    "The general was released and all his rights were restored.": None,
    "Tables are reserved for the public under the new terms.": None,
    "Licensed under a scheme that nobody has heard of.": None,
}


@pytest.fixture(scope="module")
def model(spark):
    return train_licence_model(spark)


def test_classifies_unseen_notices_and_ignores_other_text(spark, model):
    scanned = scan_licences(
        make_corpus(spark, list(enumerate(HELD_OUT_SAMPLES))), model
    )
    expected = {
        text: [family] if family else [] for text, family in HELD_OUT_SAMPLES.items()
    }
    assert {row.text: row.licences for row in scanned.collect()} == expected
    assert_no_python_udfs(scanned)
    assert "Exchange" not in get_physical_plan(scanned)


@pytest.mark.parametrize(
    ("mark", "line_end"), [("", "\n"), (" * ", "\n"), ("# ", "\r\n")]
)
def test_wrapped_header_notice_is_one_paragraph(spark, model, mark, line_end):
    def make_header(family):
        wrapped = textwrap.wrap(TEMPLATES[family][-1], 68)
        return line_end.join(
            mark + line for line in ["A title", *wrapped, "", make_random_text(0, 30)]
        )

    families = ["MIT", "BSD", "ISC", "MPL", "GPL", "LGPL", "AGPL"]
    docs = make_corpus(spark, [(0, make_header(family), family) for family in families])
    actual = {
        row.source: [
            (notice.paragraph, notice.family, notice.overlap) for notice in row.notices
        ]
        for row in scan_licences(docs, model).collect()
    }
    assert actual == {family: [(1, family, 1.0)] for family in families}


def test_notices_on_adjacent_lines_are_detected_separately(spark, model):
    text = "The code of this library is released under the MIT License.\nAll rights reserved."
    (row,) = scan_licences(make_corpus(spark, [(0, text)]), model).collect()
    assert row.licences == ["MIT", "proprietary"]


def test_held_out_accuracy_and_calibration(spark, model):
    examples = generate_labelled_paragraphs(variants=2, seed=99)
    docs = make_corpus(spark, [(0, row["text"], row["family"]) for row in examples])
    scanned = scan_licences(docs, model).collect()
    is_correct = [
        (row.notices[0].family if row.notices else UNKNOWN) == row.source
        for row in scanned
    ]
    assert sum(is_correct) / len(is_correct) > 0.97
    errors = [
        notice.probability - (notice.family == row.source)
        for row in scanned
        for notice in row.notices
    ]
    assert abs(sum(errors) / len(errors)) < 0.03


def test_most_weights_are_zero(model):
    weights = [weight for row in model.weights.values() for weight in row]
    assert weights.count(0) > len(weights) / 2


def test_detects_notices_throughout_long_text_and_none_in_edge_case_rows(spark, model):
    text = f"All rights reserved.\n\n{make_random_text(0, 50_000)} Released under the MIT License. And so on"
    long_doc, *edge_case_rows = scan_licences(
        make_corpus(spark, [(1, text), *make_edge_case_rows()]), model
    ).collect()
    actual = [
        (notice.paragraph, notice.family, notice.overlap) for notice in long_doc.notices
    ]
    assert actual == [(0, "proprietary", 1.0), (2, "MIT", 1.0)]
    assert [(row.notices, row.licences) for row in edge_case_rows] == [([], [])] * len(
        make_edge_case_rows()
    )


def test_prediction_without_matching_template_is_not_confirmed(spark):
    # A synthetic licence whose training examples do not resemble its template.
    rows = [(0, "share the house way", "house"), (0, "nothing to see", None)] * 30
    examples = make_corpus(spark, rows).withColumnRenamed("source", "family")
    model = train_licence_model(spark, examples, {"house": ["granted by house rules"]})
    (row,) = scan_licences(make_corpus(spark, rows[:1]), model).collect()
    assert (
        [(notice.family, notice.confirmed) for notice in row.notices],
        row.licences,
    ) == (
        [("house", False)],
        [],
    )


def test_empty_table(spark, model):
    assert scan_licences(make_corpus(spark, []), model).collect() == []
