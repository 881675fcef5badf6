"""Detect licence notices with a trained paragraph classifier.

A logistic regression over unigrams and bigrams assigns each paragraph a licence family or
``unknown``. Each prediction is then confirmed by comparing the paragraph with that family's
templates.

The model is fitted on a bounded sample and embedded in the query plan as a literal hash table.
The scan itself is a single pass of SQL functions with no shuffle.
"""

import zlib
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.columns import bind
from tallymill.llm import softmax
from tallymill.llm.expressions import constant, indexes, text_or_empty
from tallymill.llm.frames import with_fields
from tallymill.llm.licence_notices import (
    TEMPLATES,
    UNKNOWN,
    generate_labelled_paragraphs,
)

# A line break ends a paragraph unless it is a line wrap: it falls mid-sentence after 50 to 100
# characters, and the next line contains a letter, possibly after comment markers.
PARAGRAPH_END = r"(?m)\n(?!(?<=^.{49,99}[^.!?\s]\r?\n)[^\p{L}\n]*\p{L})"
# English stop words. A feature must contain at least one other word.
_FUNCTION_WORDS = frozenset(
    "a an and are as at be by for in is it of on or that the this to was with".split()
)
# Every Nth example is held out of training for calibration.
_HOLDOUT_INTERVAL = 5
_MIN_FEATURE_EXAMPLES = 3
_BUCKETS = 512


@dataclass(frozen=True)
class LicenceModel:
    """Classifier weights and template bigrams, in ``families`` order with ``unknown`` first."""

    families: Sequence[str]
    intercepts: Sequence[float]
    weights: Mapping[str, Sequence[float]]
    template_pairs: Sequence[Sequence[Sequence[str]]]


def train_licence_model(
    spark: SparkSession,
    examples: DataFrame | None = None,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    *,
    max_examples: int = 20_000,
    max_features: int = 5_000,
    penalty: float = 0.3,
) -> LicenceModel:
    """Fit and calibrate a model on at most ``max_examples`` rows of ``text`` and ``family``.

    If ``examples`` is omitted, they are generated from ``templates``. A null family is treated as
    ``unknown``. Features are the ``max_features`` unigrams and bigrams with the highest document
    frequency, excluding those whose weights ``penalty`` shrinks to zero.
    """
    if examples is None:
        examples = _create_paragraph_df(spark, generate_labelled_paragraphs(templates))
    sample = examples.select(
        "text", F.coalesce("family", F.lit(UNKNOWN)).alias("family")
    )
    sample = sample.orderBy(F.xxhash64("text", "family")).limit(max_examples)
    rows = sample.select(
        "family", bind(_tokenize(text_or_empty()), _ngrams).alias("grams")
    ).collect()
    if not rows:
        raise ValueError("there are no examples to train on")

    families = [UNKNOWN, *sorted({row.family for row in rows} - {UNKNOWN})]
    doc_freq = Counter(ngram for row in rows for ngram in row.grams)
    ngrams = [
        ngram
        for ngram, count in doc_freq.most_common()
        if count >= _MIN_FEATURE_EXAMPLES
        and not _FUNCTION_WORDS.issuperset(ngram.split())
    ][:max_features]
    feature_ids = {ngram: i for i, ngram in enumerate(ngrams, start=1)}

    def build_split(held_out: bool) -> softmax.SparseExamples:
        split_rows = [
            row
            for i, row in enumerate(rows, 1)
            if (i % _HOLDOUT_INTERVAL == 0) == held_out
        ]
        features = [
            [feature_ids[ngram] for ngram in row.grams if ngram in feature_ids]
            for row in split_rows
        ]
        return softmax.SparseExamples(
            features, [families.index(row.family) for row in split_rows]
        )

    fitted = softmax.fit(
        build_split(held_out=False), len(ngrams) + 1, len(families), penalty
    )
    intercepts, *weights = (
        softmax.calibrate(fitted, build_split(held_out=True)).round(3).tolist()
    )
    return LicenceModel(
        families,
        intercepts,
        {ngram: row for ngram, row in zip(ngrams, weights) if any(row)},
        _template_bigrams(spark, templates, families),
    )


def scan_licences(
    docs: DataFrame,
    model: LicenceModel,
    *,
    separator: str = PARAGRAPH_END,
    min_probability: float = 0.5,
    min_overlap: float = 0.6,
) -> DataFrame:
    """Add ``notices`` (paragraphs classified as licence notices) and the confirmed ``licences``.

    Paragraphs are split on the regex ``separator``; the default keeps a line-wrapped notice in one
    paragraph. Each notice has a 0-based ``paragraph`` index, a ``family``, that family's
    ``probability``, and ``overlap``: the largest fraction of any of the family's templates' bigrams
    that it contains. It is ``confirmed`` if the overlap is at least ``min_overlap``. A paragraph is
    unknown unless a family reaches ``min_probability``; ties go to the first family by name.

    ``licences`` is sorted and distinct. Both arrays are empty for null or empty text. Every row is
    scanned independently and in full.
    """
    vocabulary = {
        word for ngram in model.weights for word in ngram.split()
    } - _FUNCTION_WORDS

    def detect_notice(paragraph: Column, index: Column) -> Column:
        def classify_words(words: Column) -> Column:
            # A paragraph with no vocabulary words has no features, so it is unknown.
            has_features = F.exists(words, lambda word: word.isin(sorted(vocabulary)))
            return F.when(has_features, bind(_ngrams(words), classify_ngrams))

        def classify_ngrams(ngrams: Column) -> Column:
            return bind(
                _predict_family(ngrams, model),
                lambda prediction: build_notice(prediction, ngrams),
            )

        def build_notice(prediction: Column, ngrams: Column) -> Column:
            candidate = F.struct(
                index.alias("paragraph"),
                constant(model.families, "array<string>")[prediction["family"]].alias(
                    "family"
                ),
                prediction["probability"].alias("probability"),
                _template_overlap(ngrams, prediction["family"], model).alias("overlap"),
            )
            notice = bind(
                candidate, lambda x: x.withField("confirmed", x.overlap >= min_overlap)
            )
            return F.when(
                (prediction["family"] > 0)
                & (prediction["probability"] >= min_probability),
                notice,
            )

        return bind(_tokenize(paragraph), classify_words)

    def build_outputs(notices: Column) -> Column:
        confirmed = F.filter(notices, lambda notice: notice["confirmed"])["family"]
        licences = F.sort_array(F.array_distinct(confirmed))
        return F.struct(notices.alias("notices"), licences.alias("licences"))

    notices = F.array_compact(
        F.transform(F.split(text_or_empty(), separator), detect_notice)
    )
    return with_fields(docs, bind(notices, build_outputs))


def _create_paragraph_df(
    spark: SparkSession, rows: Sequence[Mapping[str, str]]
) -> DataFrame:
    rows_literal = constant(rows, "array<struct<text: string, family: string>>")
    return spark.range(1, numPartitions=1).select(F.inline(rows_literal))


def _template_bigrams(
    spark: SparkSession, templates: Mapping[str, Sequence[str]], families: Sequence[str]
) -> list[list[list[str]]]:
    records = [
        {"text": text, "family": name} for name in templates for text in templates[name]
    ]
    bigrams = bind(
        _tokenize(F.col("text")), lambda words: F.array_distinct(_bigrams(words))
    )
    rows = (
        _create_paragraph_df(spark, records)
        .select("family", bigrams.alias("pairs"))
        .collect()
    )
    return [
        [row.pairs for row in rows if row.family == name and row.pairs]
        for name in families
    ]


def _tokenize(paragraph: Column) -> Column:
    normalized = F.replace(F.lower(paragraph), F.lit("licenc"), F.lit("licens"))
    return F.regexp_extract_all(normalized, F.lit(r"[\p{L}0-9]+"), 0)


def _bigrams(words: Column) -> Column:
    starts = indexes(F.size(words) - 1)
    return F.transform(starts, lambda i: F.concat_ws(" ", words[i], words[i + 1]))


def _ngrams(words: Column) -> Column:
    return F.array_union(words, _bigrams(words))


def _predict_family(ngrams: Column, model: LicenceModel) -> Column:
    """Return the index of the most probable ``family`` and its ``probability``."""
    # Spark map lookups are linear scans, so hash the weights into many small buckets.
    buckets = [{} for _ in range(_BUCKETS)]
    for ngram, row in model.weights.items():
        buckets[zlib.crc32(ngram.encode()) % _BUCKETS][ngram] = row
    weight_table = constant(buckets, "array<map<string, array<double>>>")

    def lookup_weights(ngram: Column) -> Column:
        return weight_table[(F.crc32(ngram.cast("binary")) % _BUCKETS).cast("int")][
            ngram
        ]

    def select_top_family(logits: Column) -> Column:
        max_logit = F.array_max(logits)
        exp_sum = F.aggregate(
            logits, F.lit(0.0), lambda acc, logit: acc + F.exp(logit - max_logit)
        )
        family = (F.array_position(logits, max_logit) - 1).cast("int")
        return F.struct(family.alias("family"), (1 / exp_sum).alias("probability"))

    return F.aggregate(
        F.array_compact(F.transform(ngrams, lookup_weights)),
        constant(model.intercepts, "array<double>"),
        lambda logits, row: F.zip_with(
            logits, row, lambda logit, weight: logit + weight
        ),
        select_top_family,
    )


def _template_overlap(ngrams: Column, family: Column, model: LicenceModel) -> Column:
    templates = constant(model.template_pairs, "array<array<array<string>>>")[family]
    overlaps = F.transform(
        templates,
        lambda bigrams: F.size(F.array_intersect(ngrams, bigrams)) / F.size(bigrams),
    )
    return F.coalesce(F.array_max(overlaps), F.lit(0.0))
