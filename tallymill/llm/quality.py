"""Filter low-quality documents with a short-circuiting rule cascade, using only SQL functions.

Each rule is first profiled on a sample to measure its cost and what it rejects. Rules are then
applied in descending order of rejections per unit cost, stopping at a document's first failure.
The order affects the cost and which rule is reported, but never whether a document is kept.
"""

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import bind
from tallymill.llm.expressions import text_or_empty, split_words
from tallymill.llm.frames import with_fields
from tallymill.llm.text_measures import MEASURES


@dataclass(frozen=True)
class Document:
    """Input to a rule: ``text``, ``words`` and any ``text_measures`` metric via ``doc[name]``."""

    text: Column
    words: Column
    known: Mapping[str, Column]

    def __getitem__(self, metric: str) -> Column:
        if metric in self.known:
            return self.known[metric]
        return MEASURES[metric](self.text, self.words).cast("long")


@dataclass(frozen=True)
class Rule:
    """A named predicate that rejects a document when true; a null result does not reject."""

    name: str
    rejects: Callable[[Document], Column]


TOO_SHORT = Rule("too_short", lambda doc: doc["n_words"] < 10)
REPEATED_PHRASES = Rule(
    "repeated_phrases", lambda doc: 100 * doc["n_repeat_words"] > 20 * doc["n_words"]
)
DEFAULT_RULES = (
    TOO_SHORT,
    REPEATED_PHRASES,
    Rule("symbol_heavy", lambda doc: 10 * doc["n_symbols"] > doc["n_words"]),
    Rule(
        "repeated_lines",
        lambda doc: 2 * doc["n_dup_lines"] > F.size(F.split(doc.text, "\n")),
    ),
    Rule("few_letters", lambda doc: 2 * doc["n_letterless_words"] > doc["n_words"]),
    Rule("garbled", lambda doc: 10 * doc["n_garbled"] > doc["n_words"]),
    Rule(
        "odd_word_length",
        lambda doc: bind(
            F.try_divide(doc["word_chars"], doc["n_words"]),
            lambda mean: ~mean.between(2, 20),
        ),
    ),
)


@dataclass(frozen=True)
class RuleProfile:
    """Results of profiling the rules on a sample.

    ``nanos`` is each rule's total run time over the sample. ``outcomes`` counts the sampled documents
    by the set of rules they failed.
    """

    nanos: Mapping[str, float]
    outcomes: Mapping[frozenset[str], int]

    def best_order(self) -> list[str]:
        """Greedily order the rules by rejections per unit cost.

        Documents rejected by earlier rules are not counted again. Ties go to the cheaper rule.
        """
        cost = {name: max(nanos, 1) for name, nanos in self.nanos.items()}
        order = []
        while cost:
            rejections = Counter()
            for failed_rules, num_docs in self.outcomes.items():
                if failed_rules.isdisjoint(order):
                    rejections.update(dict.fromkeys(failed_rules, num_docs))
            order.append(
                min(cost, key=lambda name: (-rejections[name] / cost[name], cost[name]))
            )
            del cost[order[-1]]
        return order


def profile_rules(
    docs: DataFrame,
    rules: Sequence[Rule],
    sample_rows: int = 2000,
    report: Sequence[str] = (),
) -> RuleProfile:
    """Run and time every rule on about ``sample_rows`` documents sampled from the whole corpus.

    Each rule is timed on the executors, so the timings exclude scan and job overhead.
    Metrics in ``report`` are computed for every document anyway and do not add to a rule's cost.
    """
    names = [rule.name for rule in rules]
    if not names or len(set(names)) < len(names):
        raise ValueError(f"give at least one rule, and each a name of its own: {names}")

    def nano_time() -> Column:
        return F.reflect(F.lit("java.lang.System"), F.lit("nanoTime")).cast("long")

    def time_rule(rule: Rule, doc: Document) -> Column:
        failed_rule = F.when(rule.rejects(doc), rule.name)
        return F.struct(
            nano_time().alias("began"),
            failed_rule.alias("broken"),
            nano_time().alias("ended"),
        )

    sample_df = docs.select("text").sample(
        min(1.0, sample_rows / max(docs.count(), 1)), seed=0
    )
    trials_expr = _evaluate_on_document(
        report, lambda doc: F.array(*(time_rule(rule, doc) for rule in rules))
    )
    trials = F.col("trials")
    outcomes = (
        sample_df.select(trials_expr.alias("trials"))
        .groupBy(F.array_compact(trials["broken"]).alias("broken"))
        .agg(
            F.count("*").alias("documents"),
            F.array(
                *(
                    F.sum(trials[i]["ended"] - trials[i]["began"])
                    for i in range(len(rules))
                )
            ).alias("nanos"),
        )
        .collect()
    )
    return RuleProfile(
        {name: sum(row.nanos[i] for row in outcomes) for i, name in enumerate(names)},
        {frozenset(row.broken): row.documents for row in outcomes},
    )


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    *,
    sample_rows: int = 2000,
    report: Sequence[str] = (),
) -> DataFrame:
    """Add the metrics named in ``report``, plus ``kept`` and ``rejected_by``, to every row.

    ``rejected_by`` is the first failed rule in the profiled order, so it may vary between runs for a
    document that fails several. Null or empty text has no words and counts as too short. Each row
    is evaluated independently on its full text, without a shuffle.
    """
    cascade = _build_rule_cascade(docs, rules, sample_rows, report)

    def build_result(doc: Document) -> Column:
        metrics = [doc[name].alias(name) for name in report]
        return bind(
            cascade(doc),
            lambda failed_rule: F.struct(
                *metrics,
                failed_rule.isNull().alias("kept"),
                failed_rule.alias("rejected_by"),
            ),
        )

    return with_fields(docs, _evaluate_on_document(report, build_result))


def keep_good_documents(
    docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, *, sample_rows: int = 2000
) -> DataFrame:
    """Return the rows that ``apply_quality_rules`` marks as kept, without modifying them."""
    return docs.filter(
        _evaluate_on_document(
            (), _build_rule_cascade(docs, rules, sample_rows, ())
        ).isNull()
    )


def _build_rule_cascade(
    docs: DataFrame, rules: Sequence[Rule], sample_rows: int, report: Sequence[str]
) -> Callable[[Document], Column]:
    """Build a function returning the first failed rule's name; ``coalesce`` short-circuits there."""
    order = profile_rules(docs, rules, sample_rows, report).best_order()
    sorted_rules = sorted(rules, key=lambda rule: order.index(rule.name))
    return lambda doc: F.coalesce(
        *(F.when(rule.rejects(doc), rule.name) for rule in sorted_rules)
    )


def _evaluate_on_document(
    shared_metrics: Sequence[str], func: Callable[[Document], Column]
) -> Column:
    """Evaluate ``func`` with the words and ``shared_metrics`` computed once per row."""
    text = text_or_empty()

    def with_words(words: Column) -> Column:
        base_doc = Document(text, words, {})

        def with_metrics(values: Column) -> Column:
            return func(
                Document(
                    text,
                    words,
                    {name: values[i] for i, name in enumerate(shared_metrics)},
                )
            )

        return bind(F.array(*(base_doc[name] for name in shared_metrics)), with_metrics)

    return bind(split_words(text), with_words)
