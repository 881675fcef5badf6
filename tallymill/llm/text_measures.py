"""Text metrics used by quality rules. Each takes the text and its array of words."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymill.functions.columns import bind
from tallymill.llm.expressions import WORD, indexes

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_WINDOW_WORDS = 5
# Number of low bits reserved for a window's start index when it is packed with its hash.
_START_BITS = 31


def n_words(text: Column, words: Column) -> Column:
    """Count the words."""
    return F.size(words)


def word_chars(text: Column, words: Column) -> Column:
    """Count the characters inside words."""
    return F.length(F.concat_ws("", words))


def n_symbols(text: Column, words: Column) -> Column:
    """Count the characters that are typical of markup and decoration."""
    return F.regexp_count(text, F.lit(_SYMBOL_PATTERN))


def n_letterless_words(text: Column, words: Column) -> Column:
    """Count the words that contain no Unicode letter."""
    return F.size(F.filter(words, lambda word: ~word.rlike(r"\p{L}")))


def n_garbled(text: Column, words: Column) -> Column:
    """Count non-whitespace control characters and Unicode replacement characters."""
    return F.regexp_count(text, F.lit(r"[\x00-\x08\x0E-\x1F\x7F\uFFFD]"))


def n_dup_lines(text: Column, words: Column) -> Column:
    """Count the lines that contain a word and duplicate an earlier line."""
    nonblank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return bind(
        nonblank_lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
    )


def n_repeat_words(text: Column, words: Column) -> Column:
    """Count the words covered by five-word windows (5-grams) that occur more than once.

    Most texts short-circuit because all their window hashes are distinct. Windows that share a hash
    are compared by their text, so hash collisions cannot affect the count.
    """

    def get_window(start: Column) -> list[Column]:
        return [
            words[start],
            *(words[start + offset] for offset in range(1, _WINDOW_WORDS)),
        ]

    def resolve_window(packed_hash: Column) -> Column:
        start = packed_hash.bitwiseAND(2**_START_BITS - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_window(start)).alias("window"), start.alias("start")
        )

    def count_repeated_words(hashes: Column) -> Column:
        packed_hashes = F.transform(
            hashes, lambda value, start: F.shiftleft(value, _START_BITS) + start
        )
        candidates = _keep_duplicates(
            packed_hashes, lambda item: F.shiftright(item, _START_BITS)
        )
        duplicates = _keep_duplicates(
            F.transform(candidates, resolve_window), lambda item: item["window"]
        )
        covered_count = bind(F.sort_array(duplicates["start"]), _covered_words)
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(
            covered_count
        )

    starts = indexes(F.size(words) - (_WINDOW_WORDS - 1))
    return bind(
        F.transform(starts, lambda start: F.xxhash64(*get_window(start))),
        count_repeated_words,
    )


def _keep_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    """Keep the items whose key is not unique. Sorting the items must also sort their keys."""

    def filter_sorted(sorted_items: Column) -> Column:
        def has_adjacent_duplicate(item: Column, index: Column) -> Column:
            prev_item = F.get(sorted_items, index - 1)
            next_item = F.get(sorted_items, index + 1)
            return (key(item) == key(prev_item)) | (key(item) == key(next_item))

        return F.filter(sorted_items, has_adjacent_duplicate)

    return bind(F.sort_array(items), filter_sorted)


def _covered_words(starts: Column) -> Column:
    def count_new_words(start: Column, index: Column) -> Column:
        return F.least(start - F.get(starts, index - 1), F.lit(_WINDOW_WORDS))

    return F.aggregate(
        F.transform(starts, count_new_words), F.lit(0), lambda acc, x: acc + x
    )


MEASURES: dict[str, Callable[[Column, Column], Column]] = {
    measure.__name__: measure
    for measure in (
        n_words,
        word_chars,
        n_symbols,
        n_letterless_words,
        n_garbled,
        n_dup_lines,
        n_repeat_words,
    )
}
