"""Prefix-free parsing (Boucher et al., 2019) for finding suffixes with a long common prefix.

A *trigger* is a fixed-length, content-defined string selected by a rolling hash. Triggers split
a text into *phrases*, each ending with a trigger. The *dictionary* is the set of distinct phrases
and the *parse* is the text represented as a sequence of phrases.

Every suffix of the text is a suffix of one phrase, followed by a suffix of the parse. Since a phrase
suffix ends with its first trigger, none is a prefix of another. Text suffixes therefore sort by
the rank of their phrase suffix in the dictionary and then by the rank of their parse suffix.
"""

from dataclasses import dataclass

import numpy as np

# The rolling hash is a polynomial over this many bytes, mixed with an odd multiplier.
_HASH_WINDOW_BYTES = 8
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Scan for triggers in chunks small enough to fit in the CPU cache.
_CHUNK_BYTES = 1 << 15
MIN_DEPTH = 2 * _HASH_WINDOW_BYTES


@dataclass(frozen=True)
class PrefixFreeParser:
    """Finds triggers for comparing suffixes on their first ``depth`` bytes.

    A string is a trigger if its minimum rolling hash is at the first or last position. Unlike the
    "hash divisible by p" rule, this bounds the gaps: any ``depth`` bytes contain a complete trigger.
    """

    depth: int

    @property
    def max_gap(self) -> int:
        """Return the maximum distance between the starts of consecutive triggers."""
        return (self.depth - _HASH_WINDOW_BYTES) // 2

    @property
    def trigger_bytes(self) -> int:
        """Return the trigger length in bytes."""
        return self.max_gap + _HASH_WINDOW_BYTES

    def triggers(self, data: np.ndarray) -> np.ndarray:
        """Return the start offset of every trigger in a byte array."""
        chunk_triggers = [
            start
            + self._triggers_in(
                data[start : start + _CHUNK_BYTES + self.trigger_bytes - 1]
            )
            for start in range(0, len(data) - self.trigger_bytes + 1, _CHUNK_BYTES)
        ]
        return np.concatenate([np.zeros(0, np.int64), *chunk_triggers])

    def phrases(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Parse concatenated texts and return each phrase's text index, start and trigger start.

        A phrase covers the suffixes starting after the previous trigger's start, up to and including
        its own trigger's start. Phrases whose suffixes are all shorter than ``depth`` are omitted.
        """
        triggers = self.triggers(data)
        text_idx = offsets.searchsorted(triggers, "right") - 1
        starts = np.maximum(np.append(-1, triggers)[:-1] + 1, offsets[text_idx])
        is_long_enough = starts + self.depth <= offsets[text_idx + 1]
        return (
            text_idx[is_long_enough],
            starts[is_long_enough],
            triggers[is_long_enough],
        )

    def _triggers_in(self, data: np.ndarray) -> np.ndarray:
        polynomials = np.ndarray(
            len(data) - _HASH_WINDOW_BYTES + 1, "<u8", data, strides=(1,)
        )
        hashes = (polynomials * _HASH_MULTIPLIER >> np.uint64(32)).astype(np.uint32)
        rolling_min, span = hashes, 0
        while span < self.max_gap:
            step = min(span + 1, self.max_gap - span)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            span = span + step
        return np.flatnonzero(rolling_min == np.minimum(hashes[:-span], hashes[span:]))


def repeated_suffixes(
    data: np.ndarray,
    offsets: np.ndarray,
    prefix_lengths: np.ndarray,
    trigger_ids: np.ndarray,
    counts: np.ndarray,
    depth: int,
) -> np.ndarray:
    """Sort the given phrases' suffixes and flag those sharing a ``depth``-byte prefix with another.

    Context ``i`` is ``data[offsets[i]:offsets[i + 1]]`` and occurs ``counts[i]`` times. It holds
    ``prefix_lengths[i]`` bytes of a phrase, the trigger identified by ``trigger_ids[i]``, and the
    parse that follows. Entry ``[i, lookback]`` of the result refers to the suffix starting
    ``lookback`` bytes before the trigger. All contexts of a trigger must be passed in one call.
    """
    trigger_starts = offsets[:-1] + prefix_lengths
    order, lcp = _parse_suffix_array(
        data, trigger_starts, offsets[1:] - trigger_starts, depth
    )
    trigger_starts = trigger_starts[order]
    prefix_lengths = prefix_lengths[order]
    counts = counts[order]
    suffix_lengths = offsets[1:][order] - trigger_starts

    is_repeated = np.zeros((len(order), prefix_lengths.max() + 1), bool)
    parse_ranks = np.arange(len(order))
    dictionary_ranks = np.unique(trigger_ids[order], return_inverse=True)[1]
    for lookback in range(is_repeated.shape[1]):
        if lookback:
            # Induce the order of dictionary suffixes from the suffixes one byte shorter.
            in_phrase = prefix_lengths[parse_ranks] >= lookback
            parse_ranks = parse_ranks[in_phrase]
            first_bytes = data[trigger_starts[parse_ranks] - lookback].astype(np.int64)
            keys = first_bytes * len(order) + dictionary_ranks[in_phrase]
            dictionary_ranks = np.unique(keys, return_inverse=True)[1]
        # Sort in text suffix order, one length at a time: phrase suffixes of different lengths never match.
        phrase, parse = np.divmod(
            np.sort(dictionary_ranks * len(order) + parse_ranks), len(order)
        )
        # Parse suffixes match on the remaining depth if no smaller LCP value lies between them.
        run_ids = np.cumsum(lcp < depth - lookback)[parse]
        matches_next = (phrase[1:] == phrase[:-1]) & (run_ids[1:] == run_ids[:-1])
        has_match = (counts[parse] > 1) & (suffix_lengths[parse] >= depth - lookback)
        has_match[1:] |= matches_next
        has_match[:-1] |= matches_next
        is_repeated[order[parse[has_match]], lookback] = True
    return is_repeated


def _parse_suffix_array(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and longest common prefix (LCP) array of the parse suffixes.

    Suffixes are compared as raw bytes. Because phrases are prefix-free, this is equivalent to
    sorting by phrase rank, and it gives LCP values in bytes.
    """
    suffixes = np.lib.stride_tricks.sliding_window_view(
        np.pad(data, (0, depth)), depth
    )[starts]
    suffixes[np.arange(depth) >= lengths[:, None]] = 0
    order = np.lexsort((lengths, suffixes.view(f"S{depth}").ravel()))
    suffixes = suffixes[order]
    lengths = lengths[order]
    mismatches = suffixes[1:] != suffixes[:-1]
    lcp = np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), depth)
    return order, np.append(0, np.minimum.reduce([lcp, lengths[1:], lengths[:-1]]))
