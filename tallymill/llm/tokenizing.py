"""Batch text tokenization using a ``tokenizers`` definition file.

A byte-level BPE never merges across word boundaries, so each batch is split into words and each
distinct word is encoded once. Ordinary words take a fast path through ``tiktoken``, which is loaded
with the same vocabulary and is several times faster. All other words and tokenizer types fall back
to ``tokenizers``. Both paths produce the same token ids.
"""

import json
import os
import re
from collections.abc import Mapping
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from tallymill.llm.batches import lengths_to_offsets, pack_binary, unpack_binary

# The byte-level pre-tokenizer's split pattern, minus the rule that splits a whitespace run before
# its last character when text follows. That rule needs a slow lookahead, so ``_join_words`` inserts
# separators at those positions instead.
_BYTE_LEVEL_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"
)
_WHITESPACE_END_PATTERN = (
    r"([\t-\r \x85\xA0])([\t-\r \x85\xA0][^\t-\r \x85\xA0\x{FFFF}])"
)
# The fast path is limited to short words in Latin, Greek or Cyrillic script with common punctuation.
# Outside that range, libraries built on different Unicode versions may classify letters differently.
_UNCOMMON_CHAR_PATTERN = r"[^\x{0}-\x{4FF}\x{2010}-\x{2027}]"
_MAX_WORD_BYTES = 256
_SEPARATOR = chr(0xFFFF)
# Texts per ``tokenizers`` call. Limits memory use, as each encoding holds much more than its ids.
_ENCODE_BATCH_SIZE = 256


def default_tokenizer_file() -> str:
    """Return the path of the default byte-level BPE file in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def read_tokenizer(path: str) -> dict:
    """Load a tokenizer file as ``Encoder`` arguments that can be serialized to the executors."""
    definition = Path(path).read_text(encoding="utf-8")
    config = json.loads(definition)
    return {
        "definition": definition,
        "size": max(Tokenizer.from_str(definition).get_vocab().values()) + 1,
        "added": [token["content"] for token in config["added_tokens"]],
        "ranks": _get_byte_ranks(config),
    }


class Encoder:
    """Encodes texts without adding special tokens, truncating or padding."""

    def __init__(
        self,
        definition: str,
        size: int,
        added: list[str],
        ranks: Mapping[bytes, int] | None,
    ):
        self.size = size
        self.dtype = np.min_scalar_type(size)
        self._lists = pa.list_(pa.from_numpy_dtype(self.dtype))
        self._definition, self._ranks = definition, ranks
        self._unusual = "|".join([_UNCOMMON_CHAR_PATTERN, *map(re.escape, added)])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the offsets that delimit each text."""
        if self._ranks is None:
            encoded = self._encode_any(texts)
            return encoded.values.to_numpy(), encoded.offsets.to_numpy()
        data, text_offsets = unpack_binary(texts, np.uint8)
        boundaries = _find_word_boundaries(data, text_offsets)
        words = pack_binary(data, boundaries).dictionary_encode()
        encoded = self._encode_words(words.dictionary.cast(pa.string())).take(
            words.indices
        )
        return (
            encoded.values.to_numpy(),
            encoded.offsets.to_numpy()[boundaries.searchsorted(text_offsets)],
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        is_fallback = pc.or_(
            pc.match_substring_regex(words, self._unusual),
            pc.greater(pc.binary_length(words), _MAX_WORD_BYTES),
        )
        fast_ids = self._encode_ordinary(words.filter(pc.invert(is_fallback)))
        encoded = pa.concat_arrays(
            [fast_ids, self._encode_any(words.filter(is_fallback))]
        )
        is_fallback = is_fallback.to_numpy(zero_copy_only=False)
        indices = (
            np.where(
                is_fallback,
                len(fast_ids) + is_fallback.cumsum(),
                (~is_fallback).cumsum(),
            )
            - 1
        )
        return encoded.take(indices)

    def _encode_ordinary(self, words: pa.Array) -> pa.ListArray:
        ids = self._fast.encode_to_numpy(_join_words(words), allowed_special="all")
        ids = ids[ids != self.size]
        offsets = lengths_to_offsets(self._token_bytes[ids]).searchsorted(
            unpack_binary(words, np.uint8)[1]
        )
        return pa.ListArray.from_arrays(offsets, ids.astype(self.dtype))

    def _encode_any(self, texts: pa.Array) -> pa.ListArray:
        encoded = [pa.array([], self._lists)]
        for start in range(0, len(texts), _ENCODE_BATCH_SIZE):
            batch = texts.slice(start, _ENCODE_BATCH_SIZE).to_pylist()
            results = self._general.encode_batch_fast(batch, add_special_tokens=False)
            encoded.append(pa.array([result.ids for result in results], self._lists))
        return pa.concat_arrays(encoded)

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        lengths = np.zeros(self.size, np.int32)
        lengths[list(self._ranks.values())] = list(map(len, self._ranks))
        return lengths

    @cached_property
    def _fast(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "words",
            pat_str=_BYTE_LEVEL_SPLIT_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={_SEPARATOR: self.size},
        )

    @cached_property
    def _general(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, as Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the offsets of text boundaries and of spaces next to a visible ASCII character."""
    is_visible = (data > 0x20) & (data < 0x7F)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-2] = (data[1:-1] == 0x20) & (is_visible[:-2] | is_visible[2:])
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _join_words(words: pa.Array) -> str:
    """Concatenate fast-path words, adding separators at boundaries the split pattern may miss."""
    data, offsets = unpack_binary(words, np.uint8)
    boundaries = offsets[1:-1]
    prev_byte = data[boundaries - 1]
    may_merge = (
        (data[boundaries] != 0x20)
        | (prev_byte <= 0x20)
        | (prev_byte == 0x85)
        | (prev_byte == 0xA0)
    )
    segments = pack_binary(
        data, np.concatenate(([0], boundaries[may_merge], [len(data)]))
    )
    text = _SEPARATOR.join(segments.cast(pa.string()).to_pylist())
    return pc.replace_substring_regex(
        text, _WHITESPACE_END_PATTERN, rf"\1{_SEPARATOR}\2"
    ).as_py()


def _get_byte_ranks(config: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids for a plain byte-level BPE with ids in merge order, else return None."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    if (
        config["normalizer"]
        or "merges" not in model
        or any(map(model.get, unsupported_options))
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(
            token["lstrip"] or token["rstrip"] or " " in token["content"]
            for token in config["added_tokens"]
        )
    ):
        return None
    # The vocabulary maps printable bytes to themselves and the rest to code points from U+0100 up.
    printable = [byte for byte in range(0x21, 0x100) if chr(byte).isprintable()]
    non_printable = sorted(set(range(0x100)).difference(printable))
    char_to_byte = {chr(byte): byte for byte in printable}
    char_to_byte |= {chr(0x100 + i): byte for i, byte in enumerate(non_printable)}
    vocabulary = model["vocab"]
    merged = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    merge_ids = [vocabulary[token] for token in merged]
    if (
        merge_ids != sorted(set(merge_ids))
        or not char_to_byte.keys() <= vocabulary.keys()
    ):
        return None
    return {
        bytes(map(char_to_byte.get, token)): vocabulary[token]
        for token in [*char_to_byte, *merged]
    }
