"""Text features that distinguish prose from menus, spam and keyword stuffing in any space-delimited language."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from staymix.llm.batches import (
    flatten_bytes,
    byte_membership_mask,
    offsets_to_segment_ids,
    sum_segments,
    split_words,
)

_SENTENCE_MARKS = ".,;:?'\"()-"
_SYMBOLS = "".join(sorted(set(string.punctuation) - set(_SENTENCE_MARKS))).encode()
_BYTE_CLASSES = {
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "sentence_marks": _SENTENCE_MARKS.encode(),
    "symbols": _SYMBOLS,
    "line_ends": b"\n",
    "non_ascii": bytes(range(128, 256)),
}
_SHORT_WORD_BYTES = 3
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15

FEATURES = (
    *_BYTE_CLASSES,
    "log_words",
    "log_word_length",
    "short_words",
    "words_with_symbols",
    "doubled_words",
    "repeated_words",
    "top_word",
    "repeated_triples",
)


def _count_repeats(
    text_ids: np.ndarray, items: np.ndarray, texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Count each text's duplicate items, excluding first occurrences: in total and for its most frequent item."""
    keys, counts = np.unique(
        text_ids << 40 | (items & (1 << 40) - 1).astype(np.int64), return_counts=True
    )
    max_repeats = np.zeros(texts, np.int64)
    np.maximum.at(max_repeats, keys >> 40, counts - 1)
    return np.bincount(keys >> 40, counts - 1, texts), max_repeats


def text_features(texts: pa.Array) -> pa.ListArray:
    """Compute ``FEATURES`` for each text. All but the two log features are fractions of its byte or word count."""
    data, byte_offsets = flatten_bytes(texts)
    words, offsets = split_words(texts)
    n_bytes = np.maximum(np.diff(byte_offsets), 1)
    n_words = np.maximum(np.diff(offsets), 1)
    byte_fractions = [
        np.diff(
            np.searchsorted(
                np.flatnonzero(byte_membership_mask(data, byte_class)), byte_offsets
            )
        )
        / n_bytes
        for byte_class in _BYTE_CLASSES.values()
    ]

    encoded = words.dictionary_encode()
    word_bytes, word_offsets = flatten_bytes(encoded.dictionary)
    ids = encoded.indices.to_numpy().astype(np.uint64)
    text_ids = offsets_to_segment_ids(offsets)
    lengths = np.diff(word_offsets)[ids]
    has_symbol = (
        sum_segments(byte_membership_mask(word_bytes, _SYMBOLS), word_offsets) > 0
    )[ids]
    repeats_previous = (ids[1:] == ids[:-1]) & (text_ids[1:] == text_ids[:-1])
    trigram_hashes = (
        (ids[:-2] * _HASH_MULTIPLIER + ids[1:-1]) * _HASH_MULTIPLIER + ids[2:]
    ) * _HASH_MULTIPLIER >> 24
    is_valid_trigram = text_ids[:-2] == text_ids[2:]
    word_counts = [
        sum_segments(lengths <= _SHORT_WORD_BYTES, offsets),
        sum_segments(has_symbol, offsets),
        np.bincount(text_ids[1:][repeats_previous], minlength=len(texts)),
        *_count_repeats(text_ids, ids, len(texts)),
        _count_repeats(
            text_ids[2:][is_valid_trigram], trigram_hashes[is_valid_trigram], len(texts)
        )[0],
    ]
    log_features = [
        np.log1p(np.diff(offsets)),
        np.log1p(sum_segments(lengths, offsets) / n_words),
    ]
    features = np.column_stack(
        [*byte_fractions, *log_features, *(counts / n_words for counts in word_counts)]
    )
    return pa.ListArray.from_arrays(
        np.arange(len(texts) + 1, dtype=np.int32) * len(FEATURES), features.ravel()
    )
