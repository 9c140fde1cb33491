"""Order MinHash sketches of word shingles (Marçais, DeBlasio, Pandey and Kingsford, Bioinformatics 2019).

Each shingle is tagged with its occurrence index so that repeats are counted. Each hash function selects the few tagged
shingles with the smallest hashes, and a *signature* is the hash of those shingles in text order. Two texts share a
signature only if they contain those shingles in the same order, which makes the sketch sensitive to edit distance.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from staymix.llm.batches import (
    as_list,
    lengths_to_offsets,
    offsets_to_segment_ids,
    split_words,
)

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_GOLDEN_RATIO = 0x9E3779B97F4A7C15
_TAKEN_SENTINEL = np.iinfo(np.uint64).max


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 32-bit hash of each word, ignoring case and ASCII punctuation, and the per-text offsets."""
    words, offsets = split_words(pc.utf8_lower(texts), _SEPARATORS)
    encoded = words.dictionary_encode()
    hashes = np.fromiter(
        map(xxhash.xxh32_intdigest, as_list(encoded.dictionary)), np.uint32
    )
    return hashes[encoded.indices.to_numpy()], offsets


def hash_shingles(
    word_hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``width``-word shingle hashes and per-text offsets. Shorter or empty texts are padded to one shingle."""
    pad_lengths = np.maximum(width - np.diff(offsets), 0)
    padded = np.insert(
        word_hashes.astype(np.uint64), np.repeat(offsets[1:], pad_lengths), 0
    )
    offsets = offsets + lengths_to_offsets(pad_lengths)
    hashes = np.zeros(len(padded), np.uint64)
    for shift in range(width):
        hashes[: len(padded) - shift] += padded[shift:]
        hashes *= _GOLDEN_RATIO
    is_complete = np.ones(len(padded), bool)
    is_complete[offsets[1:, None] - np.arange(1, width)] = False
    return _splitmix64(hashes[is_complete]), lengths_to_offsets(
        np.diff(offsets) - width + 1
    )


def hash_with_occurrence_index(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hash each shingle together with the number of times it has already occurred in its text."""
    keys = shingles + offsets_to_segment_ids(offsets).astype(np.uint64)
    order = np.argsort(keys, kind="stable")
    sorted_keys = keys[order]
    positions = np.arange(len(order))
    run_starts = np.maximum.accumulate(
        np.where(np.append(True, sorted_keys[1:] != sorted_keys[:-1]), positions, 0)
    )
    occurrences = np.empty(len(order), np.uint64)
    occurrences[order] = positions - run_starts
    return _splitmix64(shingles + occurrences * _GOLDEN_RATIO)


def compute_signatures(
    shingles: np.ndarray, offsets: np.ndarray, num_signatures: int, num_samples: int
) -> np.ndarray:
    """Return ``num_signatures`` hashes per text, each over ``num_samples`` shingles (or all, if there are fewer)."""
    # Store the position within the text in each key's low bits, so one reduction gives both the min and the argmin.
    position_mask = (1 << 30) - 1
    positions = (
        np.arange(len(shingles)) - np.repeat(offsets[:-1], np.diff(offsets))
    ).astype(np.uint64)
    occurrence_hashes = hash_with_occurrence_index(shingles, offsets) & ~np.uint64(
        position_mask
    )
    seeds = (
        _splitmix64(np.arange(1, num_signatures + 1, dtype=np.uint64) * _GOLDEN_RATIO)
        | 1
    )
    sampled_indices = np.empty(
        (len(offsets) - 1, num_signatures, num_samples), np.int64
    )
    keys = np.empty(len(shingles) + 1, np.uint64)
    for signature_idx, seed in enumerate(seeds):
        np.multiply(occurrence_hashes, seed, out=keys[:-1])
        keys[:-1] |= positions
        for sample_idx in range(num_samples):
            min_keys = np.minimum.reduceat(keys[:-1], offsets[:-1])
            min_indices = np.where(
                min_keys == _TAKEN_SENTINEL,
                -1,
                offsets[:-1] + (min_keys & position_mask).astype(np.int64),
            )
            sampled_indices[:, signature_idx, sample_idx], keys[min_indices] = (
                min_indices,
                _TAKEN_SENTINEL,
            )
    ordered_samples = np.append(shingles, np.uint64(0))[
        np.sort(sampled_indices, axis=2)
    ]
    hashes = seeds
    for sample_idx in range(num_samples):
        hashes = _splitmix64(hashes + ordered_samples[:, :, sample_idx])
    return hashes.view(np.int64)
