"""Batch-encode texts with a ``tokenizers`` file, using a cache to tokenize each distinct word only once."""

from __future__ import annotations

import re
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from staymix.llm.batches import (
    as_list,
    unflatten_bytes,
    flatten_bytes,
    byte_membership_mask,
    lengths_to_offsets,
    split_words,
)
from staymix.llm.word_cache import WordCache

_CACHE_BYTES = 32 << 20
_WORDS_PER_CALL = 100
_SPACING_PROBE = " One  two's\t3.\n\n(four) \r\n"


class TokenEncoder:
    """Encode texts to the same ids as the tokenizer, without inserting special tokens, truncating or padding.

    The normaliser and pre-tokenizer are probed for guaranteed split points and case insensitivity. Texts are split and
    lower-cased to match, which maximises cache hits. If whitespace is significant, texts are encoded whole instead.
    """

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        splits_on_whitespace = self._same_pieces(_SPACING_PROBE, _SPACING_PROBE.split())
        can_cache_words = splits_on_whitespace and not re.search(
            r"\s", "".join(added_tokens)
        )
        self._cache = WordCache(_CACHE_BYTES) if can_cache_words else None
        self._ignores_case = self._same_pieces(
            string.ascii_uppercase, [string.ascii_lowercase]
        )
        # Added-token matching and accent composition precede case folding, so texts with either must keep their case.
        self._needs_its_case = "|".join([*map(re.escape, added_tokens), r"\p{M}"])
        marks = (
            mark for mark in string.punctuation if mark not in "".join(added_tokens)
        )
        self._marks = "".join(
            mark for mark in marks if self._same_pieces(f"a{mark}s", ["a", f"{mark}s"])
        ).encode()

    def _same_pieces(self, full_text: str, parts: list[str]) -> bool:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer

        def pre_tokenize(text: str) -> list[str]:
            text = normalizer.normalize_str(text) if normalizer is not None else text
            return (
                [text]
                if pre_tokenizer is None
                else [piece for piece, _ in pre_tokenizer.pre_tokenize_str(text)]
            )

        return pre_tokenize(full_text) == [
            piece for part in parts for piece in pre_tokenize(part)
        ]

    def _words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        if self._ignores_case:
            preserve_case = pc.match_substring_regex(
                texts, self._needs_its_case, ignore_case=True
            )
            texts = pc.if_else(preserve_case, texts, pc.ascii_lower(texts))
        words, text_offsets = split_words(texts)
        data, offsets = flatten_bytes(words)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = byte_membership_mask(
            data[:-1], string.ascii_letters.encode()
        ) & byte_membership_mask(data[1:], self._marks)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return unflatten_bytes(data, boundaries), np.searchsorted(
            boundaries, offsets[text_offsets]
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words in batches to amortise per-call overhead, mapping tokens back to words by offset."""
        word_list = as_list(words.cast(pa.large_string()))
        ids = []
        token_counts = []
        for start in range(0, len(word_list), _WORDS_PER_CALL):
            batch = word_list[start : start + _WORDS_PER_CALL]
            encoding = self._tokenizer.encode(" ".join(batch), add_special_tokens=False)
            word_ends = np.cumsum([len(word) + 1 for word in batch])
            word_indices = np.searchsorted(
                word_ends, [token_start for token_start, _ in encoding.offsets], "right"
            )
            ids += encoding.ids
            token_counts += np.bincount(word_indices, minlength=len(batch)).tolist()
        return unflatten_bytes(
            np.array(ids, np.int32),
            4 * lengths_to_offsets(np.array(token_counts, np.int64)),
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Texts must be non-null."""
        if self._cache:
            return self._cache.encode(*self._words(texts), self._encode_words)
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False)
            for text in as_list(texts)
        )
        return pa.array((encoding.ids for encoding in encodings), pa.list_(pa.int32()))
