"""Count byte-level BPE tokens without materializing them.

The tokenizer is compiled to a cascade of two deterministic transducers. The first splits a text into pieces
(pre-tokens) using a prefix scan over per-chunk state maps (:mod:`staymix.llm.piece_splitter`). The second weights each
transition by the number of tokens it emits (:mod:`staymix.llm.merge_transducer`). It resets for every piece, so a
piece's state map reduces to a count. Counts are computed once per distinct piece and summed. No shuffle is required.
"""

from __future__ import annotations

import json
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from staymix.llm.batches import as_list, unflatten_bytes, flatten_bytes, map_texts
from staymix.llm.merge_transducer import MergeTransducer
from staymix.llm.piece_splitter import CharClass, find_piece_starts
from staymix.llm.shipping import broadcast_model

# Sentinel bytes for a special token and the end of a text. Neither occurs in UTF-8, and each counts as one token.
_SPECIAL, _END = b"\xfe", b"\xff"
_UNCLASSIFIED = 255
_EXPLICIT_CHAR_CLASSES = {
    "stmd": CharClass.S_T_M_D,
    "rv": CharClass.R_V,
    "e": CharClass.E,
    "l": CharClass.L,
    "'": CharClass.APOSTROPHE,
    " ": CharClass.SPACE,
    (_SPECIAL + _END).decode(errors="surrogateescape"): CharClass.BREAK,
}


def _build_byte_level_mapping() -> dict[int, int]:
    """Map vocabulary characters from U+0100 onward back to bytes. Visible Latin-1 bytes represent themselves."""
    escaped_bytes = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    return {256 + index: byte for index, byte in enumerate(escaped_bytes)}


def _check_compilable(tokenizer: Tokenizer, config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model["type"], pre_tokenizer.get("type"), config["normalizer"])
        != ("BPE", "ByteLevel", None)
        or (pre_tokenizer["use_regex"], pre_tokenizer["add_prefix_space"])
        != (True, False)
        or any(model.get(option) for option in unsupported_options)
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        )
        or not set(ByteLevel.alphabet()) <= model["vocab"].keys()
    ):
        raise ValueError(
            "Only plain byte-level BPE tokenizers with the standard split pattern can be compiled."
        )
    merged = [left + right for left, right in model["merges"]]
    if len(set(merged)) < len(merged) or any(
        len(tokenizer.model.tokenize(token)) > 1 for token in merged
    ):
        raise ValueError(
            "Every merge must make a token of its own that encodes as itself, as BPE training ensures."
        )


class TokenCounter:
    """Token counter compiled from a ``tokenizers`` file."""

    def __init__(self, tokenizer_path: str):
        tokenizer = Tokenizer.from_file(tokenizer_path)
        config = json.loads(tokenizer.to_str())
        _check_compilable(tokenizer, config)
        byte_mapping = _build_byte_level_mapping()
        self._transducer = MergeTransducer(
            [
                [part.translate(byte_mapping).encode("latin-1") for part in merge]
                for merge in config["model"]["merges"]
            ]
        )
        special_tokens = sorted(
            (token["content"].encode() for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._specials = re.compile(
            b"|".join(map(re.escape, special_tokens)) or _SPECIAL
        )
        self._splitter = tokenizer.pre_tokenizer
        self._kinds = np.full(0x110000, _UNCLASSIFIED, np.uint8)
        for characters, char_class in _EXPLICIT_CHAR_CLASSES.items():
            self._kinds[list(map(ord, characters))] = char_class

    def _classify(self, character: str) -> CharClass:
        """Classify a character by probing the pre-tokenizer, since its Unicode tables may differ from Python's."""
        for prefix, char_class in (
            ("a", CharClass.LETTER),
            ("1", CharClass.NUMBER),
            ("!", CharClass.SYMBOL),
        ):
            if len(self._splitter.pre_tokenize_str(prefix + character)) == 1:
                return char_class
        return CharClass.OTHER_SPACE

    def _kinds_of(self, text: bytes) -> np.ndarray:
        code_points = np.frombuffer(
            text.decode(errors="surrogateescape").encode("utf-32-le", "surrogatepass"),
            "<u4",
        )
        char_classes = self._kinds.take(code_points)
        is_unclassified = char_classes == _UNCLASSIFIED
        for code_point in np.unique(code_points[is_unclassified]).tolist():
            self._kinds[code_point] = self._classify(chr(code_point))
        char_classes[is_unclassified] = self._kinds[code_points[is_unclassified]]
        return char_classes

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the token count of each text. Texts must be non-null."""
        joined = self._specials.sub(
            _SPECIAL, _END.join([*as_list(texts.cast(pa.large_binary())), b""])
        )
        data = np.frombuffer(joined, np.uint8)
        character_starts = np.flatnonzero(data & 0xC0 != 0x80)
        piece_starts = character_starts[find_piece_starts(self._kinds_of(joined))]
        pieces = unflatten_bytes(
            data, np.append(piece_starts, len(data))
        ).dictionary_encode()
        running_totals = np.cumsum(
            self._transducer.count(*flatten_bytes(pieces.dictionary))[
                pieces.indices.to_numpy()
            ]
        )
        return pa.array(
            np.diff(running_totals[data[piece_starts] == _END[0]], prepend=0) - 1
        )


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``n_tokens``, the token count of the full ``text``, without inserting any special tokens.

    A special token in the text counts as one token. Null or empty text has a count of 0. Rows are counted
    independently, all other columns are preserved, and an existing ``n_tokens`` column is overwritten.
    """
    counter = broadcast_model(docs.sparkSession, TokenCounter(tokenizer_path))
    return docs.withColumn(
        "n_tokens", map_texts(docs, lambda texts: counter.value.count(texts), "long")
    )
