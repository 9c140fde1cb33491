"""Shuffle-free SentencePiece encoding and decoding.

Each task splits its texts into words, keeping their space markers, and segments each distinct word once using the
shared-prefix Viterbi search in :mod:`staymix.llm.piece_lattice`. The ``sentencepiece`` library is only used to read the
vocabulary and normalise text.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce, struct
from sentencepiece import SentencePieceProcessor

from staymix.llm.batches import (
    as_list,
    unflatten_bytes,
    flatten_bytes,
    map_texts,
    lengths_to_offsets,
    slice_by_size,
)
from staymix.llm.piece_lattice import PieceLattice
from staymix.llm.shipping import broadcast_model
from staymix.llm.word_cache import WORD_SLICE_BYTES, WordCache

_CACHE_BYTES = 12 << 20
_SPACE_MARKER = "▁"
_UNKNOWN_SURFACE = " ⁇ "
# Field numbers and enum values from the model's protobuf schema.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TYPE = 3
_MODEL_TYPE = 3
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_SPACES = 4
_UNIGRAM, _BPE = 1, 2
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field numbers and values of a serialized protobuf message."""
    stream = iter(message)

    def read_varint(byte: int) -> int:
        return byte if byte < 128 else byte - 128 + (read_varint(next(stream)) << 7)

    for first_byte in stream:
        field_number, wire_type = divmod(read_varint(first_byte), 8)
        size_or_value = {1: 8, 5: 4}.get(wire_type) or read_varint(next(stream))
        yield field_number, (
            bytes(next(stream) for _ in range(size_or_value))
            if wire_type
            else size_or_value
        )


def _build_word_break_table(pieces: Iterable[str]) -> np.ndarray:
    """Build a lookup table of the byte pairs that no piece spans, typically before space markers and punctuation."""
    is_break = np.ones((256, 256), bool)
    is_break[:, 0x80:0xC0] = False
    for piece in map(str.encode, pieces):
        for pair in zip(piece, piece[1:]):
            is_break[pair] = False
    return is_break.ravel()


class SentencePieceModel:
    """A unigram or BPE SentencePiece model."""

    def __init__(self, model_path: str):
        model_bytes = Path(model_path).read_bytes()
        self._library = SentencePieceProcessor(model_proto=model_bytes)
        fields = list(_fields(model_bytes))
        piece_types = [
            dict(_fields(value)).get(_PIECE_TYPE, _NORMAL)
            for field_number, value in fields
            if field_number == _PIECES
        ]
        trainer, normalizer = (
            dict(_fields(dict(fields).get(spec_field, b"")))
            for spec_field in (_TRAINER, _NORMALIZER)
        )
        # From here on, the space marker is represented by a plain space.
        pieces = [
            self._library.id_to_piece(piece_id).replace(_SPACE_MARKER, " ")
            for piece_id in range(len(piece_types))
        ]
        piece_to_id = {
            piece: piece_id
            for piece_id, piece in enumerate(pieces)
            if piece_types[piece_id] == _NORMAL
        }
        model_type = trainer.get(_MODEL_TYPE, _UNIGRAM)
        if model_type not in (_UNIGRAM, _BPE) or not set(piece_types) <= {
            _NORMAL,
            _UNKNOWN,
            _CONTROL,
            _BYTE,
        }:
            raise ValueError(
                "Only unigram and BPE models without user-defined or unused pieces are supported."
            )

        byte_ids = [
            piece_id
            for piece_id, piece_type in enumerate(piece_types)
            if piece_type == _BYTE
        ]
        scores = {
            piece: self._library.get_score(piece_id)
            for piece, piece_id in piece_to_id.items()
        }
        self._lattice = PieceLattice(
            piece_to_id,
            scores,
            model_type == _BPE,
            byte_ids or [self._library.unk_id()],
        )
        self._words = WordCache(_CACHE_BYTES)
        self._is_word_break = _build_word_break_table(piece_to_id)
        self._surfaces = pa.array(
            map(self._surface, pieces, piece_types), pa.large_binary()
        )
        self._is_marked = [piece.startswith(" ") for piece in pieces]
        self._adds_mark = normalizer.get(_ADD_DUMMY_PREFIX, 1)
        self._trims = normalizer.get(_REMOVE_EXTRA_SPACES, 1)

    @staticmethod
    def _surface(piece: str, piece_type: int) -> bytes:
        if piece_type == _BYTE:
            return bytes([int(piece.strip("<>"), 16)])
        return (
            {_CONTROL: "", _UNKNOWN: _UNKNOWN_SURFACE}.get(piece_type, piece).encode()
        )

    def _marked_words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the normalised words, including their leading space markers, and the per-text offsets."""
        normalised = (
            self._library.normalize(text).replace(_SPACE_MARKER, " ")
            for text in as_list(texts)
        )
        data, offsets = flatten_bytes(pa.array(normalised, pa.large_string()))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._is_word_break[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return unflatten_bytes(data, boundaries), np.searchsorted(boundaries, offsets)

    def _segment(self, words: pa.Array) -> pa.Array:
        order = pc.sort_indices(words)
        segmented = pa.array(
            self._lattice.segment(as_list(words.take(order))), pa.large_binary()
        )
        return segmented.take(np.argsort(order))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode non-null texts as piece ids. Without byte fallback, consecutive unknown characters produce one id."""
        encoded = self._words.encode(*self._marked_words(texts), self._segment)
        ids = encoded.values.to_numpy()
        offsets = encoded.offsets.to_numpy()
        is_unknown = ids == self._library.unk_id()
        if not is_unknown.any():
            return encoded
        is_repeat = np.concatenate(([False], is_unknown[1:] & is_unknown[:-1], [False]))
        is_repeat[offsets] = False
        return pa.ListArray.from_arrays(
            pa.array(lengths_to_offsets(~is_repeat)[offsets], pa.int32()),
            ids[~is_repeat[:-1]],
        )

    def decode(self, encoded: pa.ListArray) -> pa.Array:
        """Decode non-null lists of piece ids to text."""
        ids = encoded.flatten().fill_null(-1).to_numpy()
        id_offsets = lengths_to_offsets(encoded.value_lengths().to_numpy())
        ids = np.where(
            (ids >= 0) & (ids < len(self._surfaces)), ids, self._library.unk_id()
        )
        data, byte_offsets = flatten_bytes(self._surfaces.take(ids))
        surfaces = zip(
            as_list(unflatten_bytes(data, byte_offsets[id_offsets])),
            np.split(ids, id_offsets[1:-1]),
        )
        return pa.array(
            (
                _decode_utf8_lossy(surface[self._lead(piece_ids) :])
                for surface, piece_ids in surfaces
            ),
            pa.string(),
        )

    def _lead(self, ids: np.ndarray) -> int:
        """Count the leading space markers to strip because they do not represent spaces in the text."""
        num_markers = 0
        for piece_id in ids if self._adds_mark or self._trims else ():
            num_markers += self._is_marked[piece_id]
            if len(self._surfaces[piece_id].as_py()) > (
                self._trims and self._is_marked[piece_id]
            ):
                break
        return num_markers


def _decode_utf8_lossy(surface: bytes) -> str:
    try:
        return surface.decode()
    except UnicodeDecodeError:
        return re.sub("[\udc80-\udcff]", "�", surface.decode(errors="surrogateescape"))


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """Add ``piece_ids`` (the encoding of the full ``text``) and ``round_trip`` (whether it decodes back to ``text``).

    No BOS or EOS id is added. Null or empty text has no ids and passes the round trip. The round trip fails if
    normalisation changes the text, or if the text contains an unknown character or a literal space marker (U+2581).
    Rows are encoded independently. Existing ``piece_ids`` and ``round_trip`` columns are replaced; others are kept.
    """
    model = broadcast_model(docs.sparkSession, SentencePieceModel(model_path))

    def encode(texts: pa.Array) -> pa.Array:
        ids = model.value.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, pc.equal(model.value.decode(ids), texts)], ["piece_ids", "round_trip"]
        )

    encoded = map_texts(
        docs,
        encode,
        "struct<piece_ids: array<int>, round_trip: boolean>",
        WORD_SLICE_BYTES,
    )
    encoded_docs = docs.drop("piece_ids", "round_trip").select(
        struct("*").alias("row"), encoded.alias("encoded")
    )
    return encoded_docs.select("row.*", "encoded.*")


def decode_pieces(df: DataFrame, model_path: str) -> DataFrame:
    """Add or replace ``text``, decoded from ``piece_ids``.

    A null or empty list decodes to an empty string. Control ids are skipped, null or out-of-vocabulary ids decode as
    the unknown piece, and each byte piece that is not part of a valid UTF-8 sequence becomes U+FFFD.
    """
    model = broadcast_model(df.sparkSession, SentencePieceModel(model_path))

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for encoded in batches:
            yield from map(
                model.value.decode, slice_by_size(encoded, encoded.value_lengths())
            )

    return df.withColumn(
        "text", arrow_udf(decode, "string")(coalesce("piece_ids", array()))
    )
