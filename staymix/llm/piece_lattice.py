"""Batched Viterbi segmentation that reuses computation across common word prefixes.

Iterating over sorted words is a depth-first traversal of their trie. A node's forward state depends only on its prefix,
so states are kept on a stack and each word resumes from its longest common prefix with the previous word.

For a unigram model, the forward state is the best score. A BPE model has no path scores, but its encoding is the only
path on which no two adjacent pieces would have merged differently, so the same pass finds it using transition scores
of either 0 or negative infinity.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Iterable, Iterator, Mapping, Sequence

_UNKNOWN_PENALTY = 10.0
_MAX_CACHED = 200_000


class PieceLattice:
    """Segments words into the pieces in ``scores``. ``fallback_ids`` holds the 256 byte piece ids or the unknown id."""

    def __init__(
        self,
        piece_to_id: Mapping[str, int],
        scores: Mapping[str, float],
        is_bpe: bool,
        fallback_ids: Sequence[int],
    ):
        self._packed = {
            piece: array("i", [piece_id]).tobytes()
            for piece, piece_id in piece_to_id.items()
        }
        self._scores = dict(scores)
        self._is_bpe = is_bpe
        self._fallback_ids = list(fallback_ids)
        self._unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        self._prefixes = {
            piece[:end] for piece in scores for end in range(len(piece) + 1)
        }
        self._endings: dict[str, tuple[str, list[str]]] = {}
        self._stay_apart: dict[tuple[str, str], bool] = {}

    def _find_endings(self, text: str) -> tuple[str, list[str]]:
        """Return the longest suffix of ``text`` that is a piece prefix, and the candidate last pieces, longest first."""
        suffixes = [text[start:] for start in range(len(text) + 1)]
        pieces = [
            suffix for suffix in suffixes if suffix in self._scores or len(suffix) == 1
        ]
        if len(self._endings) > _MAX_CACHED:
            self._endings.clear()
        self._endings[text] = result = (
            next(suffix for suffix in suffixes if suffix in self._prefixes),
            pieces,
        )
        return result

    def _check_pair(self, left: str, right: str) -> bool:
        """Return whether applying BPE merges to ``left + right`` yields these same pieces. ``left`` may be empty."""
        symbols = list(left + right)
        while len(symbols) > 1:
            scores = [
                self._scores.get(first + second, -math.inf)
                for first, second in zip(symbols, symbols[1:])
            ]
            if (best_score := max(scores)) == -math.inf:
                break
            merge_idx = scores.index(best_score)
            symbols[merge_idx] += symbols.pop(merge_idx + 1)
        if len(self._stay_apart) > _MAX_CACHED:
            self._stay_apart.clear()
        self._stay_apart[left, right] = is_valid = symbols == (
            [left, right] if left else [right]
        )
        return is_valid

    def _bpe_step(self, pieces: list[str], last_pieces: list[str]) -> str:
        for piece in pieces[:-1]:
            pair = last_pieces[-len(piece)], piece
            is_valid = self._stay_apart.get(pair)
            if is_valid or is_valid is None and self._check_pair(*pair):
                return piece
        return pieces[-1]

    def _unigram_step(self, pieces: list[str], best_scores: array) -> str:
        # Accumulate scores in single precision to match model training. Ties go to the longest piece.
        totals = array(
            "f",
            (
                best_scores[-len(piece)] + self._scores.get(piece, self._unknown_score)
                for piece in pieces
            ),
        )
        best_scores.append(max(totals))
        return pieces[totals.index(best_scores[-1])]

    def _spell_out(self, character: str) -> bytes:
        has_byte_fallback = len(self._fallback_ids) > 1
        ids = (
            [self._fallback_ids[byte] for byte in character.encode()]
            if has_byte_fallback
            else self._fallback_ids
        )
        return array("i", ids).tobytes()

    def segment(self, words: Iterable[bytes]) -> Iterator[bytes]:
        """Yield each word's piece ids as packed 32-bit integers. Sorted input is optional but maximises prefix reuse."""
        # Each stack has one entry per trie node on the current path: its extendable suffix, best last piece or best score.
        suffixes = [""]
        last_pieces = [""]
        best_scores = array("f", [0.0])
        prev_word = ""
        for word in map(bytes.decode, words):
            prefix_length = 0
            for current_char, prev_char in zip(word, prev_word):
                if current_char != prev_char:
                    break
                prefix_length += 1
            del (
                suffixes[prefix_length + 1 :],
                last_pieces[prefix_length + 1 :],
                best_scores[prefix_length + 1 :],
            )
            for character in word[prefix_length:]:
                extended = suffixes[-1] + character
                suffix, pieces = self._endings.get(extended) or self._find_endings(
                    extended
                )
                suffixes.append(suffix)
                last_pieces.append(
                    self._bpe_step(pieces, last_pieces)
                    if self._is_bpe
                    else self._unigram_step(pieces, best_scores)
                )

            reversed_ids, end, prev_word = [], len(word), word
            while end:
                piece = last_pieces[end]
                reversed_ids.append(self._packed.get(piece) or self._spell_out(piece))
                end -= len(piece)
            yield b"".join(reversed(reversed_ids))
