"""Compile BPE merges into a deterministic byte-level transducer whose transitions emit token counts.

A token sequence is a valid BPE encoding if and only if every adjacent pair is, so the encodings form a regular
language (Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA", 2024). Its automaton is
determinized over bytes by subset construction. A state holds the active *hypotheses*, each consisting of a token
prefix, a bitset of candidate tokens that could complete it, and the number of preceding tokens relative to the length
of the encoding so far. A transition emits the change in the length of that encoding.

Few states are ever reached, so transitions are compiled lazily.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Sequence

import numpy as np

Hypothesis = tuple[bytes, int, int]

_MAX_STATES = 200_000
_FEW_PIECES_THRESHOLD = 16


class MergeRules:
    """Token adjacency rules for BPE merges. Ids follow byte order, so tokens with a common prefix are contiguous."""

    def __init__(self, merges: Sequence[tuple[bytes, bytes]]):
        byte_tokens = [bytes([byte]) for byte in range(256)]
        self._made_by = {
            left + right: (rank, right) for rank, (left, right) in enumerate(merges)
        }
        self.tokens = sorted([*byte_tokens, *self._made_by])
        self._merges_after: dict[bytes, list[tuple[int, bytes]]] = defaultdict(list)
        for rank, (left, right) in enumerate(merges):
            self._merges_after[left].append((rank, right))

        # Traverse the merge forest in preorder, latest merges first; a token's parent is its left part. The tokens that
        # still start with a given part when a merge is applied then form a contiguous preorder range.
        preorder, stack = {}, list(byte_tokens)
        while stack:
            token = stack.pop()
            preorder[token] = len(preorder)
            stack += [token + right for _, right in self._merges_after[token]]
        self._walk, self._walk_of_number = preorder, np.array(
            [preorder[token] for token in self.tokens]
        )
        self._descendants = dict.fromkeys(preorder, 1)
        for left, right in reversed(merges):
            self._descendants[left] += self._descendants[left + right]
        self._captures: dict[bytes, np.ndarray] = {}

    def starting_with(self, prefix: bytes) -> range:
        """Return the id range of the tokens that start with ``prefix``."""
        start = bisect_left(self.tokens, prefix)
        return range(
            start,
            bisect_left(
                self.tokens, True, start, key=lambda token: not token.startswith(prefix)
            ),
        )

    def followers(self, token: bytes) -> int:
        """Return a bitset of the tokens that can follow ``token`` without a merge applying across the boundary."""
        blocked_ranges = []
        suffix = token
        rank_limit = len(self._made_by)
        while suffix:
            merge_ranges = self._captures_of(suffix)
            blocked_ranges.append(merge_ranges[merge_ranges[:, 0] < rank_limit])
            rank_limit, suffix = self._made_by.get(suffix, (0, b""))
        _, starts, ends = np.concatenate(blocked_ranges).T
        size = len(self.tokens) + 1
        is_allowed = (
            np.cumsum(
                np.bincount(starts, minlength=size) - np.bincount(ends, minlength=size)
            )
            == 0
        )
        return int.from_bytes(
            np.packbits(is_allowed[self._walk_of_number], bitorder="little").tobytes(),
            "little",
        )

    def _captures_of(self, left: bytes) -> np.ndarray:
        """Return a ``(rank, start, end)`` row for each merge whose left part is ``left``.

        ``[start, end)`` is the preorder range of the tokens whose leading part that merge would consume.
        """
        if left not in self._captures:
            rows = []
            for rank, right in self._merges_after[left]:
                n_later_tokens = sum(
                    self._descendants[right + suffix]
                    for child_rank, suffix in self._merges_after[right]
                    if child_rank >= rank
                )
                rows.append(
                    (rank, self._walk[right], self._walk[right] + 1 + n_later_tokens)
                )
            self._captures[left] = np.array(rows, np.int64).reshape(-1, 3)
        return self._captures[left]


class MergeTransducer:
    """Counts the BPE tokens in each piece. To bound memory, the state cache is reset when it exceeds ``max_states``."""

    def __init__(
        self, merges: Sequence[tuple[bytes, bytes]], max_states: int = _MAX_STATES
    ):
        self._rules = MergeRules(merges)
        self._max_states = max_states
        self._forget()

    def _forget(self) -> None:
        # A state is the last token of the encoding so far, plus the hypotheses that started before the current byte.
        self._states: list[tuple[bytes, tuple[Hypothesis, ...]]] = [(b"", ())]
        self._numbers = {self._states[0]: 0}
        self._transitions: dict[int, int] = {}
        self._followers = {b"": (1 << len(self._rules.tokens)) - 1}
        self._ranges: dict[bytes, range] = {}

    def _range(self, prefix: bytes) -> range:
        if prefix not in self._ranges:
            self._ranges[prefix] = self._rules.starting_with(prefix)
        return self._ranges[prefix]

    def _number(self, state: tuple[bytes, tuple[Hypothesis, ...]]) -> int:
        state_id = self._numbers.setdefault(state, len(self._states))
        if state_id == len(self._states):
            self._states.append(state)
        return state_id

    def _compile(self, key: int) -> int:
        """Compile and cache the transition for ``state_id << 8 | byte`` as ``count_delta << 32 | next_state_id``."""
        (last_token, hypotheses), byte = self._states[key >> 8], bytes([key & 255])
        if last_token not in self._followers:
            self._followers[last_token] = self._rules.followers(last_token)
        active = []
        for prefix, candidates, n_preceding in (
            *hypotheses,
            (b"", self._followers[last_token], 0),
        ):
            next_range = self._range(prefix + byte)
            candidates = candidates >> (
                next_range.start - self._range(prefix).start
            ) & ((1 << len(next_range)) - 1)
            # Exactly one hypothesis completes a token here, since the encoding of the bytes so far is unique.
            if candidates & 1 and self._rules.tokens[next_range.start] == prefix + byte:
                last_token, count_delta, candidates = (
                    self._rules.tokens[next_range.start],
                    n_preceding + 1,
                    candidates - 1,
                )
            if candidates:
                active.append((prefix + byte, candidates, n_preceding))
        next_state = last_token, tuple(
            (prefix, candidates, n_preceding - count_delta)
            for prefix, candidates, n_preceding in active
        )
        self._transitions[key] = transition = count_delta << 32 | self._number(
            next_state
        )
        return transition

    def _keep_only(self, state_ids: Sequence[int]) -> list[int]:
        """Reset the caches, retaining the given states, and return their new ids."""
        retained_states = [self._states[state_id] for state_id in state_ids]
        self._forget()
        return [self._number(state) for state in retained_states]

    def _run(self, state_id: int, data: bytes) -> int:
        count = 0
        for byte in data:
            if len(self._states) > self._max_states:
                (state_id,) = self._keep_only([state_id])
            transition = self._transitions.get(state_id << 8 | byte) or self._compile(
                state_id << 8 | byte
            )
            count = count + (transition >> 32)
            state_id = transition & 0xFFFFFFFF
        return count

    def count(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the token count of each piece. Pieces must be non-empty.

        Processing is vectorized across pieces until only a few remain, which are then finished one at a time.
        """
        counts = np.zeros(len(offsets) - 1, np.int64)
        active_pieces, positions, state_ids = (
            np.arange(len(counts)),
            offsets[:-1],
            np.zeros(len(counts), np.int64),
        )
        while len(active_pieces) > _FEW_PIECES_THRESHOLD:
            if len(self._states) > self._max_states:
                state_ids = np.array(self._keep_only(state_ids.tolist()))
            keys, inverse = np.unique(
                state_ids << 8 | data[positions], return_inverse=True
            )
            transitions = np.array(
                [
                    self._transitions.get(key) or self._compile(key)
                    for key in keys.tolist()
                ]
            )[inverse]
            counts[active_pieces] += transitions >> 32
            has_next = positions + 1 < offsets[active_pieces + 1]
            active_pieces, positions, state_ids = (
                active_pieces[has_next],
                positions[has_next] + 1,
                transitions[has_next] & 0xFFFFFFFF,
            )
        for piece, position, state in zip(
            active_pieces, positions, [self._states[state_id] for state_id in state_ids]
        ):
            counts[piece] += self._run(
                self._number(state), data[position : offsets[piece + 1]].tobytes()
            )
        return counts
