"""Cache the encoding of each distinct word, for tokenizers whose tokens never cross word boundaries."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from staymix.llm.batches import BATCH_BYTES, flatten_bytes

# Every slice rehashes all cached words, so leave enough headroom to avoid splitting a batch further.
WORD_SLICE_BYTES = BATCH_BYTES * 5 // 4


class WordCache:
    """Least-frequently-used (LFU) cache of token ids per word, limited to ``max_bytes``."""

    def __init__(self, max_bytes: int):
        self._max_bytes = max_bytes
        self._words = self._ids = pa.array([], pa.large_binary())
        self._uses = np.empty(0, np.int64)

    def encode(
        self,
        words: pa.Array,
        text_offsets: np.ndarray,
        encode_words: Callable[[pa.Array], pa.Array],
    ) -> pa.ListArray:
        """Return the token ids of each text, given the flattened ``words`` and each text's offset into them.

        ``encode_words`` receives the distinct uncached words and returns the ids of each as packed 32-bit integers.
        """
        n_cached = len(self._words)
        encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        slots, self._words = encoded.indices[n_cached:], encoded.dictionary
        self._ids = pa.concat_arrays([self._ids, encode_words(self._words[n_cached:])])
        self._uses = np.bincount(slots, minlength=len(self._words)) + np.pad(
            self._uses, (0, len(self._words) - n_cached)
        )
        ids, offsets = flatten_bytes(self._ids.take(slots))
        self._make_room()
        return pa.ListArray.from_arrays(
            pa.array(offsets[text_offsets] // 4, pa.int32()), ids.view(np.int32)
        )

    def _make_room(self) -> None:
        while (
            len(self._words) and self._words.nbytes + self._ids.nbytes > self._max_bytes
        ):
            retained = np.sort(np.argsort(-self._uses)[: len(self._uses) * 3 // 4])
            self._words, self._ids, self._uses = (
                self._words.take(retained),
                self._ids.take(retained),
                self._uses[retained],
            )
