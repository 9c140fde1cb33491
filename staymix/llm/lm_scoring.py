"""Score documents with a byte-level context-tree model, using an add-one smoothed unigram model as a baseline.

Both models are built from corpus-wide counts and stay distributed. To avoid joining every token to them, documents
are grouped into blocks of bounded size, and each block looks up its distinct words and n-grams once:

1. A single pass stores each block's compressed text, and its distinct words and n-grams with their training counts.
2. The counts are aggregated into the models, which are joined back to each block's words and n-grams.
3. Each block is cogrouped with its model entries, and its documents are scored.

A word produces only one row per block, regardless of its frequency.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, coalesce, col, count_if, lit
from pyspark.sql.pandas.types import from_arrow_schema

from staymix.llm.batches import (
    flatten_bytes,
    limit_arrow_batch_size,
    lengths_to_offsets,
    sum_segments,
    slice_by_size,
    split_words,
    wrap_with_markers,
)
from staymix.llm.context_tree import MAX_DEPTH, MIN_DEPTH, compute_gram_probabilities
from staymix.llm.documents import sanitized_text
from staymix.sources.workspace import materialize

# This byte never occurs in UTF-8, so it is used to mark the end of each text and to left-pad the initial context.
_END_MARKER = b"\xff"
_BLOCKS_PER_TASK = 1 << 24
# Each row holds a page (a serialized batch of documents), a word with its block vocabulary index (slot), or an n-gram.
_BLOCK_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "page": pa.binary(),
        "word": pa.binary(),
        "gram": pa.int64(),
        "slot": pa.int64(),
        "count": pa.int64(),
    }
)
_SCORES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "held_out": pa.bool_(),
        "n_tokens": pa.int64(),
        "n_known": pa.int64(),
        "log10_counts": pa.float64(),
        "n_bytes": pa.int64(),
        "score": pa.float64(),
    }
)


def _serialize_page(page: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3), use_threads=False)
    with pa.ipc.new_stream(sink, page.schema, options=options) as stream:
        stream.write_batch(page)
    return sink.getvalue().to_pybytes()


def _deserialize_page(page: pa.Scalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(
        page.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()


def _extract_grams(texts: pa.Array, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each byte and end marker, and the offsets of each text's n-grams."""
    data, offsets = flatten_bytes(
        wrap_with_markers(texts, _END_MARKER * depth, _END_MARKER)
    )
    padded = np.concatenate((np.zeros(7, np.uint8), data))
    grams = np.ndarray(len(data), ">i8", padded, strides=1) & (
        (1 << 8 * (depth + 1)) - 1
    )
    is_predicted = np.ones(len(data), bool)
    is_predicted[offsets[:-1, None] + np.arange(depth)] = False
    return grams[is_predicted], lengths_to_offsets(np.diff(offsets) - depth)


def _build_vocabulary(
    pages: list[pa.RecordBatch],
) -> tuple[pa.Array, list[tuple[np.ndarray, np.ndarray]]]:
    """Return a block's distinct tokens, along with each page's token ids and text offsets."""
    encoded_pages, page_offsets = [], []
    for page in pages:
        tokens, text_offsets = split_words(
            wrap_with_markers(page["text"], b"", b" " + _END_MARKER)
        )
        encoded_pages.append(tokens.dictionary_encode())
        page_offsets.append(text_offsets)
    unified = pa.chunked_array(encoded_pages).unify_dictionaries().chunks
    return unified[0].dictionary, [
        (tokens.indices.to_numpy(), offsets)
        for tokens, offsets in zip(unified, page_offsets)
    ]


def _group_into_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[list[pa.RecordBatch]]:
    pages, buffered_bytes = [], 0
    for batch in batches:
        for chunk in slice_by_size(
            batch, pc.binary_length(batch["text"]), block_bytes // 32
        ):
            pages.append(
                chunk.drop_columns("text").append_column(
                    "text", pc.ascii_lower(chunk["text"])
                )
            )
            buffered_bytes += pages[-1].nbytes
            if buffered_bytes >= block_bytes:
                yield pages
                pages, buffered_bytes = [], 0
    if pages:
        yield pages


def _count_block(
    pages: list[pa.RecordBatch], depth: int
) -> Iterator[dict[str, object]]:
    """Yield column dicts for a block's serialized pages, word counts and n-gram counts, in that order."""
    vocab, page_tokens = _build_vocabulary(pages)
    word_counts = np.zeros(len(vocab), np.int64)
    gram_counts = []
    for page_index, (page, (token_ids, word_offsets)) in enumerate(
        zip(pages, page_tokens)
    ):
        is_training = ~page["held_out"].to_numpy(zero_copy_only=False)
        word_counts += np.bincount(
            token_ids[np.repeat(is_training, np.diff(word_offsets))],
            minlength=len(vocab),
        )
        grams, gram_offsets = _extract_grams(page["text"], depth)
        gram_ids, grams = pd.factorize(grams)
        counts = np.bincount(
            gram_ids[np.repeat(is_training, np.diff(gram_offsets))],
            minlength=len(grams),
        )
        gram_counts.append(pd.Series(counts, grams))
        yield {"slot": [page_index], "page": [_serialize_page(page)]}
    yield {
        "slot": np.arange(len(vocab)),
        "word": vocab.cast(pa.binary()),
        "count": word_counts,
    }
    gram_totals = pd.concat(gram_counts).groupby(level=0).sum()
    yield {"gram": gram_totals.index.to_numpy(), "count": gram_totals.to_numpy()}


def _score_block(serialized_pages: pa.Table, model: pa.Table, depth: int) -> pa.Table:
    """Score the documents in one block.

    Each ``key``/``value`` pair in ``model`` is either an n-gram and its log probability, or the bitwise NOT of a
    word's vocabulary index and its count.
    """
    pages = [
        _deserialize_page(page) for page in serialized_pages.sort_by("slot")["page"]
    ]
    keys = model["key"].to_numpy()
    values = model["value"].to_numpy()
    word_counts = np.empty(np.count_nonzero(keys < 0))
    word_counts[~keys[keys < 0]] = values[keys < 0]
    log_counts = np.log10(word_counts + 1)
    known_grams = pd.Index(keys[keys >= 0])
    log_probabilities = values[keys >= 0]
    scored_batches = []
    for page, (token_ids, word_offsets) in zip(pages, _build_vocabulary(pages)[1]):
        grams, gram_offsets = _extract_grams(page["text"], depth)
        columns = {
            "doc_id": page["doc_id"],
            "held_out": page["held_out"],
            "n_tokens": np.diff(word_offsets),
            "n_known": sum_segments(word_counts[token_ids] > 0, word_offsets),
            "log10_counts": sum_segments(log_counts[token_ids], word_offsets),
            "n_bytes": np.diff(gram_offsets),
            "score": sum_segments(
                log_probabilities[known_grams.get_indexer(grams)], gram_offsets
            ),
        }
        scored_batches.append(pa.record_batch(columns, _SCORES_SCHEMA))
    return pa.Table.from_batches(scored_batches)


def _materialize_blocks(texts: DataFrame, depth: int, block_bytes: int) -> DataFrame:
    def build_partition_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        first_block_id = TaskContext.get().partitionId() * _BLOCKS_PER_TASK
        for block_id, pages in enumerate(
            _group_into_blocks(batches, block_bytes), first_block_id
        ):
            for columns in _count_block(pages, depth):
                n_rows = len(next(iter(columns.values())))
                null_columns = {
                    field.name: pa.nulls(n_rows, field.type) for field in _BLOCK_SCHEMA
                }
                yield pa.record_batch(
                    null_columns | columns | {"block": np.full(n_rows, block_id)},
                    _BLOCK_SCHEMA,
                )

    limit_arrow_batch_size(texts.sparkSession)
    return materialize(
        texts.mapInArrow(build_partition_blocks, from_arrow_schema(_BLOCK_SCHEMA))
    )


def score_documents(
    docs: DataFrame, held_out: Column, depth: int = 3, block_bytes: int = 32 << 20
) -> DataFrame:
    """Train on the rows where ``held_out`` is false or null, then score all rows. ASCII case is ignored.

    In addition to ``doc_id`` and ``held_out``, the result contains:

    - ``score``: the log10 probability of the text's bytes and end marker, using contexts of up to ``depth`` bytes.
    - ``bits_per_byte``: the code length per byte, counting the end marker as one byte.
    - ``n_tokens``: the number of whitespace-separated words, plus one for the end marker.
    - ``n_known``: the number of those tokens seen in training.
    - ``train_tokens``: the number of tokens in the training corpus.
    - ``base_score``: the log10 probability under the add-one smoothed unigram model.

    Null text is treated as empty, so only its end marker is scored. Duplicate rows are each trained on and scored.
    With no training data, every byte costs 8 bits. Other columns are ignored.
    """
    if not MIN_DEPTH <= depth <= MAX_DEPTH:
        raise ValueError(f"The depth must be {MIN_DEPTH} to {MAX_DEPTH} bytes.")
    is_held_out = coalesce(held_out, lit(False)).alias("held_out")
    texts = docs.select(
        col("doc_id").cast("long"), is_held_out, sanitized_text().alias("text")
    )
    blocks = _materialize_blocks(texts, depth, block_bytes)
    words = blocks.dropna(subset="word")
    grams = blocks.dropna(subset="gram")

    total_count = F.sum("count").alias("count")
    word_counts = materialize(words.groupBy("word").agg(total_count))
    train_tokens, vocab_size = word_counts.agg(
        coalesce(total_count, lit(0)), count_if(col("count") > 0)
    ).first()
    probabilities = compute_gram_probabilities(
        materialize(grams.groupBy("gram").agg(total_count)), depth
    )

    word_entries = (
        words.drop("count")
        .join(word_counts, "word")
        .select("block", bitwise_not("slot"), "count")
    )
    gram_entries = grams.join(probabilities, "gram").select(
        "block", "gram", "log10_probability"
    )
    model_entries = gram_entries.union(word_entries).toDF("block", "key", "value")
    pages = blocks.dropna(subset="page").select(
        col("block").alias("page_block"), "slot", "page"
    )

    def score_cogroup(serialized_pages: pa.Table, model: pa.Table) -> pa.Table:
        return _score_block(serialized_pages, model, depth)

    cogrouped = pages.groupBy("page_block").cogroup(model_entries.groupBy("block"))
    return cogrouped.applyInArrow(
        score_cogroup, from_arrow_schema(_SCORES_SCHEMA)
    ).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        lit(train_tokens).cast("long").alias("train_tokens"),
        (
            col("log10_counts")
            - col("n_tokens") * math.log10(train_tokens + vocab_size + 1)
        ).alias("base_score"),
        "score",
        (-col("score") / math.log10(2) / col("n_bytes")).alias("bits_per_byte"),
    )
