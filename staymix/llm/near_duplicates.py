"""Near-duplicate detection using Order MinHash and banded alignment.

Two texts *match* if the edit distance between their shingle sequences is at most a given fraction of the longer one. A
duplicate class is a connected component of the match graph. Exact duplicates are collapsed first. Texts that share a
signature form a *bucket*, in which every pair is a candidate. To avoid a quadratic all-pairs comparison:

1. Each text is compared with its bucket's most central text. This connects a group of near duplicates in linear time.
2. A bucket whose members are all in one component is resolved. In the rest, only cross-component pairs are compared.
3. Large unresolved buckets, such as those caused by boilerplate, are first rebucketed by each text's rarest shingles.
   Matching texts must share one of these (the prefix filter of Chaudhuri, Ganti and Kaushik, 2006), so no match is
   lost, while texts with enough unique content are pruned.

To limit skew, a bucket's members and the comparisons against its centre are distributed across tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
    struct,
)

from staymix.llm.alignment import is_within_edit_distance
from staymix.llm.batches import (
    as_list,
    unflatten_bytes,
    map_texts,
    offsets_to_segment_ids,
    slice_by_size,
)
from staymix.llm.documents import (
    ROW_KEY,
    wrap_with_row_key,
    row_key_columns,
    exclude_by_row_key,
)
from staymix.llm.order_minhash import (
    hash_with_occurrence_index,
    hash_shingles,
    compute_signatures,
    hash_words,
)
from staymix.operators.components import connected_components
from staymix.operators.joins import lookup_join, salted_join, with_group_totals
from staymix.operators.ranking import first_per_key
from staymix.sources.workspace import materialize

_SKETCH_SCHEMA = "struct<fingerprint: binary, size: long, signatures: array<long>>"
_MEMBER_COLUMNS = ("bucket", "node", "size", "reach", "centrality")
_EPSILON = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and candidate search settings for near-duplicate detection.

    At a ``min_similarity`` of 0.8, matching texts share at least two thirds of their shingles. With the defaults, such
    a pair has no common signature with probability about 1e-3, falling to 1e-6 for a pair that shares four fifths.
    ``small_bucket`` is the largest bucket size that skips rebucketing; it affects cost and never loses a match.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    signatures: int = 20
    samples: int = 3
    small_bucket: int = 4


def _compute_sketches(texts: pa.Array, config: SimilarityConfig) -> pa.Array:
    word_hashes, offsets = hash_words(texts)
    # A text with no words is fingerprinted by its raw bytes, so it only matches identical texts.
    contents = zip(
        as_list(unflatten_bytes(word_hashes, 4 * offsets)),
        as_list(texts.cast(pa.large_binary())),
    )
    fingerprints = [
        xxhash.xxh3_128_digest(packed or text, seed=bool(packed))
        for packed, text in contents
    ]
    shingles, shingle_offsets = hash_shingles(
        word_hashes, offsets, config.shingle_words
    )
    signatures = compute_signatures(
        shingles, shingle_offsets, config.signatures, config.samples
    )
    signature_lists = pa.FixedSizeListArray.from_arrays(
        signatures.ravel(), config.signatures
    ).cast(pa.list_(pa.int64()))
    sizes = np.diff(shingle_offsets) * (np.diff(offsets) > 0)
    return pa.StructArray.from_arrays(
        [fingerprints, sizes, signature_lists], ["fingerprint", "size", "signatures"]
    )


def _pack_words(texts: pa.Array) -> pa.Array:
    word_hashes, offsets = hash_words(texts)
    return unflatten_bytes(word_hashes, 4 * offsets).cast(pa.binary())


def _unpack_shingles(
    packed: list[bytes], config: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray]:
    offsets = np.cumsum([0, *map(len, packed)]) // 4
    return hash_shingles(
        np.frombuffer(b"".join(packed), np.uint32), offsets, config.shingle_words
    )


def _is_near_duplicate(left: bytes, right: bytes, config: SimilarityConfig) -> bool:
    shingles, offsets = _unpack_shingles([left, right], config)
    max_length = int(np.diff(offsets).max())
    max_edits = math.floor((1 - config.min_similarity) * max_length + _EPSILON)
    # Each shingle found only in the longer text costs an edit. This lower bound rejects most pairs cheaply.
    overlap = np.count_nonzero(
        np.diff(np.sort(hash_with_occurrence_index(shingles, offsets))) == 0
    )
    first = shingles[: offsets[1]]
    second = shingles[offsets[1] :]
    return bool(max_length - overlap <= max_edits) and is_within_edit_distance(
        first.tolist(), second.tolist(), max_edits
    )


class _BucketMatcher:
    """Finds matches within buckets. Member rows have ``bucket``, ``node``, ``size``, ``reach`` and ``centrality``.

    ``size`` is the text's shingle count. ``reach`` is an upper bound on its overlap with any text for which this is the
    first shared bucket. ``centrality`` is the sum of the document frequencies of its signatures or shingles.
    """

    def __init__(self, words: DataFrame, config: SimilarityConfig):
        self._words = words
        self._likeness = config

    def _candidates(self, pairs: DataFrame) -> DataFrame:
        """Return distinct ``(node, partner)`` pairs where members ``one`` and ``other`` can meet the minimum overlap."""
        min_overlap = (
            self._likeness.min_similarity * greatest("one.size", "other.size")
            - _EPSILON
        )
        candidates = pairs.where(least("one.reach", "other.reach") >= min_overlap)
        node_pairs = candidates.select(
            col("one.node").alias("node"), col("other.node").alias("partner")
        )
        return node_pairs.where(col("node") != col("partner")).distinct()

    def _verified(self, pairs: DataFrame) -> DataFrame:
        config = self._likeness

        def filter_matches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                text_pairs = zip(batch["words"], batch["partner_words"])
                is_match = [
                    _is_near_duplicate(left.as_py(), right.as_py(), config)
                    for left, right in text_pairs
                ]
                yield batch.select(["node", "partner"]).filter(
                    pa.array(is_match, pa.bool_())
                )

        # Join the partner last so the words of a text that appears in many pairs are not shuffled once per pair.
        with_words = materialize(self._candidates(pairs)).join(self._words, "node")
        with_words = salted_join(
            with_words,
            self._words.toDF("partner", "partner_words"),
            ["partner"],
            split_by="node",
        )
        return with_words.mapInArrow(filter_matches, "node long, partner long")

    def to_centres(self, members: DataFrame) -> DataFrame:
        """Return matches between each member and the most central member of its bucket."""
        members = members.select(
            "bucket", struct("centrality", "node", "size", "reach").alias("one")
        )
        return self._verified(
            with_group_totals(
                members, ["bucket"], F.max("one").alias("other"), split_by="one.node"
            )
        )

    def across_classes(self, unresolved: DataFrame) -> DataFrame:
        """Return matches across components, without generating pairs within a bucket's largest component."""
        member = struct("is_in_largest", "component", "node", "size", "reach")
        minority_members = unresolved.where(~col("is_in_largest")).select(
            "bucket", member.alias("one")
        )
        all_members = unresolved.select("bucket", member.alias("other"))
        pairs = salted_join(
            all_members, minority_members, ["bucket"], split_by="other.node"
        )
        should_compare = col("other.is_in_largest") | (
            col("one.component") < col("other.component")
        )
        return self._verified(pairs.where(should_compare))

    def by_rare_shingles(self, members: DataFrame) -> DataFrame:
        """Rebucket the texts for prefix filtering, with one bucket for each of a text's rarest shingles."""
        config = self._likeness

        def explode_shingles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk in slice_by_size(batch, pc.binary_length(batch["words"])):
                    shingles, offsets = _unpack_shingles(
                        as_list(chunk["words"]), config
                    )
                    buckets = hash_with_occurrence_index(shingles, offsets).view(
                        np.int64
                    )
                    yield pa.record_batch(
                        {
                            "node": chunk["node"].take(offsets_to_segment_ids(offsets)),
                            "bucket": buckets,
                        }
                    )

        texts = members.select("node", "size").distinct()
        shingles = self._words.join(texts, "node", "left_semi").mapInArrow(
            explode_shingles, "node long, bucket long"
        )
        shared_shingles = _drop_singleton_buckets(materialize(shingles)).join(
            texts, "node"
        )
        node_window = Window.partitionBy("node")
        # Rank from most to least frequent. Unique shingles would rank last, so dropping them does not change the ranks.
        max_overlap = (
            row_number()
            .over(node_window.orderBy(desc("members"), "bucket"))
            .cast("long")
        )
        ranked = shared_shingles.withColumns(
            {"reach": max_overlap, "centrality": F.sum("members").over(node_window)}
        )
        is_rare = col("reach") >= config.min_similarity * col("size") - _EPSILON
        return materialize(ranked.where(is_rare).select(*_MEMBER_COLUMNS))


def _drop_singleton_buckets(entries: DataFrame) -> DataFrame:
    """Drop buckets with a single entry and add the bucket size as ``members``."""
    bucket_sizes = (
        entries.groupBy("bucket")
        .agg(count("*").alias("members"))
        .where(col("members") > 1)
    )
    return lookup_join(entries, materialize(bucket_sizes), ["bucket"])


def _with_components(df: DataFrame, components: DataFrame) -> DataFrame:
    return lookup_join(df, components, ["node"], "left").withColumn(
        "component", coalesce("component", "node")
    )


def _get_unresolved_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return members of multi-component buckets, adding ``component``, ``members`` and ``is_in_largest``."""
    members = _with_components(members, components)
    component_counts = members.groupBy("bucket", "component").count()
    bucket_stats = component_counts.groupBy("bucket").agg(
        count("*").alias("classes"),
        F.sum("count").alias("members"),
        max_by("component", "count").alias("largest"),
    )
    unresolved = lookup_join(
        members, materialize(bucket_stats.where(col("classes") > 1)), ["bucket"]
    )
    is_in_largest = (col("component") == col("largest")).alias("is_in_largest")
    return materialize(
        unresolved.select(*_MEMBER_COLUMNS, "component", "members", is_in_largest)
    )


def _merge_components(components: DataFrame, edges: DataFrame) -> DataFrame:
    return connected_components(edges.union(components), "node", "partner")


def _find_components(
    docs: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the ``component`` of each ``node`` that is connected to a node with a smaller id."""
    entries = _drop_singleton_buckets(
        texts.where(col("size") > 0).select(
            "node", "size", explode("signatures").alias("bucket")
        )
    )
    centrality = F.sum("members").over(Window.partitionBy("node"))
    members = materialize(
        entries.withColumns({"reach": col("size"), "centrality": centrality}).select(
            *_MEMBER_COLUMNS
        )
    )

    candidate_keys = materialize(
        texts.join(members, "node", "left_semi").select("node", "first.*")
    )
    words = lookup_join(
        docs.select(*row_key_columns(), "text"), candidate_keys, ROW_KEY
    )
    words = words.select("node", map_texts(words, _pack_words, "binary").alias("words"))
    matcher = _BucketMatcher(materialize(words.distinct()), config)

    components = connected_components(matcher.to_centres(members), "node", "partner")
    # Skip two-member buckets: their only pair has already been compared.
    unresolved = _get_unresolved_members(members, components).where(col("members") > 2)
    is_large = col("members") > config.small_bucket
    if not unresolved.where(is_large).isEmpty():
        rebucketed = matcher.by_rare_shingles(unresolved.where(is_large))
        components = _merge_components(
            components,
            matcher.to_centres(_get_unresolved_members(rebucketed, components)),
        )
        unresolved = _get_unresolved_members(
            rebucketed.union(unresolved.where(~is_large).select(*_MEMBER_COLUMNS)),
            components,
        )
    return (
        components
        if unresolved.isEmpty()
        else _merge_components(components, matcher.across_classes(unresolved))
    )


def _classify(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return ``ROW_KEY``, ``class_id``, ``class_size``, ``keep`` and ``repeats_kept`` (has the kept row's key) per row."""
    sketch = map_texts(
        docs, lambda texts: _compute_sketches(texts, config), _SKETCH_SCHEMA
    )
    rows = docs.select(*row_key_columns(), sketch.alias("sketch")).select(
        *ROW_KEY, "sketch.*"
    )
    rows = materialize(rows.withColumn("row", monotonically_increasing_id()))
    sort_key = struct(col("doc_id").isNull().alias("has_no_id"), *ROW_KEY, "row")
    texts = rows.groupBy("fingerprint").agg(
        F.min(sort_key).alias("first"),
        count("*").alias("copies"),
        F.first("size").alias("size"),
        F.first("signatures").alias("signatures"),
    )
    texts = materialize(texts.withColumn("node", col("first.row")))

    texts = _with_components(
        texts.drop("size", "signatures"), _find_components(docs, texts, config)
    )
    classes = texts.groupBy("component").agg(
        F.min("first").alias("kept"), F.sum("copies").alias("class_size")
    )
    duplicates = lookup_join(
        texts, materialize(classes.where(col("class_size") > 1)), ["component"]
    )
    duplicates = materialize(duplicates.select("fingerprint", "kept", "class_size"))
    rows = lookup_join(rows, duplicates, ["fingerprint"], "left")
    canonical = coalesce("kept", sort_key)
    return rows.select(
        *ROW_KEY,
        canonical["doc_id"].alias("class_id"),
        coalesce("class_size", lit(1)).alias("class_size"),
        (canonical["row"] == col("row")).alias("keep"),
        (
            canonical["doc_id"].eqNullSafe(col("doc_id"))
            & (canonical["text_hash"] == col("text_hash"))
        ).alias("repeats_kept"),
    )


def find_near_duplicate_classes(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` (the smallest id in the class), ``class_size`` and ``keep`` for every row.

    Exactly one row per class is kept, and it has the smallest id. Case and ASCII punctuation are ignored. A text
    shorter than one shingle only matches the same word sequence, and a text with no words only matches identical text.
    Null text is treated as empty. Duplicate rows are handled like any other exact duplicates. A row with a null id is
    kept only if every id in its class is null, in which case ``class_id`` is null. Other columns are ignored.
    """
    return _classify(docs, config).select("doc_id", "class_id", "class_size", "keep")


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the row that :func:`find_near_duplicate_classes` keeps for each class, with all its columns."""
    dropped_keys = materialize(
        _classify(docs, config)
        .where(~col("keep"))
        .select(*ROW_KEY, "repeats_kept")
        .distinct()
    )
    # A kept row may share its key with duplicate rows. Exclude all rows with that key, then add one back.
    deduplicated = exclude_by_row_key(docs, dropped_keys)
    repeated_keys = dropped_keys.where("repeats_kept")
    if repeated_keys.isEmpty():
        return deduplicated
    repeated_rows = lookup_join(
        wrap_with_row_key(docs), repeated_keys, ROW_KEY, "left_semi"
    )
    return deduplicated.union(
        first_per_key(repeated_rows, ROW_KEY, [col("row").cast("string")]).select(
            "row.*"
        )
    )
