"""Detect license names and notices by diagonal voting, using only built-in Spark functions.

Every rolling word k-gram in a document is hashed and joined to the template k-grams. Each hit votes for its
diagonal: its position in the document minus its position in the template. An exact match falls on a single
diagonal, while an edited copy falls on a few nearby diagonals, which are merged into a span and then verified.

Document text is read once and never shuffled. The scan outputs only the hits and one small row per document.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    flatten,
    from_json,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from staymix.llm.documents import ROW_KEY, row_key_columns, sanitized_text
from staymix.llm.license_templates import TEMPLATES, LicenseTemplate
from staymix.llm.windows import (
    lower_ascii,
    merge_diagonals,
    variable_width_window_hash,
    explode_windows,
    window_hash,
    window_elements,
)
from staymix.operators.bounded import distinct_values
from staymix.operators.joins import null_safe_join
from staymix.sources.workspace import materialize

MAX_TEMPLATE_CHARACTERS = 2_000_000
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_PHRASE_GRAM_WORDS = 2
_TEMPLATE_LIST_SCHEMA = (
    "array<struct<name: string, label: string, text: string, phrase: boolean>>"
)
_TEMPLATE_COLUMNS = ("template", "label", "phrase", "template_words", "width")


def _words() -> Column:
    return regexp_extract_all(
        lower_ascii(sanitized_text()), lit(_WORD_PATTERN), 0
    ).alias("words")


def _gram_column(max_width: int) -> Column:
    return F.slice(array(*window_elements("words", max_width)), 1, col("width"))


def _build_template_grams(
    spark: SparkSession, templates: Sequence[LicenseTemplate], gram_words: int
) -> tuple[DataFrame, list[int]]:
    """Return every template k-gram with its ``offset`` in the template, and the distinct values of k."""
    if (
        not 0
        < sum(len(template.text) for template in templates)
        <= MAX_TEMPLATE_CHARACTERS
    ):
        raise ValueError(
            f"Templates are broadcast, and must hold 1 to {MAX_TEMPLATE_CHARACTERS:,} characters."
        )
    templates_json = lit(json.dumps([template._asdict() for template in templates]))
    templates_df = spark.range(1, numPartitions=1).select(
        inline(from_json(templates_json, _TEMPLATE_LIST_SCHEMA))
    )
    templates_df = templates_df.select(
        col("name").alias("template"), "label", "phrase", _words()
    )
    width = least(
        size("words"), when(col("phrase"), _PHRASE_GRAM_WORDS).otherwise(gram_words)
    )
    templates_df = templates_df.withColumns(
        {"template_words": size("words"), "width": greatest(width, lit(1))}
    )
    widths = distinct_values(templates_df, "width")
    grams = explode_windows(templates_df, ["words"], widths[-1]).where(
        col("position") + col("width") <= col("template_words")
    )
    template_index = grams.select(
        *_TEMPLATE_COLUMNS,
        variable_width_window_hash("words", widths).alias("hash"),
        col("position").alias("offset"),
        _gram_column(widths[-1]).alias("gram"),
    )
    return template_index, widths


def _scan(docs: DataFrame, template_index: DataFrame, widths: list[int]) -> DataFrame:
    """Return the k-gram hits, plus each document's first row (flagged ``is_first``) whether or not it is a hit."""
    tokenized = docs.select(*row_key_columns(), _words()).withColumn(
        "n_words", size("words").cast("long")
    )
    hashes = array(*(window_hash("words", width) for width in widths))
    grams = explode_windows(tokenized, ["words"], widths[-1]).select(
        "*", posexplode(hashes).alias("which", "hash")
    )
    is_first = (coalesce("position", lit(0)) == 0) & (col("which") == 0)
    candidates = grams.join(broadcast(template_index), "hash", "left").where(
        col("offset").isNotNull() | is_first
    )
    return candidates.select(
        *ROW_KEY,
        "n_words",
        is_first.alias("is_first"),
        (_gram_column(widths[-1]) == col("gram")).alias("is_hit"),
        *_TEMPLATE_COLUMNS,
        "position",
        "offset",
    )


def _merge_hits_into_spans(hits: DataFrame, max_shift: int) -> DataFrame:
    """Return one span per band of diagonals, scored as matched template words / max(template length, span length)."""
    group_keys = [*ROW_KEY, *_TEMPLATE_COLUMNS]
    diagonals = hits.groupBy(
        *group_keys, (col("position") - col("offset")).alias("diagonal")
    ).agg(
        collect_set("offset").alias("votes"),
        F.min("position").alias("first"),
        F.max("position").alias("last"),
    )
    bands = merge_diagonals(
        diagonals, group_keys, when(col("phrase"), 0).otherwise(max_shift)
    )
    spans = bands.groupBy(*group_keys, "band").agg(
        flatten(collect_list("votes")).alias("votes"),
        F.min("first").cast("long").alias("start"),
        (F.max("last") + col("width")).cast("long").alias("end"),
    )
    matched_offsets = transform(
        "votes", lambda offset: sequence(offset, offset + col("width") - 1)
    )
    n_matched_words = size(array_distinct(flatten(matched_offsets)))
    return spans.withColumn(
        "score", n_matched_words / greatest("template_words", col("end") - col("start"))
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    gram_words: int = 4,
    max_shift: int = 6,
    min_score: float = 0.6,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words`` and the ``spans`` that match a template, sorted by position.

    A span has ``start`` and ``end`` (zero-based word offsets, end exclusive), ``template``, ``label`` and ``score``.
    Words are runs of ASCII letters, digits and non-ASCII characters; matching is ASCII case-insensitive. Every
    occurrence of a phrase yields a span with score 1, even if occurrences overlap. A notice may have up to
    ``max_shift`` words inserted or deleted per edit, and its matching k-grams of ``gram_words`` words must cover at
    least ``min_score`` of both the notice and the span.

    Null text is treated as empty and has no spans. Duplicate rows and rows with a null id each get their own result.
    Other columns are ignored.
    """
    scanned = materialize(
        _scan(docs, *_build_template_grams(docs.sparkSession, templates, gram_words))
    )
    spans = _merge_hits_into_spans(scanned.where("is_hit"), max_shift)
    verified_spans = spans.where(col("score") >= min_score).where(
        ~col("phrase") | (size("votes") == col("template_words") - col("width") + 1)
    )
    span = struct("start", "end", "template", "label", "score")
    spans_by_doc = verified_spans.groupBy(*ROW_KEY).agg(
        sort_array(collect_list(span)).alias("spans")
    )
    joined = null_safe_join(
        scanned.where("is_first").select(*ROW_KEY, "n_words"),
        spans_by_doc,
        ROW_KEY,
        "left",
    )
    return joined.select("doc_id", "n_words", coalesce("spans", array()).alias("spans"))
