"""Detect benchmark items in documents, even with changed numbers, names and units, using only built-in functions.

Both sides are normalized to templates: uppercased words without punctuation, with numbers, names and units masked by
typed placeholders. Template windows are hash-joined, as are unmasked word windows, because names cannot be detected in
a copy with different casing. Matches on adjacent diagonals are merged into a passage. A non-verbatim passage counts
only if it retains enough of the item's fixed words, which excludes numeric tables, and if its substitutions are
consistent: the passage repeats a value wherever the item does, and vice versa.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode_outer,
    flatten,
    greatest,
    least,
    lit,
    posexplode,
    rank,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from staymix.llm.bloom import BloomFilter
from staymix.llm.documents import (
    ROW_KEY,
    row_key_columns,
    sanitized_text,
    exclude_by_row_key,
)
from staymix.llm.windows import (
    merge_diagonals,
    variable_width_window_hash,
    explode_windows,
    window_hash,
    window_elements,
)
from staymix.operators.bounded import distinct_values
from staymix.operators.joins import (
    BROADCAST_BYTES,
    fits_broadcast,
    lookup_join,
    null_safe_join,
)
from staymix.sources.workspace import materialize

# In scripts without spaces between words, each letter and its combining marks count as one word.
_UNSPACED_SCRIPTS = """
    Han Hiragana Katakana Bopomofo Yi Thai Lao Khmer Myanmar Tai_Le New_Tai_Lue Tai_Tham Tai_Viet Javanese Balinese
"""
# Japanese length, voicing and iteration marks are letters that Unicode does not assign to a specific script.
_JAPANESE_SIGNS = r"\x{3006}\x{3031}-\x{3035}\x{303C}\x{30FC}\x{FF70}\x{FF9E}\x{FF9F}"
_UNSPACED_CHARS = (
    "".join(rf"\p{{Is{script}}}" for script in _UNSPACED_SCRIPTS.split())
    + _JAPANESE_SIGNS
)
# No unspaced letter is below U+0E00, so most text skips the script lookup.
_SPACED_LETTER_PATTERN = r"[[\p{L}\p{M}]&&[\x00-\x{0DFF}[^" + _UNSPACED_CHARS + "]]]"
_TOKEN_PATTERN = _SPACED_LETTER_PATTERN + r"+|[0-9]++(?:[.,][0-9]++)*+|\p{L}\p{M}*+"
# Spelled-out numbers, and units of measure, time and currency.
_NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion
"""
_UNITS = """
    mm cm km meter meters metre metres kilometer kilometers kilometre kilometres inch inches foot feet yard yards
    mile miles mph mg kg gram grams kilogram kilograms ounce ounces oz pound pounds lb lbs ton tons
    ml liter liters litre litres gallon gallons cup cups degree degrees percent
    second seconds minute minutes hour hours day days week weeks month months year years
    cent cents dollar dollars euro euros yen
"""
_DOC_ITEM_COLUMNS = (*ROW_KEY, "item_id", "item_hash", "item_words", "item_fixed_words")


@dataclass(frozen=True)
class ContaminationCriteria:
    """Thresholds for deciding that a document contains a benchmark item.

    Matching windows of ``window_words`` words must cover ``min_words`` of the item, or all of a shorter item, with at
    most ``max_shift`` words inserted or deleted at a time. Items shorter than ``min_item_words`` are ignored because
    they match by chance. The fraction of distinct substitutions that are one-to-one must reach ``min_consistency``.

    A copy with substituted values must retain ``min_fixed_words`` distinct fixed words, or all if the item has fewer.
    Fixed words are those that are not numbers, units or names; if an item has none, its names are used instead. An
    item consisting only of numbers and units can only match verbatim.
    """

    window_words: int = 8
    min_words: int = 13
    min_item_words: int = 5
    max_shift: int = 4
    min_consistency: float = 0.9
    min_fixed_words: int = 4


def _mask_token(token: Column, word: Column) -> Column:
    is_capitalized = (F.ascii(token) == F.ascii(word)) & (token != word)
    return (
        when((word < "A") | word.isin(_NUMBER_WORDS.upper().split()), "<number>")
        .when(word.isin(_UNITS.upper().split()), "<unit>")
        .when(is_capitalized, "<name>")
        .otherwise(word)
    )


def _build_templates(df: DataFrame, *keys: Column) -> DataFrame:
    """Return ``keys`` with parallel ``words`` and ``template`` arrays. Uppercasing also maps German sharp s to "SS"."""
    tokenized = df.select(
        *keys,
        regexp_extract_all(sanitized_text(), lit(_TOKEN_PATTERN), 0).alias("tokens"),
    )
    tokenized = tokenized.withColumn(
        "words", transform("tokens", lambda token: upper(token))
    )
    return tokenized.withColumn(
        "template", zip_with("tokens", "words", _mask_token)
    ).drop("tokens")


def _build_window_index(
    benchmark: DataFrame, criteria: ContaminationCriteria
) -> tuple[DataFrame, list[int]]:
    """Index the windows of all benchmark items by hash, returning the index and the distinct window widths.

    ``is_bare`` marks template windows that contain no fixed words.
    """
    unique_items = benchmark.groupBy("text").agg(F.min("item_id").alias("item_id"))
    items = _build_templates(
        unique_items, "item_id", xxhash64("text").alias("item_hash")
    )
    items = items.withColumns(
        {
            "item_words": size("words"),
            "width": least(size("words"), lit(criteria.window_words)),
        }
    ).where(col("item_words") >= criteria.min_item_words)
    widths = distinct_values(items, "width") or [criteria.window_words]
    unmasked = array_intersect("words", "template")
    names = array_distinct(
        F.filter("words", lambda _, i: col("template")[i] == "<name>")
    )
    items = items.withColumn("names_are_fixed", size(unmasked) == 0)
    items = items.withColumn(
        "item_fixed_words",
        size(when(col("names_are_fixed"), names).otherwise(unmasked)),
    )
    windows = explode_windows(items, ["words", "template"], widths[-1])
    windows = windows.where(col("position") + col("width") <= col("item_words"))

    words = window_elements("words", widths[-1])
    template = window_elements("template", widths[-1])
    slot_flags = [
        ~word.eqNullSafe(template_token)
        for word, template_token in zip(words, template)
    ]
    fixed_words = [
        when(
            (word == template_token)
            | (col("names_are_fixed") & (template_token == "<name>")),
            word,
        )
        for word, template_token in zip(words, template)
    ]
    has_slots = array_contains(array(*slot_flags), True)
    hashes = array(
        variable_width_window_hash("words", widths),
        when(has_slots, variable_width_window_hash("template", widths)),
    )
    index = windows.select(
        posexplode(array_compact(hashes)).alias("kind", "hash"),
        "item_id",
        "item_hash",
        "item_words",
        "item_fixed_words",
        col("position").alias("offset"),
        F.slice(array(*words), 1, col("width")).alias("originals"),
        array(*slot_flags).alias("are_slots"),
        array(*fixed_words).alias("fixed"),
    )
    is_bare = (col("kind") == 1) & (size(array_compact("fixed")) == 0)
    return materialize(index.withColumn("is_bare", is_bare).drop("kind")), widths


def _join_windows_to_index(
    docs: DataFrame, index: DataFrame, widths: list[int], broadcast_bytes: int
) -> DataFrame:
    """Join document windows to the index, using a broadcast or Bloom filter to avoid shuffling unmatched windows."""
    hashes = []
    for width in widths:
        words_hash = window_hash("words", width)
        template_hash = window_hash("template", width)
        hashes += [words_hash, when(template_hash != words_hash, template_hash)]
    windows = explode_windows(
        _build_templates(docs, *row_key_columns()), ["words", "template"], widths[-1]
    )
    windows = windows.withColumn("hashes", array(*hashes)).withColumn(
        "hash", explode_outer("hashes")
    )
    doc_words = array(*window_elements("words", widths[-1])).alias("found")
    if fits_broadcast(index, broadcast_bytes):
        return windows.join(broadcast(index), "hash").select(
            *ROW_KEY, "position", doc_words, *index.columns
        )
    candidates = (
        BloomFilter.of(index, "hash")
        .probe(windows.dropna(subset="hash"), "hash", "possible")
        .where("possible")
    )
    candidates = materialize(candidates.select(*ROW_KEY, "position", doc_words, "hash"))
    return lookup_join(candidates, index, ["hash"], broadcast_bytes=broadcast_bytes)


def _find_matches(
    docs: DataFrame, index: DataFrame, widths: list[int], broadcast_bytes: int
) -> DataFrame:
    """Return matching windows. Bare windows only match on diagonals anchored by a non-bare window of the same item.

    Bare windows match everywhere in a numeric table, so each document position is first recorded once, not per item.
    """
    bare_windows = index.where("is_bare")
    if bare_windows.isEmpty():
        return _join_windows_to_index(docs, index, widths, broadcast_bytes)
    bare_hashes = bare_windows.select("hash", "is_bare").distinct()
    probe_index = materialize(
        index.where(~col("is_bare")).unionByName(bare_hashes, allowMissingColumns=True)
    )
    hits = materialize(
        _join_windows_to_index(docs, probe_index, widths, broadcast_bytes)
    )
    anchors = hits.where(~col("is_bare"))
    bare_hits = hits.where("is_bare").select(*ROW_KEY, "position", "hash", "found")

    diagonals = anchors.select(
        *ROW_KEY, "item_hash", (col("position") - col("offset")).alias("diagonal")
    )
    candidates = lookup_join(
        diagonals.distinct(),
        bare_windows,
        ["item_hash"],
        broadcast_bytes=broadcast_bytes,
    )
    candidates = candidates.withColumn(
        "position", col("diagonal") + col("offset")
    ).drop("diagonal")
    return anchors.unionByName(
        null_safe_join(bare_hits, candidates, [*ROW_KEY, "position", "hash"])
    )


def _merge_matches_into_passages(matches: DataFrame, max_shift: int) -> DataFrame:
    """Aggregate matches into one row per diagonal band, with its item word coverage and slot values."""
    width = size("originals")
    offsets = sequence("offset", col("offset") + width - 1)
    word_pairs = transform(
        "originals",
        lambda word, i: struct(
            word.alias("original"), col("found")[i].alias("replacement")
        ),
    )
    matches = matches.select(
        *_DOC_ITEM_COLUMNS,
        "offset",
        (col("position") - col("offset")).alias("diagonal"),
        col("position").alias("start"),
        (col("position") + width).alias("end"),
        offsets.alias("matched"),
        when(F.slice("found", 1, width) == col("originals"), offsets).alias("verbatim"),
        F.filter(word_pairs, lambda _, i: col("are_slots")[i]).alias("slots"),
        F.filter("fixed", lambda word, i: word == col("found")[i]).alias("kept"),
    ).distinct()

    # A list also matches itself shifted by a few words, so take a window's slot values only from its best diagonal.
    banded = merge_diagonals(matches, _DOC_ITEM_COLUMNS, lit(max_shift))
    banded = banded.withColumn(
        "support", count("*").over(Window.partitionBy(*_DOC_ITEM_COLUMNS, "diagonal"))
    )
    rank_window = Window.partitionBy(*_DOC_ITEM_COLUMNS, "band", "offset").orderBy(
        desc("support"), "diagonal"
    )
    banded = banded.withColumn(
        "slots", when(rank().over(rank_window) == 1, col("slots"))
    )

    def collect_array_union(array_col: str) -> Column:
        return array_distinct(flatten(collect_set(array_col)))

    return banded.groupBy(*_DOC_ITEM_COLUMNS, "band").agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        size(collect_array_union("matched")).alias("matched_words"),
        size(collect_array_union("verbatim")).alias("verbatim_words"),
        size(collect_array_union("kept")).alias("fixed_words"),
        sort_array(collect_array_union("slots")).alias("slots"),
    )


def _compute_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: ContaminationCriteria,
    broadcast_bytes: int,
) -> DataFrame:
    """Return a materialized DataFrame with the ``ROW_KEY`` and ``leaks`` of each contaminated document."""
    index, widths = _build_window_index(benchmark, criteria)
    passages = _merge_matches_into_passages(
        _find_matches(docs, index, widths, broadcast_bytes), criteria.max_shift
    )

    one_to_one_count = least(
        *(size(array_distinct(f"slots.{side}")) for side in ("original", "replacement"))
    )
    is_consistent = one_to_one_count >= criteria.min_consistency * size("slots")
    min_words = least("item_words", lit(criteria.min_words))
    min_fixed_words = greatest(
        least("item_fixed_words", lit(criteria.min_fixed_words)), lit(1)
    )
    is_variant = (
        is_consistent
        & (col("matched_words") >= min_words)
        & (col("fixed_words") >= min_fixed_words)
    )
    leaked_passages = passages.where((col("verbatim_words") >= min_words) | is_variant)

    substitutions = F.filter(
        "slots", lambda slot: slot.original != slot.replacement
    ).alias("substitutions")
    leak = struct(
        "start", "end", "item_id", "item_words", "matched_words", substitutions
    )
    return materialize(
        leaked_passages.groupBy(*ROW_KEY).agg(
            sort_array(collect_list(leak)).alias("leaks")
        )
    )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: ContaminationCriteria = ContaminationCriteria(),
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``leaks``: the passages that match a benchmark item (``item_id``, ``text``).

    A leak has ``start`` and ``end`` (zero-based word offsets, end exclusive), ``item_id``, ``item_words``,
    ``matched_words`` and the uppercased ``substitutions``. If the benchmark's windows exceed ``broadcast_bytes``, the
    join is prefiltered with a Bloom filter, with identical results. In scripts without spaces, such as Chinese or Thai,
    each letter counts as a word.

    Null and empty texts never match, on either side. Items are deduplicated by text, keeping the smallest id.
    Duplicate documents and those with a null id each get their own result row. Other columns are ignored.
    """
    joined = lookup_join(
        docs.select(*row_key_columns()),
        _compute_leaks(docs, benchmark, criteria, broadcast_bytes),
        ROW_KEY,
        "left",
    )
    return joined.select("doc_id", coalesce("leaks", array()).alias("leaks"))


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: ContaminationCriteria = ContaminationCriteria(),
) -> DataFrame:
    """Drop rows in which :func:`find_leaks` detects a leak, preserving all columns."""
    return exclude_by_row_key(
        docs, _compute_leaks(docs, benchmark, criteria, BROADCAST_BYTES)
    )
