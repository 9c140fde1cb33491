"""Allow or block URLs using host and path rules and an arbitrarily large blocklist of individual URLs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    url_decode,
    when,
)

from staymix.llm.bloom import MAX_BLOCKS, BloomFilter
from staymix.llm.windows import lower_ascii
from staymix.operators.joins import lookup_join
from staymix.operators.projections import with_column_evaluated_once
from staymix.sources.workspace import materialize

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
_TRACKING_PARAMETER_PATTERN = r"^(utm_[a-z]+|fbclid|gclid|msclkid)(=|\z)"
# Matches a percent sign unless it starts the percent-encoding of an unreserved character (letter, digit or -._~).
_PRESERVED_PERCENT_PATTERN = r"%(?!(?i:2[de]|3[0-9]|[46][1-9a-f]|[57][0-9a]|5f|7e))"
_RESULT_COLUMNS = ("host", "path", "rule", "verdict", "canonical_url", "listed")


def _extract_url_part(url: Column, group_index: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS_PATTERN, group_index)


def _unescape_unreserved(text: Column) -> Column:
    return url_decode(
        replace(
            regexp_replace(text, _PRESERVED_PERCENT_PATTERN, "%25"),
            lit("+"),
            lit("%2B"),
        )
    )


def _resolve_path_segment(path: Column, segment: Column) -> Column:
    parent = regexp_replace(path, r"/[^/]*\z", "")
    return (
        when(segment.isin("", "."), path)
        .when(segment == "..", parent)
        .otherwise(concat_ws("/", path, segment))
    )


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Strips the scheme, user info, default port, ``www.``, fragment and tracking parameters, decodes unreserved
    characters, and resolves empty and dot segments. The host is lower-cased and the remaining parameters are sorted.
    """
    host = regexp_replace(
        lower_ascii(_extract_url_part(url, 1)),
        r"^(.*@)?(www\.)?|\.?(:(80|443)?)?\z",
        "",
    )
    path = aggregate(
        split(_unescape_unreserved(_extract_url_part(url, 2)), "/"),
        lit(""),
        _resolve_path_segment,
    )
    params = split(_unescape_unreserved(_extract_url_part(url, 3)), "&")
    filtered_params = F.filter(
        params, lambda param: (param != "") & ~param.rlike(_TRACKING_PARAMETER_PATTERN)
    )
    query = regexp_replace(
        array_join(sort_array(filtered_params), "&"), r"(?s)^(?=.)", "?"
    )
    return when(_extract_url_part(url, 1) != "", concat(host, path, query))


def _match_longest_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    rule_matches = []
    for rule in sorted(
        rules, key=lambda rule: (-len(rule), rules[rule] != BLOCK, rule)
    ):
        domain, slash, path_prefix = rule.partition("/")
        is_match = concat(lit("."), host).endswith(f".{domain}") & path.startswith(
            slash + path_prefix
        )
        rule_matches.append(when(is_match, rule))
    return coalesce(*rule_matches, lit(None).cast("string"))


def _with_canonical_url(df: DataFrame) -> DataFrame:
    return with_column_evaluated_once(df, "canonical_url", canonical_url(col("url")))


def _flag_blocklisted(
    df: DataFrame, blocklist: DataFrame, max_filter_blocks: int
) -> DataFrame:
    """Add the ``listed`` flag. Only rows that pass the Bloom filter are joined to the blocklist, to limit shuffling."""
    blocked_urls = materialize(
        _with_canonical_url(blocklist.select("url"))
        .select("canonical_url")
        .distinct()
        .dropna()
    )
    bloom_filter = BloomFilter.of(
        blocked_urls, "canonical_url", max_blocks=max_filter_blocks
    )
    probed = bloom_filter.probe(df, "canonical_url", "listed")
    candidates = probed.where("listed").drop("listed")
    matches = (
        candidates.select("canonical_url")
        .distinct()
        .join(blocked_urls.hint("shuffle_hash"), "canonical_url")
    )
    flagged = lookup_join(
        candidates,
        materialize(matches.withColumn("listed", lit(True))),
        ["canonical_url"],
        "left",
    )
    return probed.where(~col("listed")).unionByName(flagged.fillna({"listed": False}))


def classify_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Mapping[str, str],
    max_filter_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``canonical_url`` and ``listed`` to every row of ``pages``.

    ``rules`` maps a lower-case host plus a path prefix, such as ``example.org/ads/``, to ``allow`` or ``block``.
    Rules also match subdomains. The longest matching rule sets the verdict, and ``block`` takes precedence in a tie.
    If no rule matches, a page is blocked when its ``url`` has the same canonical form as a ``url`` in ``blocklist``.

    A URL that is null or lacks ``://`` gets an empty host and path and is allowed; such blocklist entries are ignored.
    Duplicate rows are preserved, and existing columns with the same name as a result column are overwritten.
    """
    if not set(rules.values()) <= {ALLOW, BLOCK}:
        raise ValueError(f"A rule's verdict must be {ALLOW} or {BLOCK}.")
    df = pages.drop(*_RESULT_COLUMNS).select(struct("*").alias("page"), "url")
    df = _flag_blocklisted(_with_canonical_url(df), blocklist, max_filter_blocks)
    df = df.withColumns(
        {
            "host": lower_ascii(_extract_url_part(col("url"), 1)),
            "path": _extract_url_part(col("url"), 2),
        }
    )
    df = df.withColumn("rule", _match_longest_rule(col("host"), col("path"), rules))
    block_rules = [rule for rule, verdict in rules.items() if verdict == BLOCK]
    is_blocked = when(col("rule").isNull(), col("listed")).otherwise(
        col("rule").isin(block_rules)
    )
    return df.withColumn("verdict", when(is_blocked, BLOCK).otherwise(ALLOW)).select(
        "page.*", *_RESULT_COLUMNS
    )
