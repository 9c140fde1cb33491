import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, nullif, spark_partition_id, when

from staymix.operators.bounded import TooManyRowsError, distinct_values
from staymix.operators.components import connected_components
from staymix.operators.cooccurrence import count_cooccurrences
from staymix.operators.crosstab import pivot_counts, with_margins
from staymix.operators.distributions import (
    box_stats,
    histogram,
    kernel_density,
    histogram_mean,
    histogram_median,
    histogram_percentile,
)
from staymix.operators.joins import (
    lookup_join,
    null_safe_join,
    salted_join,
    with_group_totals,
)
from staymix.operators.ranking import number_rows
from tests.support import collect_sorted_rows


def build_histogram(spark, groups):
    rows = [(name, value) for name, values in groups.items() for value in values]
    return histogram(
        spark.createDataFrame(rows, "name string, value int"), ["name"], "value"
    )


def get_largest_partition_fraction(df):
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("broadcast_bytes", [0, 1000, 10**9])
def test_lookup_join_result_is_independent_of_broadcast_threshold(
    spark, how, broadcast_bytes
):
    join_key = when(col("id") % 3 == 0, 7).when(col("id") % 3 == 1, col("id") % 900)
    facts_df = spark.range(6000).withColumn("key", join_key)
    lookup_df = spark.createDataFrame(
        [(None, "null"), (7, "again"), *((n, str(n)) for n in range(500))],
        ["key", "text"],
    )
    result_df = lookup_join(facts_df, lookup_df, ["key"], how, broadcast_bytes)
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        null_safe_join(facts_df, lookup_df, ["key"], how)
    )


def test_lookup_join_mitigates_skew_with_large_lookup(spark, session_setting):
    session_setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    join_key = when(col("id") % 5 > 0, 0).otherwise(col("id"))
    facts_df = spark.range(40_000, numPartitions=8).select(join_key.alias("id"))
    joined_df = lookup_join(facts_df, spark.range(40_000), ["id"], broadcast_bytes=1000)
    assert get_largest_partition_fraction(joined_df) < 0.2


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    join_key = when(col("id") % 3 == 0, 7).when(col("id") % 3 == 1, col("id") % 90)
    facts_df = spark.range(600).select(
        join_key.alias("key"), nullif(col("id") % 50, lit(0)).alias("member")
    )
    lookup_df = spark.createDataFrame(
        [(None, "null"), (7, "again"), *((n, str(n)) for n in range(50))],
        ["key", "text"],
    )
    result_df = salted_join(facts_df, lookup_df, ["key"], how, split_by="member")
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        null_safe_join(facts_df, lookup_df, ["key"], how)
    )


def test_with_group_totals_adds_totals_and_preserves_rows(spark):
    rows = [
        ("a", 1),
        ("a", 1),
        ("a", None),
        (None, 2),
        (None, 3),
        *(("b", n) for n in range(100)),
    ]
    df = spark.createDataFrame(rows, "name string, value int")
    result_df = with_group_totals(
        df, ["name"], F.sum("value").alias("total"), split_by="value"
    )
    totals = {"a": 2, None: 5, "b": 4950}
    assert Counter(collect_sorted_rows(result_df)) == Counter(
        (name, value, totals[name]) for name, value in rows
    )


def test_salted_joins_mitigate_skew(spark, session_setting):
    session_setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    session_setting("spark.sql.shuffle.partitions", "16")
    facts_df = spark.range(40_000).withColumn(
        "key", when(col("id") % 5 > 0, 0).otherwise(col("id"))
    )
    lookup_df = spark.range(40_000).toDF("key")
    totals_df = with_group_totals(
        facts_df, ["key"], F.count("*").alias("members"), split_by="id"
    )
    assert (
        get_largest_partition_fraction(null_safe_join(facts_df, lookup_df, ["key"]))
        > 0.8
    )
    assert (
        get_largest_partition_fraction(
            salted_join(facts_df, lookup_df, ["key"], split_by="id")
        )
        < 0.2
    )
    assert get_largest_partition_fraction(totals_df) < 0.2


def test_number_rows_across_partitions(spark):
    rows = [
        (random.Random(n).choice(["big", "big", "big", "small", None]), n * 7919 % 1000)
        for n in range(1000)
    ]
    df = spark.createDataFrame(rows, "name string, value int")
    numbered_df = number_rows(df, [desc("value")], "place", ["name"])
    group_counts, expected = Counter(), set()
    for name, value in sorted(rows, key=lambda row: -row[1]):
        expected.add((name, value, group_counts[name]))
        group_counts[name] += 1
    assert set(collect_sorted_rows(numbered_df)) == expected


def test_number_rows_splits_single_group_across_partitions(spark):
    numbered_df = number_rows(spark.range(20_000), [desc("id")], "place")
    assert numbered_df.where(col("place") != 19_999 - col("id")).isEmpty()
    assert get_largest_partition_fraction(numbered_df) < 0.5


def test_percentiles_interpolate(spark):
    fractions = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
    percentiles = (
        build_histogram(spark, {"a": [1, 2, 4, 120, None]})
        .agg(histogram_percentile("value", fractions))
        .first()[0]
    )
    assert percentiles == pytest.approx([1.03, 1.15, 1.75, 3, 33, 102.6, 116.52])


def test_box_stats_with_outlier(spark):
    stats = box_stats(
        build_histogram(spark, {"a": [1, 2, 3, 4, 100]}), ["name"], "value"
    ).first()
    assert (
        stats.q1,
        stats.median,
        stats.q3,
        stats.whisker_low,
        stats.whisker_high,
        stats.outliers,
    ) == (2, 3, 4, 1, 4, 1)


def test_kernel_density_integrates_to_one_and_requires_two_distinct_values(spark):
    histogram_df = build_histogram(
        spark, {"varied": [1, 2, 2, 2, 3, 5, 9], "constant": [4, 4], "unknown": [None]}
    )
    curve = kernel_density(histogram_df, ["name"], "value").orderBy("point").collect()
    assert [(row.name, row.point) for row in curve] == [
        ("varied", point) for point in range(100)
    ]
    assert sum(row.density for row in curve) * (
        curve[1].value - curve[0].value
    ) == pytest.approx(1, abs=0.02)


def test_margins_are_aggregated_from_source_rows(spark):
    rows = [("All", 1, 1), ("All", 1, 2), ("All", 1, 3), ("All", 2, 10)]
    stays_df = spark.createDataFrame(rows, ["name", "year", "days"])
    crosstab_df = with_margins(
        histogram(stays_df, ["name", "year"], "days"),
        "name",
        "year",
        histogram_mean("days"),
        histogram_median("days"),
    )
    assert collect_sorted_rows(crosstab_df.where("all_columns")) == [
        ("All", None, False, True, 4, 2.5),
        (None, None, True, True, 4, 2.5),
    ]


def test_pivot_counts_handles_case_collisions_and_special_characters(spark):
    rows = [(1, [("F", 1), ("a.b`c", 2)]), (2, [("f", 3), ("KEY", 4)]), (3, [])]
    pivoted_df = pivot_counts(
        spark.createDataFrame(
            rows, "key int, cells array<struct<name: string, n: int>>"
        ),
        "cells",
    )
    assert pivoted_df.columns == ["key", "F", "KEY (2)", "a.b`c", "f (2)"]
    assert collect_sorted_rows(pivoted_df) == [
        (1, 1, 0, 2, 0),
        (2, 0, 4, 0, 3),
        (3, 0, 0, 0, 0),
    ]


def test_distinct_values_raises_when_bound_is_exceeded(spark):
    assert distinct_values(spark.range(3), "id", bound=3) == [0, 1, 2]
    with pytest.raises(TooManyRowsError):
        distinct_values(spark.range(4), "id", bound=3)


def test_connected_components_with_long_chain_star_and_self_loop(spark):
    chain = np.random.default_rng(0).permutation(300).tolist()
    edges = [("chain", a, b) for a, b in zip(chain, chain[1:])]
    edges += [("star", 500, leaf) for leaf in range(3, 200)] + [
        ("star", 1, 1),
        ("star", 900, 901),
        ("star", 901, 900),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, ["graph", "a", "b"]), "a", "b", ["graph"]
    )
    expected = [("chain", node, 0) for node in range(1, 300)]
    expected += [("star", node, 3) for node in [*range(4, 200), 500]] + [
        ("star", 901, 900)
    ]
    assert collect_sorted_rows(components_df) == expected


def test_count_cooccurrences_matches_brute_force(spark):
    rng = random.Random(0)
    features_by_owner = {
        owner: {f"f{int(math.exp(rng.uniform(0, 9)))}" for _ in range(owner % 40)}
        for owner in range(400)
    }
    expected = Counter(
        pair
        for features in features_by_owner.values()
        for pair in combinations(sorted(features), 2)
    )
    df = spark.createDataFrame(
        [
            (owner, name)
            for owner in features_by_owner
            for name in features_by_owner[owner]
        ],
        ["owner", "name"],
    )
    assert {
        (a, b): count
        for a, b, count in collect_sorted_rows(count_cooccurrences(df, "owner", "name"))
    } == expected
