"""Tests for the physical plan properties required to run at scale."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import row_number, udf, xxhash64

from staymix import session
from staymix.sources.workspace import materialize
from tests.plan_checks import find_plan_violations, recorded_plans


@pytest.mark.parametrize(
    "planted",
    [
        lambda df: df.crossJoin(df.toDF("other")),
        lambda df: df.withColumn("place", row_number().over(Window.orderBy("id"))),
        lambda df: df.withColumn("text", udf(str, useArrow=False)("id")),
    ],
)
def test_detects_plan_violation_upstream_of_materialization(spark, planted):
    with recorded_plans(spark) as recorder:
        recorder.name_case("planted")
        materialize(planted(spark.range(5))).agg(F.sum("id")).collect()
    upstream_plan, downstream_plan = recorder.plans["planted"]
    assert find_plan_violations([upstream_plan]) and not find_plan_violations(
        [downstream_plan]
    )


def test_task_count_scales_with_input_size(spark, monkeypatch):
    small_df, large_df = (
        materialize(spark.range(size).select(xxhash64("id").alias("key")))
        for size in (10, 100_000)
    )
    monkeypatch.setattr(session, "INPUT_BYTES_PER_TASK", 8000)
    assert (
        session.task_count_for(small_df) == 4
        and session.task_count_for(large_df.join(small_df, "key", "left")) > 100
    )
