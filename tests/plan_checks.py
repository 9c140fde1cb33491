"""Record the physical plans a job executes and detect operators that do not scale to large inputs."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame, SparkSession

_TEST_CASE_PROPERTY = "tests.case"
_ACTIONS = ("collect", "count", "isEmpty", "toArrow")
_FORBIDDEN_OPERATOR_PATTERN = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
)
# A single-partition shuffle is allowed only after a partial aggregate or local limit has reduced each task's output.
_SINGLE_PARTITION_SHUFFLE_PATTERN = re.compile(
    r"Exchange SinglePartition.*\n(?!.*(Aggregate|Limit)).*"
)


class PlanRecorder:
    """Record the physical plans of actions and writes, keyed by the test case set on the thread or its parent."""

    def __init__(self, spark: SparkSession):
        self._context = spark.sparkContext
        self.plans: dict[str, list[str]] = defaultdict(list)

    def name_case(self, case_name: str | None) -> None:
        self._context.setLocalProperty(_TEST_CASE_PROPERTY, case_name)

    def record(self, df: DataFrame) -> DataFrame:
        if case_name := self._context.getLocalProperty(_TEST_CASE_PROPERTY):
            self.plans[case_name].append(
                df._jdf.queryExecution().executedPlan().toString()
            )
        return df


@contextmanager
def recorded_plans(spark: SparkSession) -> Iterator[PlanRecorder]:
    """Record physical plans while the context is active."""
    recorder = PlanRecorder(spark)
    df_class = type(spark.range(0))

    def wrap_action(action):
        return lambda df: action(recorder.record(df))

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(df_class, "write", property(wrap_action(df_class.write.fget)))
        for name in _ACTIONS:
            patch.setattr(df_class, name, wrap_action(getattr(df_class, name)))
        yield recorder
        recorder.name_case(None)


def find_plan_violations(plans: Iterable[str]) -> list[str]:
    """Return the cross joins, row-at-a-time Python UDFs and single-partition shuffles in the given plans."""
    plan_text = "".join(plans)
    return [
        match[0]
        for pattern in (_FORBIDDEN_OPERATOR_PATTERN, _SINGLE_PARTITION_SHUFFLE_PATTERN)
        for match in pattern.finditer(plan_text)
    ]


@contextmanager
def sorting_writes(spark: SparkSession) -> Iterator[list[bool]]:
    """Record whether each partitioned write in the context sorts its tasks' rows by the partition columns."""
    writer_class = type(spark.range(0).write)
    sort_flags = []
    original_partition_by = writer_class.partitionBy

    def spy_partition_by(self, *cols):
        sort_flags.append(
            self._spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
        )
        return original_partition_by(self, *cols)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(writer_class, "partitionBy", spy_partition_by)
        yield sort_flags
