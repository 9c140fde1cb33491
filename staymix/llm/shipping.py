"""Broadcast a bounded-size model to the executors once instead of serializing it with every task."""

from __future__ import annotations

import pickle
from typing import TypeVar

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession

Model = TypeVar("Model")


class _PickleByValue:
    """Unpickles as the wrapped model. A plain broadcast pickles the class by reference, and executors may not have it."""

    def __init__(self, model: object):
        self._model = model

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._model),)


def broadcast_model(spark: SparkSession, model: Model) -> Broadcast[Model]:
    """Broadcast ``model``. Each Python worker reuses its copy, including any caches, across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(model))
