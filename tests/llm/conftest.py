"""Autouse fixtures that check query plans and task serialization for every step a corpus test runs."""

import io
import pickle
import re

import pytest
from pyspark import cloudpickle

from tests.plan_checks import find_plan_violations, recorded_plans

JVM_ONLY_TEST_MODULES = ("test_licenses", "test_decontamination", "test_url_filter")


@pytest.fixture(autouse=True)
def plans_scale(request):
    if "spark" not in request.fixturenames:
        yield
        return
    with recorded_plans(request.getfixturevalue("spark")) as recorder:
        recorder.name_case("test")
        yield
    assert find_plan_violations(recorder.plans["test"]) == []
    if request.module.__name__.endswith(JVM_ONLY_TEST_MODULES):
        assert not re.search("Python|Arrow|Pandas", "".join(recorder.plans["test"]))


class IsolatedExecutor(pickle.Unpickler):
    """Deserializes a task as if on an executor without the package installed."""

    def find_class(self, module, name):
        assert not module.startswith("staymix"), f"A task needs {module}.{name}."
        # Broadcasts exist only on executors, and restoring class state would overwrite the class this process uses.
        should_stub = module == "pyspark.core.broadcast" or name == "_class_setstate"
        return (lambda *_: None) if should_stub else super().find_class(module, name)


@pytest.fixture(autouse=True)
def tasks_carry_their_code(monkeypatch):
    original_dumps = cloudpickle.dumps

    def serialize_and_validate(*args):
        IsolatedExecutor(io.BytesIO(pickled := original_dumps(*args))).load()
        return pickled

    monkeypatch.setattr(cloudpickle, "dumps", serialize_and_validate)
