from __future__ import annotations

import time
from threading import Barrier

import pytest

from tilth.files import Location
from tilth.scratch import materialize, scratch_scope
from tilth.session import run_concurrently


def test_steps_run_concurrently_and_inherit_scratch_scope(spark):
    barrier = Barrier(2, timeout=60)

    def run_step(num_rows: int):
        barrier.wait()
        return materialize(spark.range(num_rows))

    with scratch_scope():
        results = run_concurrently(spark, lambda: run_step(1), lambda: run_step(2))
        assert [df.count() for df in results] == [1, 2]
        files = [file for df in results for file in df.inputFiles()]
    assert files and not any(Location(spark, file).exists() for file in files)


def test_exception_propagates_after_other_steps_finish(spark):
    completed = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: completed.append(time.sleep(0.3))
        )
    assert completed
