"""Run each job once, cache its result across tests, and capture the query plans it executes."""

from __future__ import annotations

import re
from concurrent.futures import Future, ThreadPoolExecutor
from contextvars import ContextVar
from functools import wraps
from typing import NamedTuple

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

from starloom.plans.registry import jobs
from tests.support import sort_rows

JOBS = jobs()

_plans: ContextVar[list[str] | None] = ContextVar("plans", default=None)


class Run(NamedTuple):
    result: pa.Table
    plans: list[str]


def selected_jobs(request: pytest.FixtureRequest) -> list[str]:
    """Return the job names used by the module's selected tests, so a partial test run doesn't start every job."""
    cases = (
        test
        for test in request.session.items
        if test.module is request.module and hasattr(test, "callspec")
    )
    return list(
        dict.fromkeys(
            test.callspec.params["name"]
            for test in cases
            if "name" in test.callspec.params
        )
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def find_unscalable_operators(plans: list[str]) -> list[str]:
    """Find broadcast hints, cross joins, row-wise Python UDFs, and single-partition shuffles of unaggregated data."""
    pattern = r"strategy=broadcast|NestedLoop|Cartesian|BatchEvalPython|Exchange SinglePartition.*\n(?!.*Aggregate\()"
    assert plans
    return [
        operator for plan in plans for operator in re.findall(f"(?:{pattern}).*", plan)
    ]


def record_plans(monkeypatch: pytest.MonkeyPatch, into=_plans.get) -> None:
    """Patch Parquet writes, ``collect`` and ``toArrow`` to append their plans to the list ``into`` returns, if any."""

    def with_plan_capture(action):
        @wraps(action)
        def wrapper(df_or_writer, *args, **kwargs):
            if (plans := into()) is not None:
                df = (
                    df_or_writer._df
                    if isinstance(df_or_writer, DataFrameWriter)
                    else df_or_writer
                )
                plans.append(
                    f"{df._jdf.queryExecution().optimizedPlan().toString()}\n{get_executed_plan(df)}"
                )
            return action(df_or_writer, *args, **kwargs)

        return wrapper

    for cls, method_name in (
        (DataFrameWriter, "parquet"),
        (ClassicDataFrame, "collect"),
        (ClassicDataFrame, "toArrow"),
    ):
        monkeypatch.setattr(
            cls, method_name, with_plan_capture(getattr(cls, method_name))
        )


class JobRuns:
    """Cache of job runs. Jobs run concurrently because a single job on small data leaves most cores idle."""

    def __init__(self, spark: SparkSession, pool: ThreadPoolExecutor) -> None:
        self._spark = spark
        self._pool = pool
        self._runs = {}

    def start(self, name: str, folder: str) -> Future[Run]:
        if (name, folder) not in self._runs:
            self._runs[name, folder] = self._pool.submit(self._run, name, folder)
        return self._runs[name, folder]

    def rows(self, name: str, folder: str) -> list[tuple]:
        return sort_rows(
            tuple(row.values())
            for row in self.start(name, folder).result().result.to_pylist()
        )

    def _run(self, name: str, folder: str) -> Run:
        _plans.set(plans := [])
        return Run(JOBS[name](self._spark, folder).toArrow(), plans)
