"""Compare every job that has reference SQL against it on regular, edge-case and empty datasets."""

import inspect

import pytest

from tests.support import assert_same_rows, connect_duckdb
from viewkin.plans import JOBS

REFERENCE_SQL = {
    name: sql
    for name, job in JOBS.items()
    if (sql := getattr(inspect.getmodule(job), f"{name.upper()}_SQL", None))
}
CASES = [
    (dataset, job)
    for dataset in ("awkward", "sf0.001", "empty")
    for job in REFERENCE_SQL
]

SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "HUGEINT": "bigint",
    "TIMESTAMP": "timestamp_ntz",
}


def to_spark_type(duckdb_type):
    return (
        f"array<{to_spark_type(duckdb_type[:-2])}>"
        if duckdb_type.endswith("[]")
        else SPARK_TYPES.get(duckdb_type, duckdb_type.lower())
    )


@pytest.mark.parametrize("run", CASES, indirect=True, ids="-".join)
def test_job_matches_reference_sql(run):
    expected = connect_duckdb(run.folder).sql(REFERENCE_SQL[run.job])
    assert list(run.types.items()) == [
        (name, to_spark_type(str(dtype)))
        for name, dtype in zip(expected.columns, expected.types)
    ]
    assert_same_rows(run.rows, expected.fetchall())


@pytest.mark.parametrize(
    "run", [("sf0.001", job) for job in REFERENCE_SQL], indirect=True, ids="-".join
)
def test_job_returns_rows_without_python_udfs_or_cross_joins(run):
    assert run.rows
    for operator in ("CartesianProduct", "NestedLoopJoin", "EvalPython", "InPandas"):
        assert not any(operator in plan for plan in run.plans)
