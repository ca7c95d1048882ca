"""Fixtures that concurrently run the jobs required by the selected tests and expose their results."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from pathlib import Path

import pytest

from tests import awkward
from tests.support import (
    LOW_LIMITS_CONF,
    connect_duckdb,
    get_physical_plan,
    rows,
    create_session,
    write_parquet,
    written_plans,
)
from viewkin.plans import JOBS
from viewkin.plans.inputs import OUTPUT_DIR_KEY, TABLE_SCHEMAS
from viewkin.sources.scratch import scratch_scope

# On small tables, Spark planning and scheduling dominate the runtime, so running jobs concurrently is faster.
CONCURRENT_JOBS = 6


@dataclass(frozen=True)
class JobRun:
    job: str
    folder: Path
    output: Path
    types: dict[str, str]
    rows: list[tuple]
    plans: list[str]

    @property
    def columns(self):
        return list(self.types)

    def sql(self, query):
        return connect_duckdb(self.folder).sql(query).fetchall()

    def stored(self, pattern):
        """Read the rows of the files matching a glob pattern under the job's output directory."""
        return self.sql(f"FROM '{self.output}/{pattern}'")


@pytest.fixture(scope="session")
def folders(session, data_root, tmp_path_factory):
    dataset_dirs = {}
    for dataset, tables in {"awkward": awkward.tables(), "empty": {}}.items():
        dataset_dirs[dataset] = tmp_path_factory.mktemp(dataset)
        for table, schema in TABLE_SCHEMAS.items():
            write_parquet(
                dataset_dirs[dataset] / f"{table}.parquet",
                tables.get(table, []),
                schema,
            )
    return dataset_dirs | {scale: data_root / scale for scale in ("sf0.001", "sf0.01")}


@pytest.fixture(scope="package")
def started_runs(request, session, folders, tmp_path_factory):
    output_root = tmp_path_factory.mktemp("outputs")

    def run_job(dataset, job):
        output_dir = output_root / dataset / job
        spark = create_session(
            session,
            {OUTPUT_DIR_KEY: str(output_dir)}
            | (LOW_LIMITS_CONF if dataset == "awkward" else {}),
        )
        with scratch_scope(spark), written_plans() as plans:
            result_df = JOBS[job](spark, str(folders[dataset]))
            return JobRun(
                job,
                folders[dataset],
                output_dir,
                dict(result_df.dtypes),
                rows(result_df),
                [*plans, get_physical_plan(result_df)],
            )

    test_params = (
        item.callspec.params
        for item in request.session.items
        if hasattr(item, "callspec")
    )
    required_cases = dict.fromkeys(
        params["run"] for params in test_params if "run" in params
    )
    pool = ThreadPoolExecutor(CONCURRENT_JOBS)
    yield {case: pool.submit(run_job, *case) for case in required_cases}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def run(request, started_runs):
    """Wait for and return the `JobRun` for a `(dataset, job)` parameter."""
    return started_runs[request.param].result()
