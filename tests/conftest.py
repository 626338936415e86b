import os
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from buzzloom.catalog import get_all_jobs
from buzzloom.schemas import INPUT_TABLES
from buzzloom.session import build_session
from tests.building import write_tables
from tests.comparing import connect, run_reference_sql
from tests.odd_tables import make_edge_case_tables


class JobResults:
    """Runs jobs concurrently on one input dataset and caches their results so each job runs only once."""

    def __init__(
        self, spark: SparkSession, kind: str, path: str, pool: ThreadPoolExecutor
    ):
        self.kind = kind
        self.path = path
        self._spark = spark
        self._pool = pool
        self._jobs = get_all_jobs()
        self._started: dict[str, Future] = {}

    def start(self, job: str) -> Future:
        if job not in self._started:
            self._started[job] = self._pool.submit(
                lambda: self._jobs[job](self._spark, self.path).toArrow()
            )
        return self._started[job]

    def result(self, job: str) -> pa.Table:
        return self.start(job).result()

    def rows(self, job: str) -> list[dict]:
        return self.result(job).to_pylist()

    def defined(self, name: str) -> list[dict]:
        """Return the rows produced by the named reference SQL query."""
        return run_reference_sql(name, self.path).to_pylist()

    def input(self, table: str) -> list[dict]:
        return connect(self.path).sql(f"FROM {table}").to_arrow_table().to_pylist()


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A local SparkSession. Its time zone is far from UTC and observes DST, to expose time zone dependencies."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Australia/Adelaide",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "6g",
            "spark.log.level": "OFF",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_tables(str(tmp_path_factory.mktemp("odd")), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(
        str(tmp_path_factory.mktemp("empty")), **dict.fromkeys(INPUT_TABLES, [])
    )


@pytest.fixture(scope="session", params=["odd", "sample", "empty"])
def collection(request, spark):
    """Yield `JobResults` for each dataset, eagerly submitting the jobs named by the selected tests' `job` parameter."""
    with ThreadPoolExecutor(max_workers=6) as pool:
        job_results = JobResults(
            spark, request.param, request.getfixturevalue(f"{request.param}_dir"), pool
        )
        for test in request.session.items:
            parameters = test.callspec.params if hasattr(test, "callspec") else {}
            if "job" in parameters and parameters.get("collection") == request.param:
                job_results.start(parameters["job"])
        yield job_results
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path)
