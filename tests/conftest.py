"""The shared Spark session and the databases that jobs are run on."""

import inspect
import os
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrameWriter

from tableguard import settings
from tableguard.plans.stores import open_source
from tableguard.session import build_session
from tests.support.databases import (
    SAMPLE_COMPANY,
    make_random_companies,
    read_database,
    write_database,
)
from tests.support.plans import plan_of
from tests.support.schemas import assert_output_schema

pytest.register_assert_rewrite("tests.support.compare")


def pytest_addoption(parser):
    parser.addoption(
        "--sample", default="sf0.001", help="the data set under TEST_DATA_DIR to use"
    )
    parser.addoption(
        "--crowded-seed", type=int, default=1, help="seeds the random database"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "tableguard-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "3g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            # With such tiny blocks and slices, small inputs are split as hot keys would be.
            settings.BLOCK_BITS: "8",
            settings.SHORT_GROUP_ROWS: "12",
            settings.SLICE_ROWS: "55",
            settings.PARTITION_ROWS: "200",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture
def configured(spark):
    """A context manager that changes session settings for a while."""

    @contextmanager
    def apply(values: dict):
        earlier = {name: spark.conf.get(name, None) for name in values}
        for name, value in values.items():
            spark.conf.set(name, value)
        try:
            yield
        finally:
            for name, value in earlier.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)

    return apply


@pytest.fixture(scope="session")
def sample(pytestconfig):
    return os.path.join(os.environ["TEST_DATA_DIR"], pytestconfig.getoption("sample"))


@pytest.fixture(scope="session")
def crowded(pytestconfig, tmp_path_factory):
    tables = make_random_companies(pytestconfig.getoption("crowded_seed"), count=8)
    return write_database(tmp_path_factory.mktemp("crowded"), tables)


@pytest.fixture(scope="session", params=["crowded", "sample"])
def source(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def database(source):
    """The rows of ``source``, for the models."""
    return read_database(source)


@pytest.fixture(scope="module")
def write_plans(spark):
    """The plan of every table that is written, by the description of the job that writes it."""
    plans = defaultdict(list)
    write = DataFrameWriter.parquet

    def recording(writer, *args, **options):
        job = spark.sparkContext.getLocalProperty("spark.job.description")
        plans[job].append(plan_of(writer._df))
        write(writer, *args, **options)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", recording)
        yield plans


@pytest.fixture(scope="module")
def finished(spark, source, request, tmp_path_factory):
    """Gives the result and the destination of each ``job`` that the module's tests are given.

    Small jobs mostly wait on planning, so they are all started at once in a few threads.
    """

    def run(job, dest: str):
        spark.sparkContext.setJobDescription(job.__name__)
        publishes = "dest" in inspect.signature(job).parameters
        result = job(spark, source, dest) if publishes else job(spark, source)
        result.collect()
        assert_output_schema(job, result)
        return result, open_source(spark, dest)

    tests = (item for item in request.session.items if item.module is request.module)
    jobs = dict.fromkeys(item.callspec.params["job"] for item in tests)
    pool = ThreadPoolExecutor(max_workers=5)
    runs = {
        job: pool.submit(run, job, str(tmp_path_factory.mktemp("dest"))) for job in jobs
    }
    yield lambda job: runs[job].result()
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def company(tmp_path):
    """Writes the small rule-abiding company, with some tables given or replaced."""
    return lambda **tables: write_database(
        tmp_path / "company", SAMPLE_COMPANY | tables
    )


@pytest.fixture
def dest(tmp_path):
    return str(tmp_path / "dest")
