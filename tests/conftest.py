from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from gatepulse.operators.joins import BROADCAST_BYTES_SETTING
from gatepulse.operators.skew import MIN_SLICE_ROWS_SETTING
from gatepulse.session import build_session
from tests import awkward
from tests.support import settings, write_tables

# Force the large-input code paths on small inputs: hot-key slicing and salted joins.
LARGE_INPUT_CONF = {MIN_SLICE_ROWS_SETTING: 12, BROADCAST_BYTES_SETTING: -1}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "gatepulse tests",
        # Retry failed tasks once, to mimic task retries on a cluster.
        "local[*, 2]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.driver.memory": "4g",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Results must not depend on the time zone, so use one with DST and a half-hour offset.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples():
    """Return the directory containing the sample tables at several scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR doesn't name the sample tables.")
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(samples):
    return os.path.join(samples, "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), awkward.TABLES)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(awkward.TABLES, ())
    )


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_INPUT_CONF):
        yield


@pytest.fixture(scope="session")
def large_spark(spark):
    """Provide a separate session with ``LARGE_INPUT_CONF`` always applied."""
    session = spark.newSession()
    with settings(session, LARGE_INPUT_CONF):
        yield session


@pytest.fixture(scope="session")
def background(spark):
    pool = ThreadPoolExecutor(min(8, spark.sparkContext.defaultParallelism))
    yield pool, {}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def concurrently(request, background):
    """Run ``check`` concurrently for all selected cases of this test and report this case's result.

    Small Spark jobs spend most of their time waiting, so this makes the suite several times faster.
    """
    pool, futures = background

    def run(check):
        for case in request.session.items:
            if case.function is request.function and case not in futures:
                futures[case] = pool.submit(check, **case.callspec.params)
        futures[request.node].result()

    return run
