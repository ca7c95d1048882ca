import os
from pathlib import Path

import pytest

from tests.support import LOW_LIMITS_CONF, record_write_plans, create_session
from viewkin.session import build_session
from viewkin.sources.scratch import scratch_scope


@pytest.fixture(scope="session")
def session():
    spark = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages",
            "spark.sql.shuffle.partitions": "3",
            "spark.default.parallelism": "3",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    spark.sparkContext.setLogLevel("OFF")
    with pytest.MonkeyPatch.context() as patch:
        record_write_plans(patch)
        yield spark


@pytest.fixture
def spark(session):
    with scratch_scope(session):
        yield session


@pytest.fixture
def tight(spark):
    """Return a session with limits low enough that small inputs exercise the code paths for large and skewed data."""
    return create_session(spark, LOW_LIMITS_CONF)


@pytest.fixture(params=["spark", "tight"])
def either(request):
    """Parametrize a test over the default and low-limit sessions."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])
