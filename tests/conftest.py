import os

import pytest

from plantseries.session import SLICE_SECONDS, SMALL_INPUT_BYTES, build_session
from tests.builders import configured


def pytest_addoption(parser):
    parser.addoption(
        "--data-set",
        default="sf0.01",
        help="the folder under TEST_DATA_DIR that whole queries run on",
    )


@pytest.fixture(scope="session")
def spark():
    # Results must not depend on the default charset or time zone. This zone has a DST change within the test data.
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.driver.extraJavaOptions": "-Dfile.encoding=US-ASCII",
        "spark.driver.memory": "6g",
    }
    session = build_session("local[*, 2]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir(request):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(
        os.environ["TEST_DATA_DIR"], request.config.getoption("--data-set")
    )


@pytest.fixture(params=["broadcast_lookups", "salted_lookups"])
def any_size(spark, request):
    """Run a test with both lookup join strategies: broadcast (small inputs) and salted (large inputs)."""
    with configured(
        spark, {SMALL_INPUT_BYTES: 0} if request.param == "salted_lookups" else {}
    ):
        yield


@pytest.fixture(params=["long_slices", "short_slices"])
def any_slices(spark, request):
    """Run a test with time slices longer than its buckets, then on the large-input path with unaligned slices."""
    large_input_settings = {SLICE_SECONDS: 170, SMALL_INPUT_BYTES: 0}
    with configured(
        spark,
        (
            large_input_settings
            if request.param == "short_slices"
            else {SLICE_SECONDS: 3600}
        ),
    ):
        yield
