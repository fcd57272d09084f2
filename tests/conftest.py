import os

import pytest

from seqfeed.session import local_session
from tests import odd_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    options = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a large UTC offset to verify that results don't depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.log.level": "OFF",
    }
    return local_session(3, options)


@pytest.fixture(scope="session")
def data_dir():
    """Directory of realistic test tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd():
    """Small edge-case tables, as lists of rows keyed by table name."""
    return odd_tables.build_tables()


@pytest.fixture(scope="session")
def odd_dir(spark, odd, tmp_path_factory):
    """Directory containing the edge-case tables as Parquet."""
    output_dir = tmp_path_factory.mktemp("odd")
    for name, rows in odd.items():
        odd_tables.write(name, rows, output_dir / f"{name}.parquet")
    return str(output_dir)
