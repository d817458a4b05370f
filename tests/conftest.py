import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from tidewater.session import get_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tidewater-tests-")
    s = get_session("local[4]", app_name="tidewater-tests", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
        "spark.sql.streaming.schemaInference": "false",
        "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
        "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={os.path.join(scratch, 'derby.log')}",
    })
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def data_dir():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture
def tables(spark, tmp_path):
    """Write small test tables as Parquet and return their folder."""
    from tidewater.sources.tables import SCHEMAS

    def make(**rows):
        for name, data in rows.items():
            spark.createDataFrame(data, SCHEMAS[name]).coalesce(1).write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)
    return make


@pytest.fixture
def small_buckets():
    """Force many buckets so cross-bucket paths of the ordered scans are used."""
    from tidewater.operators import ordered
    old = ordered.ROWS_PER_BUCKET
    ordered.ROWS_PER_BUCKET = 2
    yield
    ordered.ROWS_PER_BUCKET = old
