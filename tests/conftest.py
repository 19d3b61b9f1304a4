import os
import shutil
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(__file__))


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def spark():
    """A local session; ``spark.checkpoint.dir`` comes from the environment when it names one, and
    the library picks a private folder otherwise."""
    work = tempfile.mkdtemp(prefix="quarry-tests-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("quarry-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "8g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", os.path.join(work, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
    shutil.rmtree(work, ignore_errors=True)


@pytest.fixture()
def tables(tmp_path):
    """Writes small test tables as ``<name>.parquet`` into a fresh folder and returns the folder."""
    import pyarrow as pa
    import pyarrow.parquet as pq

    def write(**named):
        for name, table in named.items():
            if not isinstance(table, pa.Table):
                table = pa.Table.from_pylist(table)
            pq.write_table(table, str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return write
