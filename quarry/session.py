"""Session-level helpers: the shared working folder and lineage cutting.

Jobs that write intermediate tables, stream checkpoints or round-trip outputs put them under the
folder the cluster names in ``spark.checkpoint.dir``.  On a local session without that setting a
fresh private folder is created once, so tests and laptops work without configuration; on a cluster
the setting is required because executor-local folders do not survive the loss of an executor.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

_LOCAL_DIRS: dict[int, str] = {}


def _context(spark: SparkSession):
    return spark.sparkContext


def shared_dir(spark: SparkSession) -> str:
    """The folder for checkpoints and intermediate tables (``spark.checkpoint.dir``)."""
    sc = _context(spark)
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir", None)
        except Exception:
            configured = None
    current = sc.getCheckpointDir()
    if configured:
        if not current:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current:
        # Spark appends a unique child folder; its parent is the folder that was named.
        return current.rstrip("/").rsplit("/", 1)[0]
    master = sc.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder every executor can reach (for example on HDFS or S3)"
        )
    key = id(sc)
    if key not in _LOCAL_DIRS:
        _LOCAL_DIRS[key] = tempfile.mkdtemp(prefix="quarry-")
        sc.setCheckpointDir(_LOCAL_DIRS[key])
    return _LOCAL_DIRS[key]


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/quarry-{name}-{uuid.uuid4().hex[:12]}"


def if_present(read: Callable[[], DataFrame]) -> DataFrame | None:
    """The table that ``read`` opens, or None where its path does not exist; other errors are raised."""
    try:
        return read()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Queries that run inside remove their shuffle files as soon as they end, so a job of several steps needs
    the disk of its largest step and not of all together.  For steps whose result is written or collected."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


@contextmanager
def short_batches(spark: SparkSession, rows: int = 1000) -> Iterator[None]:
    """Queries that run inside hand at most ``rows`` rows at a time to Python, so that whole texts fill less of an
    executor's memory on both sides.  For steps whose result is written or collected."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(rows))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def stage_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared folder and return it as read back, for results
    that are costly to compute and used more than once."""
    path = scratch_path(df.sparkSession, name)
    with brief_shuffles(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint (survives executor loss) used between rounds of iterative jobs."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def keep_round(df: DataFrame, round_no: int, every: int = 4) -> DataFrame:
    """Loop state for round ``round_no``: cached, and reliably checkpointed every ``every`` rounds so
    plans stay short and a lost executor costs at most a few rounds of recomputation."""
    if round_no % every == 0:
        return cut_lineage(df)
    return df.cache()
