"""Session helpers: scratch locations, bounded broadcasts, a local session."""

from __future__ import annotations

import sys
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Sides at most this many rows may be broadcast; beyond it the join is left
# to the planner (sort-merge, or AQE's runtime broadcast when small enough).
BROADCAST_MAX_ROWS = 200_000
# Tasks of a step that multiplies its rows, as a multiple of the usual number.
DEALT_TIMES = 4


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in spark.checkpoint.dir.

    On a cluster the setting must already exist.  Only a local session with
    no setting gets a fresh scratch folder of its own.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="slotcast-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


# Folders made since the innermost `temporary_tables` block began, one list per open block.
_made: list[list[str]] = []


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, never reused folder for one run of a job."""
    path = f"{checkpoint_root(spark)}/slotcast/{job}-{uuid.uuid4().hex}"
    if _made:
        _made[-1].append(path)
    return path


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Remove the tables that were staged inside the block, once it is done or has failed.

    What is to stay must be written to a folder from before the block, and
    nothing computed inside may be read later without having been written.
    """
    _made.append([])
    try:
        yield
    finally:
        for path in _made.pop():
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)


def broadcast_bounded(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast df only when a count proves it holds at most max_rows rows.

    The check reads at most max_rows + 1 rows.  Above the bound the
    DataFrame is returned unchanged and the planner picks the join.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def dealt(df: DataFrame, *columns: str) -> DataFrame:
    """df dealt by the columns over several times the usual number of tasks.

    For small rows that the next step multiplies: what follows by these columns
    then needs no shuffle of the many rows, and no task holds too many of them.
    """
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(DEALT_TIMES * usual, *columns)


def local_session(cores: int = 8, app: str = "slotcast") -> SparkSession:
    """A local session configured the way the jobs expect to run."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def ship_by_value(module_name: str) -> None:
    """Send functions of the named module's package to Python workers by value.

    Functions run by mapInPandas / applyInPandas then need no installed copy
    of this package on the executors, whichever of its modules they use.
    """
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name.partition(".")[0]])
