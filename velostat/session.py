"""Session helpers: the shared working folder and lineage cuts.

Jobs that write files, and queries that must cut a long lineage, use a folder
under the cluster's shared checkpoint directory (``spark.checkpoint.dir``).  The
setting is read from the session; only a local session without it gets a fresh
private folder, which is what tests and single-machine runs use.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
ROWS_PER_TASK = 500_000
MOST_TASKS = 200  # up to here a shuffle writes its rows straight to files instead of sorting them in memory


def shared_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of this session, setting one only for local sessions."""
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; a cluster run needs a shared folder for job outputs"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="velostat-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def fresh_folder(spark: SparkSession, label: str) -> str:
    """The path of a new folder under the shared root for one run of a job; the first write creates it."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def tasks_for(rows: int) -> int:
    """Over how many tasks to spread wide rows that each task is to sort or group in memory."""
    return min(MOST_TASKS, 1 + rows // ROWS_PER_TASK)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the checkpoint folder and return it with a short lineage."""
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_root(df.sparkSession))
    return df.checkpoint(eager=True)
