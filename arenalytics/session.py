"""Spark session construction and shared working folders.

Jobs that write datasets (silver tables, gold views, exports, stream
checkpoints) need a folder every executor can reach.  On a cluster that is
the folder named by ``spark.checkpoint.dir``; the library reads it from the
session and never invents a machine-local folder there.  Only a local-mode
session without that setting (tests, a laptop) gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(
    master: str | None = None,
    app_name: str = "arenalytics",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on.

    * UTC session time zone, so timestamps print and parse as UTC.
    * Adaptive query execution with partition coalescing and skew-join
      splitting, so shuffle sizes follow the data at run time.
    * No web UI.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_root(spark: SparkSession) -> str:
    """Return the shared working folder of this session.

    Uses ``spark.checkpoint.dir`` when it is set.  A local-mode session
    without it gets a new temporary folder, which is then also registered as
    the session's checkpoint folder.  A cluster session without it is an
    error: a machine-local folder would not be visible to the executors.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; jobs that write need a folder shared by all executors"
            )
        root = tempfile.mkdtemp(prefix="arenalytics-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """Return a new, unused folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet under the shared folder and continue from
    the written table.

    Used where a plan reads the same intermediate result more than once
    (ranking: counts per score, then a join back to the rows).  Without it
    each use would recompute the whole lineage, including the latest-version
    selection over the raw feed.  (``DataFrame.checkpoint`` would compute
    its input twice, once to count and once to save.)  The written table is
    reliable storage, so a lost executor re-reads it instead of recomputing.
    The folder is deleted when the session's JVM ends.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, "stage")
    df.write.parquet(path)
    delete_on_exit(spark, path)
    return spark.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether the file system of ``path`` has it."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def delete_on_exit(spark: SparkSession, path: str) -> None:
    """Have the file system delete ``path``, a folder this run has written,
    when the session's JVM ends."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(target)


def run_concurrently(tasks: list, max_workers: int = 4) -> list:
    """Run independent Spark actions (zero-argument callables) from a small
    thread pool and return their results in order.  Spark schedules the
    jobs side by side on the same executors; any failure is raised."""
    with ThreadPoolExecutor(max_workers=max(1, min(max_workers, len(tasks) or 1))) as pool:
        futures = [pool.submit(task) for task in tasks]
        return [f.result() for f in futures]
