"""Spark session defaults and shared scratch folders.

Jobs that cut lineage (``checkpoint``) or write intermediate tables use the
folder the cluster names in ``spark.checkpoint.dir``. Only a local-mode session
without that setting gets a private temporary folder, which keeps tests and
laptop runs working without touching cluster configuration.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming state (the lap keys already ingested) lives on local disk, not on the heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "pitwall",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or fetch) a session with the defaults this library is tuned for."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Reliable folder for checkpoints and intermediate tables.

    Uses the context's checkpoint folder, else ``spark.checkpoint.dir``; only a
    local-mode session with neither gets a fresh temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="pitwall-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one table."""
    return os.path.join(checkpoint_root(spark), "tables", f"{name}-{uuid.uuid4().hex[:12]}")


def write_partitioned(df, path: str, partition_by: str = "Season") -> None:
    """Write ``df`` under ``path`` partitioned by one column; a rerun replaces only its partitions."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_by).parquet(path))


def read_back(spark: SparkSession, path: str, like):
    """Read a table written from ``like``, with its schema and column order (also when empty)."""
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)


def persist_partitioned(df, path: str, partition_by: str = "Season"):
    """Write a table partitioned by ``partition_by`` and return it read back from storage.

    Reading back cuts the lineage: later jobs start from the stored files
    rather than recomputing the plan that produced them.
    """
    write_partitioned(df, path, partition_by)
    return read_back(df.sparkSession, path, df)


def materialize(df):
    """Checkpoint ``df`` to the reliable checkpoint folder and return the stored copy.

    Later branches read the stored rows instead of recomputing the plan, the
    lineage is cut (a lost executor recomputes from the files, not from the
    raw input), and the stored copy keeps the plan's output partitioning.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df, name: str):
    """Write ``df`` once as a table under the checkpoint root and return it read back.

    Cuts the lineage like a checkpoint, but computes the rows only once and
    lets the planner know the size of the stored table.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return read_back(df.sparkSession, path, df)


class Rewritten:
    """A table that every round of a job writes anew; only its latest copy is kept.

    The copy before is removed once the next one is complete, so a lost executor
    never needs it. Only folders that this object wrote itself are removed.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.name, self.path = spark, name, None

    def write(self, df):
        """Store ``df``, which may read the copy before, and return it read back."""
        path, before = scratch_path(self.spark, self.name), self.path
        df.write.parquet(path)
        self.path = path
        if before:
            old = self.spark._jvm.org.apache.hadoop.fs.Path(before)
            old.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(old, True)
        return read_back(self.spark, path, df)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the session's Python workers, wherever they run.

    The workers of a cluster do not see the caller's import path, so the code
    travels with the application as one archive, once per application.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    if os.path.isdir(package):
        archive = os.path.join(tempfile.mkdtemp(prefix="pitwall-code-"), "pitwall-code.zip")
        with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as out:
            for folder, _, files in os.walk(package):
                for file in sorted(f for f in files if f.endswith(".py")):
                    path = os.path.join(folder, file)
                    out.write(path, os.path.relpath(path, os.path.dirname(package)))
        sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
