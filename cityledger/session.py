"""Session construction and settings the jobs rely on."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job assumes: UTC rendering of instants, adaptive execution
# (runtime re-planning, partition coalescing and skew-join splitting).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    # Streaming state kept off-heap and on local disk, checkpointed incrementally.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "cityledger",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the library's defaults; ``conf`` overrides them.

    On a cluster pass ``master=None`` so the launcher's master is used.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, or None when unset.

    Jobs that cut lineage or keep streaming progress write below this folder;
    it must be on storage every executor sees.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def shared_dir(spark: SparkSession, name: str) -> str:
    """A new folder name below the checkpoint folder, for tables that later steps read again.

    Only a session whose tasks run inside the driver's own process may leave
    the checkpoint folder unset; a temporary folder is then used.
    """
    context = spark.sparkContext
    root = checkpoint_root(spark)
    if not root:
        if not re.fullmatch(r"local(\[[\d*, ]+\])?", context.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="cityledger-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write the rows to the checkpoint folder and read them from there from now on."""
    shared_dir(df.sparkSession, "")
    return df.checkpoint()


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write the rows to a table in the checkpoint folder and read them from there from now on.

    Unlike after ``cut_lineage``, Spark knows nothing of how the rows were dealt
    out, so it shuffles them anew for a join and can split a very common key.
    """
    path = shared_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
