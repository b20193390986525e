"""Session settings and the shared folders jobs write to.

Jobs never pick a machine-local folder on their own: lineage cuts and job
outputs go under the folder the cluster names in ``spark.checkpoint.dir``
(or ``spark.tickstats.outputDir`` for outputs), read from the session.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.tickstats.outputDir"


def build_session(
    master: str | None = None,
    app_name: str = "tickstats",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
    rocksdb_state: bool = False,
) -> SparkSession:
    """Create (or return) a session with the settings the reports rely on.

    Adaptive execution re-plans joins and coalesces or splits skewed shuffle
    partitions at run time; the session time zone is UTC so that the few
    zone-aware functions agree across machines.  ``rocksdb_state`` keeps
    streaming state (deduplication, hourly summaries) in RocksDB on local
    disk instead of executor memory, for feeds whose state outgrows the heap.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if rocksdb_state:
        conf["spark.sql.streaming.stateStore.providerClass"] = (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        )
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for lineage cuts, set on the context if it is unset.

    The session's ``spark.checkpoint.dir`` wins.  Only a local-mode session
    with no setting at all gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        configured = tempfile.mkdtemp(prefix="tickstats-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    """The folder under which jobs without an explicit target write their output."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_root(spark).rstrip("/") + "/tickstats-output"


def fresh_output_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of a job."""
    return f"{output_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and forget its lineage.

    A reliable checkpoint survives the loss of the executors that computed it,
    unlike a cached or locally checkpointed copy.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str = "step") -> DataFrame:
    """Write ``df`` to a new table in the shared output folder and return it as read from there.

    Like :func:`cut_lineage`, but compressed, and with the size of its files as the
    planner's estimate.  A checkpoint keeps the estimate of its old plan, which
    multiplies with every join, so long chains of joins need this form.
    """
    path = fresh_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def local_path(uri: str) -> str:
    """Strip a ``file:`` scheme so a path can be handed to the local filesystem."""
    if uri.startswith("file:"):
        uri = uri[len("file:"):]
        while uri.startswith("//"):
            uri = uri[1:]
    return os.path.abspath(uri)
