"""Session settings and the shared work folder of a job."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the operators are designed for: adaptive execution re-plans joins
# from measured sizes, coalesces small shuffle partitions and splits skewed
# ones; session time zone UTC keeps timestamp arithmetic free of zone shifts;
# streaming state (every line id seen, for deduplication) lives in RocksDB on
# local disk instead of the executor heap.
RECOMMENDED_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, app: str = "loglens", shuffle_partitions: int | None = None, **conf
) -> SparkSession:
    """A session with the recommended settings; master and partition count as submitted unless given."""
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    if shuffle_partitions:
        conf = {"spark.sql.shuffle.partitions": str(shuffle_partitions), **conf}
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate tables, report folders and streaming progress
    there.  Only when the session names none (a local test session) is a
    folder created for it.
    """
    d = spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        if not spark.sparkContext.master.startswith("local[") and spark.sparkContext.master != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        d = tempfile.mkdtemp(prefix="loglens-")
        spark.sparkContext.setCheckpointDir(d)
        d = spark.sparkContext.getCheckpointDir()
    return d.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path below the shared folder."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"
