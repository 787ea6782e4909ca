"""Session helpers: building a session and locating the shared work folder."""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Audio rows are large; keep Arrow batches small so Python workers stay bounded.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "64",
    "spark.ui.enabled": "false",
    # Streaming deduplication keeps every distinct key; RocksDB keeps that state off-heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "clipframe",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    Uses ``spark.checkpoint.dir`` (or the context's checkpoint folder) when the cluster
    names one. Only a local-mode session without one gets a fresh private folder, which
    is then registered as the context's checkpoint folder."""
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    sc = spark.sparkContext
    ctx_dir = sc.getCheckpointDir()
    if ctx_dir:
        return ctx_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="clipframe-"))
    return sc.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique sub-folder of the work folder for one job run."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


# Output folders this process has completely written. Only these may be replaced: any other
# existing folder (given by a caller, a setting or found in the data) is never removed.
_WRITTEN_HERE: set[str] = set()


def save(writer, path: str, kind: str = "parquet") -> None:
    """Write through a DataFrame or model writer, replacing only an output that this process has
    written there before. A folder from elsewhere makes every attempt fail."""
    key = path.rstrip("/")
    if kind == "model":
        (writer.overwrite() if key in _WRITTEN_HERE else writer).save(path)
    else:
        getattr(writer.mode("overwrite" if key in _WRITTEN_HERE else "errorifexists"), kind)(path)
    _WRITTEN_HERE.add(key)


def attempt_id() -> str:
    """Sortable id of one write attempt: later attempts compare greater."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
