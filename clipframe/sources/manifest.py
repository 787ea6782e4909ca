"""Reading delivered manifests and keeping a keyed clip table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from clipframe.operators.clips import LEAKING_ID, MANIFEST_COLUMNS, current_rows
from clipframe.session import attempt_id, save

_STRING_COLUMNS = ("audio_url", "nativity_status", "language")


def read_manifest_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read delivered CSV manifests by header name: every value as a string (a numeric
    label like '1' must not become 1.0), extra columns ignored, ``dp_id`` dropped.

    Files may order their columns differently; those with equal headers are read together. Values
    may hold line breaks, so one task reads a whole file."""
    first = spark.read.text(path).select("value", F.col("_metadata.file_path").alias("file"),
                                         F.col("_metadata.file_block_start").alias("block"),
                                         F.monotonically_increasing_id().alias("line")).where("block = 0")
    headers = first.groupBy("file").agg(F.min_by("value", "line").alias("header")) \
        .groupBy("header").agg(F.collect_list("file").alias("files")).orderBy("header").collect()
    parts = [_read_alike(spark, sorted(h["files"])) for h in headers]
    if not parts:
        raise ValueError(f"no manifest rows in {path}")
    return reduce(DataFrame.unionByName, parts)


def _read_alike(spark: SparkSession, files: list[str]) -> DataFrame:
    """Manifest files with the same header. A doubled quote inside a value is one quote."""
    raw = (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
           .option("inferSchema", False).csv(files))
    missing = [c for c in ("audio_url", "nativity_status", "language") if c not in raw.columns]
    if missing:
        raise ValueError(f"manifest lacks columns {missing}")
    received = (F.col("received_at").cast("timestamp_ntz") if "received_at" in raw.columns
                else F.localtimestamp())
    return raw.drop(LEAKING_ID).select(*[F.col(c) for c in _STRING_COLUMNS],
                                       received.alias("received_at"))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    w = df.write
    if partition_by:
        w = w.partitionBy(*partition_by)
    save(w, path)


def write_and_read(spark: SparkSession, df: DataFrame, path: str,
                   partition_by: list[str] | None = None) -> DataFrame:
    """Store a table and continue from the stored copy, which also cuts the lineage."""
    write_table(df, path, partition_by)
    return spark.read.parquet(path)


def latest_version(spark: SparkSession, path: str) -> tuple[int, str] | None:
    """Highest committed version of a versioned table (folders ``version=N/attempt=A``) with its
    latest attempt, or None.

    Spark commits a folder's files only when its write job succeeds, so an attempt that failed
    half-way is never visible here, and the next one gets a folder of its own."""
    try:
        versions = spark.read.parquet(path).select("version", F.col("attempt").cast("string").alias("attempt"))
    except AnalysisException:
        return None
    last = versions.agg(F.max(F.struct("version", "attempt")).alias("last")).first()["last"]
    return None if last is None else (int(last["version"]), last["attempt"])


def read_clip_table(spark: SparkSession, path: str) -> DataFrame | None:
    """Latest complete version of a keyed clip table, or None when there is none."""
    last = latest_version(spark, path)
    if last is None:
        return None
    return spark.read.parquet(f"{path}/version={last[0]}/attempt={last[1]}")


def upsert_clips(existing: DataFrame | None, delivery: DataFrame) -> DataFrame:
    """Merge a delivery into the clip table keyed by link. The rule (latest delivery,
    then smallest status, language, id) is associative and idempotent, so deliveries
    may arrive late, out of order, or twice without changing the result."""
    cols = ["audio_url", LEAKING_ID, *MANIFEST_COLUMNS[1:]]
    d = delivery if LEAKING_ID in delivery.columns else delivery.withColumn(
        LEAKING_ID, F.lit(None).cast("bigint"))
    d = d.select(*cols)
    both = d if existing is None else existing.select(*cols).unionByName(d)
    return current_rows(both).select(*cols)


def write_clip_table(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write the next version of the clip table; readers only see complete versions."""
    last = latest_version(spark, path)
    folder = f"{path}/version={0 if last is None else last[0] + 1}/attempt={attempt_id()}"
    df.write.mode("errorifexists").parquet(folder)
    return spark.read.parquet(folder)
