"""Reading the clip tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CLIP_TABLES = (
    "manifest", "media", "encoder_frames", "scored_clips", "clip_requests",
    "training_history", "language_vectors", "dense_weights",
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one table; Catalyst prunes columns and pushes filters into the Parquet reader."""
    return spark.read.parquet(table_path(tables_dir, name))
