"""Find test clips that the training set already holds, or nearly so."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipframe.operators.frames import pooled_embeddings
from clipframe.operators.similarity import most_similar
from clipframe.plans.splits import fair_split_available
from clipframe.session import scratch_path
from clipframe.sources.manifest import write_and_read
from clipframe.sources.tables import read_table


def split_leakage_audit(spark: SparkSession, tables_dir: str, tolerance: float = 0.01) -> DataFrame:
    """For every test clip the training clip that sounds most alike, their similarity (within ``tolerance``
    of the highest) and whether both have the same label. Null without any training clip."""
    embeddings = pooled_embeddings(read_table(spark, tables_dir, "encoder_frames")).where("embedding IS NOT NULL")
    clips = fair_split_available(spark, tables_dir).join(embeddings, "audio_url") \
        .select("audio_url", "label", "split", "embedding")
    clips = write_and_read(spark, clips, scratch_path(spark, "embedded-clips"))
    train, test = (clips.where(F.col("split") == s) for s in ("train", "test"))
    vectors = lambda rows: rows.select(F.col("audio_url").alias("id"), F.col("embedding").alias("vector"))
    found = most_similar(vectors(test), vectors(train), tolerance)
    known = train.select(F.col("audio_url").alias("item"), F.col("label").alias("train_label"))
    matches = found.join(known, "item").select(F.col("query").alias("audio_url"), F.col("item").alias("train_url"),
                                               "similarity", "train_label")
    return test.join(matches, "audio_url", "left").select(
        "audio_url", "train_url", "similarity", (F.col("label") == F.col("train_label")).alias("same_label"))
