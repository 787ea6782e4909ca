"""Keep one version of encoder output for all clips: embeddings of different versions can't be compared."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession, functions as F

from clipframe.functions import dsp
from clipframe.operators import encoding as ops
from clipframe.session import scratch_path
from clipframe.sources.manifest import write_and_read
from clipframe.sources.tables import read_table


def upgrade_encoder_output(spark: SparkSession, tables_dir: str, target: str | None = None,
                           encoder_factory: Callable[[], ops.Encoder] | None = None, out_dir: str | None = None) -> DataFrame:
    """Write a table ``encoder_frames`` under ``out_dir`` with output of version ``target`` for every decodable
    clip, and list the clips with whether their stored output was reused.

    ``target`` is the largest stored version if not given. Only clips whose output of that version is
    missing, empty or older than their audio are encoded, by the encoder that the factory makes (by
    default the built-in log-band encoder, as wide as the stored frames)."""
    out = out_dir or scratch_path(spark, "encoder-output")
    media, stored = read_table(spark, tables_dir, "media"), read_table(spark, tables_dir, "encoder_frames")
    target = target or stored.agg(F.max("encoder")).first()[0]
    if target is None:
        raise ValueError("there is no encoder output yet: name the target version")
    fetches = write_and_read(spark, ops.decodable_fetches(media), f"{out}/fetches")
    usable = write_and_read(spark, ops.usable_output(stored, fetches, target), f"{out}/usable")
    sample = stored.where((F.col("encoder") == target) & (F.size("frames") > 0)).select(F.size(F.col("frames")[0])).first()
    width = sample and sample[0]
    factory = encoder_factory or (lambda: partial(dsp.log_band_encoder, width=width or 16))
    todo = write_and_read(spark, fetches.join(usable, "audio_url", "left_anti"), f"{out}/todo")
    kept = ops.kept_frames(stored, usable, target).withColumn("reused", F.lit(True))
    new = ops.encode_clips(media, todo, target, factory, width).withColumn("reused", F.lit(False))
    columns = ["audio_url", F.col("frames").cast("array<array<float>>").alias("frames"), "encoder",
               F.col("encoded_at").cast("timestamp_ntz").alias("encoded_at"), "reused"]
    table = write_and_read(spark, kept.select(columns).unionAll(new.select(columns)), f"{out}/encoder_frames.parquet")
    return table.select("audio_url", "encoder", "reused", F.size("frames").alias("n_frames"))
