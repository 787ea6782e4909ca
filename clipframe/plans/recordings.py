"""Jobs that look at how clips were recorded, before anything is trained on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clipframe.functions.labels import normalize_label
from clipframe.operators import recordings as ops
from clipframe.operators.clips import labelled_clips
from clipframe.session import scratch_path
from clipframe.sources.manifest import write_and_read
from clipframe.sources.tables import read_table


def screen_recordings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length, level, offset, clipping and number of copies of every fetched recording; those that can't
    be decoded carry an error instead."""
    measured = ops.measure_recordings(read_table(spark, tables_dir, "media"))
    measured = write_and_read(spark, measured, scratch_path(spark, "measured-recordings"))
    return ops.count_copies(measured).select("path", "error", "duration_s", "no_signal", "dc_offset", "peak", "rms",
                                             "clipped", "copies")


def recording_shortcut_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where file type, sample rate or channels give away a clip's label, per language: a classifier would
    learn these instead of accent."""
    clips = labelled_clips(read_table(spark, tables_dir, "manifest")).withColumn("language", normalize_label("language"))
    return ops.label_association(clips.join(ops.recording_properties(read_table(spark, tables_dir, "media")), "audio_url"))
