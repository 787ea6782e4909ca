"""Check the stated language of clips against their sound."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from clipframe.functions.labels import normalize_label
from clipframe.operators.clips import current_clips
from clipframe.operators.frames import pooled_embeddings
from clipframe.operators.recognition import recognise_languages
from clipframe.session import scratch_path
from clipframe.sources.manifest import write_and_read
from clipframe.sources.tables import read_table


def recognise_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language stated for and heard in every clip with encoder frames, labelled or not, to fill in missing
    languages and to find clips filed under a wrong one. Case and surrounding white space of a stated
    language don't matter."""
    heard = pooled_embeddings(read_table(spark, tables_dir, "encoder_frames")).where("embedding IS NOT NULL")
    stated = current_clips(read_table(spark, tables_dir, "manifest")) \
        .select("audio_url", F.nullif(normalize_label("language"), F.lit("")).alias("stated"))
    clips = write_and_read(spark, heard.join(stated, "audio_url", "left"), scratch_path(spark, "heard-clips"))
    return recognise_languages(clips).select("audio_url", "stated", "recognised", "probability")
