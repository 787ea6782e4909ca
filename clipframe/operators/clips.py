"""Manifest and media reductions: current clip rows, clean labels, available audio."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from clipframe.functions.labels import parse_label
from clipframe.functions.media import fetch_succeeded
from clipframe.functions.times import newest_first

MANIFEST_COLUMNS = ("audio_url", "nativity_status", "language", "received_at")
# Column that identifies a data point; it leaks the label order and is never a feature.
LEAKING_ID = "dp_id"


def _nulls_last(c: str) -> list[Column]:
    return [F.col(c).isNull(), F.col(c)]


def ingest_manifest(df: DataFrame) -> DataFrame:
    """Keep the manifest columns by name, drop the leaking id; no filtering or dedup."""
    return df.drop(LEAKING_ID).select(*MANIFEST_COLUMNS)


def clean_labels(df: DataFrame, src: str = "nativity_status", out: str = "label",
                 observation: Observation | None = None) -> DataFrame:
    """Rows with a recognised label as an integer class; unknown labels are dropped.

    With an ``Observation``, the number of dropped rows is recorded as ``dropped_unknown``
    while the query runs, without a second pass.
    """
    d = df.withColumn(out, parse_label(src))
    if observation is not None:
        d = d.observe(observation, F.count_if(F.col(out).isNull()).alias("dropped_unknown"),
                      F.count(F.lit(1)).alias("rows_in"))
    return d.filter(F.col(out).isNotNull())


def manifest_order(manifest: DataFrame) -> list[Column]:
    """Values by which the smallest delivery of a clip is its current one."""
    return ([newest_first(manifest, "received_at")] + _nulls_last("nativity_status") + _nulls_last("language")
            + (_nulls_last(LEAKING_ID) if LEAKING_ID in manifest.columns else []))


def current_rows(manifest: DataFrame, key: str = "audio_url") -> DataFrame:
    """One row per clip link: the latest delivery wins; among rows tied on time the
    smallest status, then language (nulls last), then id decides.

    An aggregation with map-side partial minimums, so a link delivered many times
    (or a hot link) never gathers its rows in one task.
    """
    order = manifest_order(manifest)
    payload = ["nativity_status", "language", "received_at"] + [c for c in (LEAKING_ID,) if c in manifest.columns]
    fields = [c.alias(f"__o{i}") for i, c in enumerate(order)] + [F.col(c) for c in payload]
    out = manifest.groupBy(key).agg(F.min(F.struct(*fields)).alias("__best"))
    return out.select(F.col(key), *[F.col(f"__best.{c}").alias(c) for c in payload])


def current_clips(manifest: DataFrame) -> DataFrame:
    """Current row per link with its parsed label (null when the current label is unknown)."""
    return (current_rows(manifest)
            .select("audio_url", "language", parse_label("nativity_status").alias("label"),
                    "received_at"))


def label_history(manifest: DataFrame) -> DataFrame:
    """Every version of a clip's label and language with the period it was in force.

    Deliveries that repeat the label and language before them extend that version. Rows of one link and
    time are first reduced to one, by smallest status, then language (nulls last)."""
    order = _nulls_last("nativity_status") + _nulls_last("language")
    best = F.min(F.struct(*[c.alias(f"__o{i}") for i, c in enumerate(order)], "nativity_status", "language"))
    rows = manifest.groupBy("audio_url", "received_at").agg(best.alias("__best")).select(
        "audio_url", "received_at", "__best.language", parse_label("__best.nativity_status").alias("label"))
    in_time = Window.partitionBy("audio_url").orderBy("received_at")
    value = F.struct("language", "label")
    starts = rows.withColumn("__same", value.eqNullSafe(F.lag(value).over(in_time))).where("not __same")
    return starts.select("audio_url", F.row_number().over(in_time).alias("version"), "language", "label",
                         F.col("received_at").alias("valid_from"), F.lead("received_at").over(in_time).alias("valid_to"))


def labelled_clips(manifest: DataFrame, observation: Observation | None = None) -> DataFrame:
    """Current clips whose current label is known."""
    d = current_clips(manifest)
    if observation is not None:
        d = d.observe(observation, F.count_if(F.col("label").isNull()).alias("unknown_labels"))
    return d.filter(F.col("label").isNotNull())


def successful_paths(media: DataFrame) -> DataFrame:
    """Per link, the cache path of the latest successful fetch (ties: smallest path).

    Only the small columns cross the shuffle. Given a media index (``media_index``), no
    clip bytes are read at all; given the raw log, they are read for their length only.
    """
    ok = media.filter(fetch_succeeded(media.columns)).select("audio_url", "path", "fetched_at")
    best = F.min(F.struct(newest_first(ok, "fetched_at"), F.col("path").alias("path"))).alias("__best")
    return ok.groupBy("audio_url").agg(best).select("audio_url", F.col("__best.path").alias("path"))


def keep_available(clips: DataFrame, media: DataFrame) -> DataFrame:
    """Clips with at least one successful fetch of the same link, with its cache path."""
    return clips.join(successful_paths(media), "audio_url", "inner")


def label_values(manifest: DataFrame) -> DataFrame:
    """Raw label spellings, their row counts and parsed class."""
    return (manifest.groupBy("nativity_status").agg(F.count(F.lit(1)).alias("n"))
            .select("nativity_status", "n", parse_label("nativity_status").alias("label")))


def class_balance(clips: DataFrame, group: str = "language") -> DataFrame:
    """Native and non-native clip counts per group."""
    return (clips.groupBy(group)
            .agg(F.count(F.lit(1)).alias("clips"),
                 F.count_if(F.col("label") == 1).alias("native"),
                 F.count_if(F.col("label") == 0).alias("non_native"))
            .withColumn("native_share", F.col("native") / F.col("clips")))
