"""Bring the encoder output of all clips to one version, encoding only what that version lacks."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone

import numpy as np
from pyspark.sql import DataFrame, functions as F

from clipframe.functions import dsp
from clipframe.functions.media import fetch_succeeded
from clipframe.functions.times import newest_first
from clipframe.operators.audio import embed_frames
from clipframe.operators.recordings import wav_properties

Encoder = Callable[[np.ndarray], np.ndarray]
FRAME_SAMPLES = dsp.TARGET_RATE // 50  # 20 ms


def decodable_fetches(media: DataFrame) -> DataFrame:
    """(audio_url, path, fetched_at) of each link's latest successful fetch (ties: smallest path), if it decodes."""
    ok = media.where(fetch_succeeded(media.columns))
    rows = ok.select("audio_url", newest_first(ok, "fetched_at").alias("newest"), "path", "fetched_at",
                     wav_properties("content").sample_rate.isNull().alias("broken"))
    return rows.groupBy("audio_url").agg(F.min(F.struct("newest", "path", "broken", "fetched_at")).alias("first")) \
        .where("NOT first.broken").select("audio_url", "first.path", "first.fetched_at")


def usable_output(encoder_frames: DataFrame, fetches: DataFrame, target: str) -> DataFrame:
    """(audio_url, encoded_at) of the latest output of version ``target`` that has frames and isn't older
    than the clip's audio. Reads no frames but their number."""
    rows = encoder_frames.where((F.col("encoder") == target) & (F.size("frames") > 0)).groupBy("audio_url") \
        .agg(F.max("encoded_at").alias("encoded_at"))
    return rows.join(fetches, "audio_url").where("encoded_at >= fetched_at").select("audio_url", "encoded_at")


def kept_frames(encoder_frames: DataFrame, usable: DataFrame, target: str) -> DataFrame:
    """Encoder rows of ``usable``, one per clip, their frames unchanged."""
    rows = encoder_frames.where((F.col("encoder") == target) & (F.size("frames") > 0)).join(usable, ["audio_url", "encoded_at"])
    return rows.groupBy("audio_url").agg(F.min(F.struct("encoded_at", "frames")).alias("row")) \
        .select("audio_url", "row.frames", F.lit(target).alias("encoder"), "row.encoded_at")


def encode_clips(media: DataFrame, fetches: DataFrame, target: str, encoder_factory: Callable[[], Encoder],
                 width: int | None = None) -> DataFrame:
    """Encode the preprocessed audio of ``fetches`` anew, one row per clip. Clips shorter than a frame are
    filled up with silence. Fails if the frames aren't ``width`` wide."""

    def factory() -> Encoder:
        encode = encoder_factory()

        def frames(x: np.ndarray) -> np.ndarray:
            out = np.asarray(encode(np.pad(x, (0, max(0, FRAME_SAMPLES - len(x))))))
            if width and out.shape[1] != width:
                raise ValueError(f"the encoder gives frames of {out.shape[1]} values, the stored ones have {width}")
            return out
        return frames

    ok = media.where(fetch_succeeded(media.columns)).select("audio_url", "path", "fetched_at", "content")
    same = (ok["audio_url"] == fetches["audio_url"]) & ok["path"].eqNullSafe(fetches["path"]) & (ok["fetched_at"] == fetches["fetched_at"])
    clips = ok.join(fetches, same, "left_semi").select(F.col("audio_url").alias("path"), "content")
    new = embed_frames(clips, factory).where("frames IS NOT NULL").groupBy("path").agg(F.min("frames").alias("frames"))
    now = F.lit(datetime.now(timezone.utc).replace(tzinfo=None)).cast("timestamp_ntz")
    return new.withColumnRenamed("path", "audio_url").join(fetches, "audio_url").select(
        "audio_url", "frames", F.lit(target).alias("encoder"), F.greatest(now, F.col("fetched_at").cast("timestamp_ntz")).alias("encoded_at"))
