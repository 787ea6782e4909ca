"""Measure recordings where their bytes are read, so that only the measurements are shuffled."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import IntegerType, StructType

from clipframe.functions import dsp
from clipframe.functions.media import fetch_succeeded, sniff_format
from clipframe.functions.times import newest_first
from clipframe.functions.urls import url_extension

# Sample values at or beyond which a 16-bit recorder has run out of range.
FULL_SCALE = 32767

MEASURES = ("error string, duration_s double, no_signal boolean, dc_offset double, peak double, rms double, "
            "clipped double, sound binary")
PROPERTIES = ("extension", "format", "sample_rate", "channels")


def measure(content: bytes) -> dict:
    """Level, offset and clipping of one recording at its own rate, with a digest of rate and samples."""
    try:
        pcm, rate, _ = dsp.parse_wav(content)
    except dsp.DecodeError as exc:
        return {"error": str(exc)}
    x = dsp.mono(pcm)
    digest = hashlib.sha256(np.int64(rate).tobytes() + x.tobytes()).digest()
    found = {"duration_s": len(x) / rate, "no_signal": not len(x) or bool((x == x[0]).all()), "sound": digest}
    if len(x):
        # the mean of equal samples may round; they have no level at all
        offset = x[0] if found["no_signal"] else x.mean()
        level = x - offset
        found |= {"dc_offset": offset, "peak": np.abs(level).max(), "rms": np.sqrt(np.mean(level * level)),
                  "clipped": np.mean((pcm >= FULL_SCALE) | (pcm <= -FULL_SCALE))}
    return found


def measure_recordings(media: DataFrame) -> DataFrame:
    """``MEASURES`` of every cache path, from its latest successful fetch (ties: smallest link)."""
    names = [m.split()[0] for m in MEASURES.split(", ")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            found = pd.DataFrame([measure(c) for c in pdf["content"]], columns=names, index=pdf.index).astype(object)
            yield pd.concat([pdf[["path", "newest", "audio_url"]], found.where(found.notna(), None)], axis=1)

    ok = media.where(fetch_succeeded(media.columns) & F.col("path").isNotNull())
    measured = ok.select("path", newest_first(ok, "fetched_at").alias("newest"), "audio_url", "content") \
        .mapInPandas(run, f"path string, newest long, audio_url string, {MEASURES}")
    return measured.groupBy("path").agg(F.min(F.struct("newest", "audio_url", *names)).alias("first")) \
        .select("path", *[f"first.{n}" for n in names])


def count_copies(measured: DataFrame) -> DataFrame:
    """Replace the digest ``sound`` by ``copies``: how many paths hold the same samples at the same rate.
    Null without a digest."""
    same = measured.where("sound IS NOT NULL").groupBy("sound").agg(F.count("*").alias("copies"))
    return measured.join(same, "sound", "left").drop("sound")


@pandas_udf(StructType().add("sample_rate", IntegerType()).add("channels", IntegerType()))
def wav_properties(content: pd.Series) -> pd.DataFrame:
    """Rate and channels of decodable WAV content, else nulls."""
    rows = []
    for clip in content:
        try:
            rows.append(dsp.wav_layout(clip, len(clip or b""))[:2])
        except dsp.DecodeError:
            rows.append((None, None))
    return pd.DataFrame(rows, columns=["sample_rate", "channels"], dtype="Int32")


def recording_properties(media: DataFrame) -> DataFrame:
    """(audio_url, extension, format, sample_rate, channels) of each link's latest successful fetch (ties:
    smallest path). The last two are null where the bytes can't be decoded."""
    ok = media.where(fetch_succeeded(media.columns))
    rows = ok.select("audio_url", newest_first(ok, "fetched_at").alias("newest"), "path", url_extension("audio_url").alias("extension"),
                     sniff_format("content").alias("format"), wav_properties("content").alias("wav"))
    return rows.groupBy("audio_url").agg(F.min(F.struct("newest", "path", "extension", "format", "wav")).alias("first")) \
        .select("audio_url", "first.extension", "first.format", "first.wav.*")


def label_association(clips: DataFrame, group: str = "language", properties: tuple[str, ...] = PROPERTIES) -> DataFrame:
    """How much each property tells about the ``label`` (0 or 1) within each group: chi-squared over its
    values and the labels, and its strength from 0 (nothing) to 1 (the value settles the label).

    Clips where a property is null don't count for it. The clips are counted once per value; what
    follows works on these counts."""
    pairs = F.array(*[F.struct(F.lit(p).alias("property"), F.col(p).cast("string").alias("value")) for p in properties])
    counts = clips.select(group, "label", F.inline(pairs)).where("value IS NOT NULL").groupBy(group, "property", "value").agg(
        F.count("*").alias("clips"), F.count_if(F.col("label") == 1).alias("native"), F.count_if(F.col("label") == 0).alias("other"))
    # the sum of (c - e)^2 / e equals n * (sum of c^2 / (clips of the value * clips of the label) - 1)
    share = lambda label: F.coalesce(F.sum(F.col(label) * F.col(label) / F.col("clips")) / F.nullif(F.sum(label), F.lit(0)), F.lit(0.0))
    found = counts.groupBy(group, "property").agg(
        F.sum("clips").alias("n"), F.count("*").alias("n_values"), (share("native") + share("other") - 1).alias("excess"))
    excess = F.greatest("excess", F.lit(0.0))
    return found.select(group, "property", "n", "n_values", (F.col("n") * excess).alias("chi2"), F.sqrt(excess).alias("strength"))
