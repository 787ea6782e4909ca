"""Measured recordings, label shortcuts, recognised languages and upgraded encoder output."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from clipframe.operators import recognition, recordings
from clipframe.plans import encoding, languages
from clipframe.plans.recordings import recording_shortcut_audit, screen_recordings
from clipframe.sources.tables import read_table
from tests.conftest import local_scratch, tables_root
from tests.wavs import tone, wav_bytes


def fetches(spark, clips, day=1):
    """Made-up successful fetches of (path, bytes)."""
    rows = [(f"https://a.example/{p}", p, bytearray(c), 200, None) for p, c in clips]
    return spark.createDataFrame(rows, "audio_url string, path string, content binary, http_status int, error string") \
        .withColumn("fetched_at", F.lit(f"2025-01-0{day} 00:00:00").cast("timestamp_ntz"))


def test_measured_recordings(spark):
    loud = np.array([1.0, -1.0, 0.5, 0.0])
    media = fetches(spark, [("loud", wav_bytes(loud)), ("stereo", wav_bytes(loud, channels=2)), ("slow", wav_bytes(loud, rate=8000)),
                            ("flat", wav_bytes(np.full(7, 0.1))), ("none", wav_bytes(np.array([]))), ("page", b"<html>"),
                            ("cut", wav_bytes(loud, declared_extra=9)), ("later", b"<html>")])
    media = media.union(media).union(fetches(spark, [("later", wav_bytes(loud))], day=2))
    got = {r.path: r for r in recordings.count_copies(recordings.measure_recordings(media)).collect()}
    x = np.array([32767, -32767, 16384, 0]) / 32768
    r = got["loud"]
    assert (r.error, r.duration_s, r.no_signal, r.clipped, r.copies) == (None, 4 / 16000, False, 0.5, 3)
    assert (r.dc_offset, r.peak, r.rms) == pytest.approx((x.mean(), abs(x - x.mean()).max(), x.std()))
    assert got["stereo"][1:] == got["later"][1:] == r[1:]
    assert got["slow"].copies == 1 and got["slow"].duration_s == 4 / 8000
    assert got["flat"].no_signal and got["flat"].peak == got["flat"].rms == 0 and got["flat"].dc_offset == pytest.approx(0.1, abs=1e-4)
    assert tuple(got["none"])[1:] == (None, 0.0, True, None, None, None, None, 1)
    assert tuple(got["page"])[1:] == ("unsupported format", *[None] * 7) and got["cut"].error == "truncated"
    assert recordings.measure_recordings(media.limit(0)).count() == 0


def chi_squared(rows):
    """Straight from the definition, for (value, label) pairs."""
    total = 0
    for value in {v for v, _ in rows}:
        for label in {l for _, l in rows}:
            expected = sum(v == value for v, _ in rows) * sum(l == label for _, l in rows) / len(rows)
            total += (rows.count((value, label)) - expected) ** 2 / expected
    return total


def test_label_association_equals_its_definition(spark):
    rng = np.random.default_rng(3)
    rows = [(["x", "y", None][rng.integers(3)], "abc"[rng.integers(3)], int(rng.integers(2))) for _ in range(200)]
    rows += [("one class", "a", 1), ("one class", "b", 1), ("settled", "a", 1), ("settled", "b", 0), ("settled", None, 0)]
    clips = spark.createDataFrame(rows, "language string, format string, label int")
    got = {r.language: r for r in recordings.label_association(clips, properties=("format",)).collect()}
    for language in {r[0] for r in rows}:
        own = [(v, l) for g, v, l in rows if g == language and v is not None]
        wanted = chi_squared(own)
        r = got[language]
        assert (r.n, r.n_values) == (len(own), len({v for v, _ in own}))
        assert (r.chi2, r.strength) == pytest.approx((wanted, (wanted / len(own)) ** 0.5), abs=1e-7)
    assert got["settled"].strength == 1 and got["one class"].chi2 == 0
    swapped = recordings.label_association(clips.withColumn("label", 1 - F.col("label")), properties=("format",))
    assert {r.language: r.chi2 for r in swapped.collect()} == pytest.approx({k: r.chi2 for k, r in got.items()}, abs=1e-9)


def test_shortcut_audit_covers_available_clips(spark, sf_dir):
    rows = recording_shortcut_audit(spark, sf_dir).collect()
    assert {r.property for r in rows} == set(recordings.PROPERTIES)
    n = {p: sum(r.n for r in rows if r.property == p) for p in recordings.PROPERTIES}
    assert n["extension"] == n["format"] > n["sample_rate"] == n["channels"] > 0
    assert all(0 <= r.strength <= 1 + 1e-9 for r in rows)


def test_each_clip_is_judged_by_the_others_only(spark):
    """Equals a model that is summed anew without the judged clip."""
    rng = np.random.default_rng(5)
    stated = ["a"] * 6 + ["b"] * 5 + ["c"] + [None] * 3
    x = rng.normal(size=(len(stated), 3)) + [[ord(s or "a") - 97, 0, 0] for s in stated]
    rows = [(i, s, v.tolist()) for i, (s, v) in enumerate(zip(stated, x))]
    clips = spark.createDataFrame(rows, "id int, stated string, embedding array<double>").repartition(3)
    got = {r.id: r for r in recognition.recognise_languages(clips).collect()}
    for i in range(len(stated)):
        others = [(s, v) for j, (s, v) in enumerate(zip(stated, x)) if j != i and s]
        names = sorted({s for s, _ in others})
        means = {n: np.mean([v for s, v in others if s == n], axis=0) for n in names}
        counted = sum(s is not None for s in stated)
        scatter = sum(np.outer(v - means[s], v - means[s]) for s, v in others) + counted * recognition.RIDGE * np.eye(3)
        inverse = np.linalg.inv(scatter) * (len(others) - len(names))
        score = np.array([np.log(sum(s == n for s, _ in others)) - (x[i] - means[n]) @ inverse @ (x[i] - means[n]) / 2 for n in names])
        chance = np.exp(score - score.max())
        assert got[i].recognised == names[score.argmax()]
        assert got[i].probability == pytest.approx(chance.max() / chance.sum())
    lone = {r.id: r.recognised for r in recognition.recognise_languages(clips.where("id >= 11")).collect()}
    assert lone == {11: None, 12: "c", 13: "c", 14: "c"}
    assert {r.recognised for r in recognition.recognise_languages(clips.where("stated IS NULL")).collect()} == {None}


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_languages_are_recognised(spark, folder):
    rows = languages.recognise_language(spark, os.path.join(tables_root(), folder)).collect()
    stated = [r.stated for r in rows]
    common = [r for r in rows if r.stated and stated.count(r.stated) >= 10]
    assert len({r.audio_url for r in rows}) == len(rows) > 100
    assert sum(r.stated != r.recognised for r in common) <= len(common) / 10 + 2


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_encoder_output_is_upgraded_once(spark, folder):
    tables, out = os.path.join(tables_root(), folder), local_scratch(spark) + "/output"
    rows = {r.audio_url: r for r in encoding.upgrade_encoder_output(spark, tables, out_dir=out).collect()}
    assert {r.reused for r in rows.values()} == {True, False} and len({r.encoder for r in rows.values()}) == 1
    written = read_table(spark, out, "encoder_frames")
    assert written.count() == len(rows)
    stored = read_table(spark, tables, "encoder_frames")
    kept = written.where("reused").select("audio_url", "frames")
    assert kept.join(stored, ["audio_url", "frames"], "left_anti").count() == 0
    assert {len(f) for r in written.collect() for f in r.frames} == {len(stored.where("size(frames) > 0").first().frames[0])}
    length = recordings.measure_recordings(read_table(spark, tables, "media").withColumn("path", F.col("audio_url")))
    seconds = {r.path: r.duration_s for r in length.collect()}
    assert all(r.n_frames >= 1 and abs(r.n_frames - seconds[u] / 0.02) <= 1 for u, r in rows.items() if not r.reused)

    def never():
        raise AssertionError("a clip was encoded again")

    second = local_scratch(spark)
    os.symlink(os.path.join(tables, "media.parquet"), f"{second}/media.parquet")
    os.symlink(f"{out}/encoder_frames.parquet", f"{second}/encoder_frames.parquet")
    again = encoding.upgrade_encoder_output(spark, second, encoder_factory=lambda: lambda x: never()).collect()
    assert len(again) == len(rows) and all(r.reused for r in again)


def test_upgrade_names_a_version_and_a_width(spark):
    media = fetches(spark, [("a", wav_bytes(tone(440, 0.1))), ("short", wav_bytes(np.array([0.5, -0.5])))])
    frames = "audio_url string, frames array<array<float>>, encoder string, encoded_at timestamp_ntz"
    tables = local_scratch(spark)
    media.write.parquet(f"{tables}/media.parquet")
    spark.createDataFrame([], frames).write.parquet(f"{tables}/encoder_frames.parquet")
    with pytest.raises(ValueError, match="name the target version"):
        encoding.upgrade_encoder_output(spark, tables)
    got = {r.audio_url[-1]: r.n_frames for r in encoding.upgrade_encoder_output(spark, tables, target="v1").collect()}
    assert got["a"] in (5, 6) and got["t"] >= 1
