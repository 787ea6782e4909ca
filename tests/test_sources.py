"""Readers and the fetcher on files the test writes itself (made up for the tests)."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from clipframe.sources import fetch
from clipframe.sources.manifest import read_manifest_csv
from tests.wavs import tone, wav_bytes


def test_manifest_csv_is_read_by_header_as_strings(spark, tmp_path):
    text = ("extra,language,audio_url,dp_id,nativity_status\r\n"
            "x,Tamil_IN,https://clips.example/a.wav,7,1\r\n"
            "y, tamil_in ,https://clips.example/b.mp3,,\"\tNative\n\"\r\n"
            "z,,https://clips.example/c.wav,9,1.0\r\n")
    path = tmp_path / "deliveries.csv"
    path.write_bytes(text.encode())
    df = read_manifest_csv(spark, str(path))
    assert df.columns == ["audio_url", "nativity_status", "language", "received_at"]
    rows = sorted(df.select("audio_url", "nativity_status", "language").collect())
    assert [r["nativity_status"] for r in rows] == ["1", "\tNative\n", "1.0"]
    assert rows[1]["language"] == " tamil_in "


def test_fetch_file_links_once_and_rerun_fetches_nothing_new(spark, tmp_path):
    clips_dir = tmp_path / "clips"
    clips_dir.mkdir()
    (clips_dir / "a.wav").write_bytes(wav_bytes(tone(300, 0.1)))
    (clips_dir / "b.WAV").write_bytes(wav_bytes(tone(500, 0.1)))
    links = [f"file://{clips_dir}/a.wav", f"file://{clips_dir}/b.WAV", f"file://{clips_dir}/missing.wav",
             "https://drive.filedrop.example/drive/folders/abc"]
    manifest = spark.createDataFrame([(u,) for u in links], "audio_url string")
    empty_log = spark.createDataFrame([], fetch.LOG_SCHEMA)
    log_path = str(tmp_path / "log")
    log = fetch.fetch_media(spark, manifest, empty_log, log_path, tasks=2)
    by_url = {r["audio_url"]: r for r in log.collect()}
    assert by_url[links[0]]["content"] and by_url[links[0]]["error"] is None
    assert by_url[links[0]]["path"] == fetch.cache_path(links[0])
    assert by_url[links[2]]["content"] is None and by_url[links[2]]["error"]
    assert by_url[links[3]]["error"] == "Unsupported Drive link"
    first = spark.read.parquet(log_path).count()
    fetch.fetch_media(spark, manifest, empty_log, log_path, tasks=2)
    second = spark.read.parquet(log_path)
    # Only the two failures are tried again; fetched clips are never fetched twice.
    assert second.count() == first + 2
    assert second.filter(F.col("audio_url") == links[0]).count() == 1


def test_media_folder_reads_both_extension_cases(spark, tmp_path):
    (tmp_path / "a.wav").write_bytes(wav_bytes(np.zeros(160)))
    (tmp_path / "b.WAV").write_bytes(wav_bytes(np.zeros(160)))
    (tmp_path / "notes.txt").write_text("not audio")
    media = fetch.read_media_files(spark, str(tmp_path))
    assert sorted(r["path"].rsplit("/", 1)[1] for r in media.collect()) == ["a.wav", "b.WAV"]


def test_a_stopped_fetch_loses_one_wave_at_most(spark, tmp_path):
    """Made-up links; the fetcher fails hard once it has met 12 of them."""
    (tmp_path / "met").mkdir()

    def stops(limit: int):
        def fetcher(link: str):
            (tmp_path / "met" / link.rsplit("/", 1)[1]).touch()
            if len(list((tmp_path / "met").iterdir())) > limit:
                raise RuntimeError("stopped")
            return 200, b"x", None
        return lambda: fetcher

    manifest = spark.createDataFrame([(f"https://a.example/{i}",) for i in range(40)], "audio_url string")
    nothing, log = spark.createDataFrame([], fetch.LOG_SCHEMA), str(tmp_path / "log")
    with pytest.raises(Exception, match="stopped"):
        fetch.fetch_media(spark, manifest, nothing, log, stops(12), tasks=1, wave_links=5)
    kept = {r.audio_url for r in spark.read.parquet(log).collect()}
    assert kept and len(list((tmp_path / "met").iterdir())) - len(kept) <= 12  # a wave, give or take its hashing
    whole = fetch.fetch_media(spark, manifest, nothing, log, stops(99), tasks=1, wave_links=5)
    assert whole.count() == whole.select("audio_url").distinct().count() == 40
