"""Behaviours that are easy to get wrong: inclusive threshold, shared inference features,
model round trip, error pages, share-link ids."""

import os
import re

from pyspark.sql import functions as F

from clipframe.functions.media import fetch_succeeded
from clipframe.functions.scores import predicted_class
from clipframe.functions.urls import resolve_error, resolved_url
from clipframe.operators import metrics
from clipframe.plans import features
from tests.conftest import tables_root


def test_threshold_is_inclusive_and_nan_is_rejected(spark):
    df = spark.createDataFrame([(1, "a", "x", 1, 0.5), (1, "b", "x", 0, 0.4999), (1, "c", "x", 1, float("nan")),
                                (1, "d", "x", 0, None)],
                               "run_id bigint, audio_path string, language string, label int, "
                               "confidence_score double")
    v = metrics.usable_rows(df)
    got = {r["audio_path"]: r["p"] for r in v.select("audio_path", predicted_class("confidence_score")
                                                      .alias("p")).collect()}
    assert got == {"a": 1, "b": 0}


def test_prediction_shares_the_training_feature_steps(spark):
    d = os.path.join(tables_root(), "sf0.01")
    preds = features.predict_clips(spark, d)
    scored = features.score_dense(spark, d).withColumnRenamed("probability", "p_clip")
    requests = spark.read.parquet(f"{d}/clip_requests.parquet").select("request_id", "audio_url", "language")
    manifest_lang = spark.read.parquet(f"{d}/manifest.parquet").select("audio_url", F.col("language").alias("m"))
    joined = (preds.join(scored, "audio_url").join(manifest_lang.dropDuplicates(["audio_url"]), "audio_url")
              .filter(F.col("m") == F.col("language")))
    rows = joined.collect()
    assert rows
    assert all(abs(r["probability"] - r["p_clip"]) < 1e-12 for r in rows)
    assert all(abs(r["confidence"] - max(r["probability"], 1 - r["probability"])) < 1e-12 for r in rows)


def test_requests_that_cannot_be_scored_keep_their_status(spark):
    d = os.path.join(tables_root(), "sf0.01")
    preds = features.predict_clips(spark, d).collect()
    requests = spark.read.parquet(f"{d}/clip_requests.parquet")
    assert sorted(r["request_id"] for r in preds) == sorted(r["request_id"] for r in requests.collect())
    assert {"ready", "unknown_language"} <= {r["status"] for r in preds}
    for r in preds:
        scores = [r["probability"], r["predicted_label"], r["confidence"]]
        assert [s is not None for s in scores] == [r["status"] == "ready"] * 3


def test_reloaded_model_scores_equal_the_original(spark):
    out = features.save_load_model(spark, os.path.join(tables_root(), "sf0.01"))
    assert out.count() > 0 and out.filter(~F.col("equal")).count() == 0


def test_error_pages_and_empty_bodies_are_not_successes(spark):
    rows = [("ok", b"RIFF", 200, None), ("page", b"<html>404</html>", 404, None), ("empty", b"", 200, None),
            ("failed", None, None, "timeout"), ("no_status", b"RIFF", None, None)]
    df = spark.createDataFrame(rows, "audio_url string, content binary, http_status int, error string")
    ok = sorted(r["audio_url"] for r in df.filter(fetch_succeeded()).collect())
    assert ok == ["no_status", "ok"]


def test_share_link_ids_stop_at_ampersand_or_hash(spark):
    host = "drive.filedrop.example"
    urls = [f"https://{host}/uc?id=AB12&export=download", f"https://{host}/open?id=CD34#frag",
            f"https://{host}/file/d/EF56/view?usp=sharing", f"https://{host}/drive/folders/GH78",
            f"https://{host}/open?id=", "https://clips.example/a.mp3"]
    df = spark.createDataFrame([(u,) for u in urls], "u string")
    got = [(r[0], r[1]) for r in df.select(resolved_url("u"), resolve_error("u")).collect()]
    assert got == [(f"https://{host}/uc?id=AB12", None), (f"https://{host}/uc?id=CD34", None),
                   (f"https://{host}/uc?id=EF56", None), (None, "Unsupported Drive link"),
                   (None, "Unsupported Drive link"), ("https://clips.example/a.mp3", None)]
