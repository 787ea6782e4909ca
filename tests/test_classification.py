"""The stored classifier: trained on real audio features, loaded by another process, published reports."""

import glob
import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from clipframe.operators import classifier as clf
from clipframe.operators.clips import current_clips
from clipframe.plans import classification, splits
from clipframe.sources.tables import read_table
from tests.conftest import local_scratch, tables_root
from tests.wavs import wav_bytes


@pytest.fixture(scope="module")
def run(spark, sf_dir):
    """Folder and results of one training run."""
    out = local_scratch(spark) + "/run"
    return out, classification.classify_with_trained_model(spark, sf_dir, rounds=2, out_dir=out).collect()


def test_requests_are_classified_by_their_sound(spark, sf_dir, run):
    rows = {r.request_id: r for r in run[1]}
    requests = {r.request_id: r for r in read_table(spark, sf_dir, "clip_requests").collect()}
    assert rows.keys() == requests.keys()
    labels = {r.audio_url: r.label for r in current_clips(read_table(spark, sf_dir, "manifest")).collect()}
    split = {r.audio_url: r for r in splits.fair_split_available(spark, sf_dir).collect()}
    trained = {u for u, r in split.items() if r.split == "train"}
    judged = wrong = 0
    for i, r in rows.items():
        if not r.scored:
            assert r.probability is r.predicted_label is r.confidence is None
            continue
        assert requests[i].language in {split[u].language for u in trained}
        assert r.predicted_label == ("native" if r.probability >= 0.5 else "non-native")
        assert r.confidence == max(r.probability, 1 - r.probability) <= 1
        link = requests[i].audio_url
        if link not in trained and labels.get(link) is not None:
            judged += 1
            wrong += r.predicted_label != ("native" if labels[link] else "non-native")
    assert judged and wrong <= judged / 10 + 2


def test_another_process_gives_equal_probabilities(sf_dir, run):
    code = ("import sys; from clipframe.session import build_session; from clipframe.plans import classification as c; "
            "s = build_session('local[2]', shuffle_partitions=2); "
            "rows = c.classify_with_stored_model(s, sys.argv[1], sys.argv[2]).collect(); "
            "print('ROWS', sorted((r.request_id, r.scored, r.probability) for r in rows))")
    said = subprocess.run([sys.executable, "-c", code, sf_dir, f"{run[0]}/model"], capture_output=True, text=True,
                          env=os.environ | {"PYTHONPATH": os.pathsep.join(sys.path)}).stdout
    found = eval(said[said.index("ROWS") + 5:])
    wanted = sorted((r.request_id, r.scored, r.probability) for r in run[1])
    assert [r[:2] for r in found] == [r[:2] for r in wanted]
    assert [r[2] for r in found] == pytest.approx([r[2] for r in wanted], abs=1e-12)


def test_features_come_from_the_latest_successful_fetch(spark):
    """Made-up fetches of one tone each; the later ones fail, or hold no audio."""
    good, other = wav_bytes([0.1, -0.1] * 2000), wav_bytes([0.1, 0.1, -0.1, -0.1] * 1000)
    media = spark.sql("SELECT * FROM VALUES ('a', 1, 200), ('a', 2, 500), ('b', 1, 200), ('b', 2, 200), ('c', 1, 404) t(u, d, s)") \
        .selectExpr("u AS audio_url", "concat(u, d) AS path", "s AS http_status", "CAST(NULL AS STRING) AS error",
                    "CAST(make_date(2025, 1, d) AS TIMESTAMP_NTZ) AS fetched_at") \
        .withColumn("content", F.when(F.col("path") == "b2", F.lit(b"<html>")).when(F.col("path") == "b1", F.lit(other))
                    .otherwise(F.lit(good)))
    frames = spark.sql("SELECT 'a' AS audio_url, array(array(3f, 4f)) AS frames, 'e' AS encoder, TIMESTAMP_NTZ'2025-01-01' AS encoded_at")
    got = {r.audio_url: r for r in clf.clip_features(media, frames).collect()}
    assert got.keys() == {"a", "b"}
    assert got["a"].path == "a1" and len(got["a"].mfcc) == 39 and got["a"].embedding == pytest.approx([0.6, 0.8])
    assert got["b"].path == "b2" and got["b"].mfcc is None and got["b"].embedding is None


def test_training_needs_a_usable_clip(spark):
    none = spark.createDataFrame([], "audio_url string, path string, language string, label int, split string, "
                                     "embedding array<double>, mfcc array<double>")
    with pytest.raises(ValueError, match="no labelled training clip"):
        clf.fit_classifier(spark, none, local_scratch(spark))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_left_out_languages(spark, folder):
    tables, out = os.path.join(tables_root(), folder), local_scratch(spark) + "/folds"
    rows = classification.cross_validate_languages(spark, tables, out_dir=out).collect()
    order = {language: i for i, language in enumerate(sorted({r.language for r in rows}))}
    assert all(r.fold == order[r.language] % 5 and r.language == r.language.strip().lower() for r in rows)
    assert len({r.audio_url for r in rows}) == len(rows)
    right = {}
    for r in rows:
        right.setdefault(r.language, []).append((r.probability >= 0.5) == (r.label == 1))
    assert sum(len(v) - sum(v) for v in right.values()) <= len(rows) / 10 + 2
    written = {r.language: r.accuracy for r in spark.read.parquet(f"{out}/accuracy").collect()}
    assert written == pytest.approx({k: sum(v) / len(v) for k, v in right.items()})


def test_folds_without_others_and_with_one_class(spark):
    one = spark.createDataFrame([("a", 0, 1, [0.5, 1.0]), ("b", 0, 0, [0.5, -1.0])], "audio_url string, fold int, label int, embedding array<double>")
    assert [r.probability for r in clf.score_left_out_folds(one).collect()] == [None, None]
    more = one.union(one.selectExpr("concat(audio_url, 2)", "1", "1", "embedding"))
    got = {r.audio_url: r.probability for r in clf.score_left_out_folds(more).collect()}
    assert got["a"] == got["b"] == 1.0 and got["a2"] > 0.5 > got["b2"]
    assert clf.score_left_out_folds(one.limit(0)).count() == 0
