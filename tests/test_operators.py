"""Operators on small tables built here, including odd rows."""

import datetime as dt
import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from clipframe.functions.labels import NATIVE_SPELLINGS, NON_NATIVE_SPELLINGS, parse_label
from clipframe.operators import audio, clips, metrics, splits
from tests.wavs import tone, wav_bytes

T0 = dt.datetime(2025, 1, 1)


def test_label_synonyms_and_unusable_values(spark):
    raw = [(s,) for s in NATIVE_SPELLINGS + NON_NATIVE_SPELLINGS] + [
        ("\tNative Speaker\n",), (" NN ",), ("",), (None,), ("nonnative",), ("1.0",), ("0.0",), ("   ",)]
    df = spark.createDataFrame(raw, "s string")
    got = [r[0] for r in df.select(parse_label("s")).collect()]
    assert got == [1] * 5 + [0] * 6 + [1, 0, None, None, None, None, None, None]


@settings(max_examples=25, deadline=None)
@given(word=st.sampled_from(NATIVE_SPELLINGS + NON_NATIVE_SPELLINGS),
       left=st.text(alphabet=" \t\n\r\f\x0b", max_size=3), right=st.text(alphabet=" \t\n\r\f\x0b", max_size=3),
       upper=st.booleans())
def test_case_and_edge_whitespace_never_change_the_label(spark, word, left, right, upper):
    spelled = left + (word.upper() if upper else word) + right
    expected = 1 if word in NATIVE_SPELLINGS else 0
    assert spark.createDataFrame([(spelled,)], "s string").select(parse_label("s")).first()[0] == expected


def _manifest(spark, rows):
    return spark.createDataFrame(rows, "dp_id bigint, audio_url string, nativity_status string, "
                                       "language string, received_at timestamp")


def test_current_row_prefers_latest_then_smallest_status(spark):
    later = T0 + dt.timedelta(days=1)
    m = _manifest(spark, [
        (1, "u1", "native", "a", T0), (2, "u1", "no", "a", later),          # later delivery wins
        (3, "u2", "yes", "b", T0), (4, "u2", "no", "b", T0),                 # tie: smallest status
        (5, "u3", None, "c", T0), (6, "u3", "N", "c", T0),                   # tie: null status last
        (7, "u4", "native", None, T0), (7, "u4", "native", None, T0),        # exact repeat
        (8, "u5", "unknown", "d", later), (9, "u5", "native", "d", T0),      # current label unknown
    ])
    got = {r["audio_url"]: (r["label"], r["language"]) for r in clips.current_clips(m).collect()}
    assert got == {"u1": (0, "a"), "u2": (0, "b"), "u3": (1, "c"), "u4": (1, None), "u5": (None, "d")}


def _clips_table(spark, sizes):
    """Clips per (language, label) with the given counts; made up for the tests."""
    rows = []
    for (lang, label), n in sizes.items():
        rows += [(f"https://clips.example/{lang}/{label}/{i}.wav", lang, label) for i in range(n)]
    return spark.createDataFrame(rows, "audio_url string, language string, label int")


def _plain_window_split(df, fraction=0.25):
    w = Window.partitionBy("language", "label").orderBy(F.md5(F.concat(F.lit("42:"), "audio_url")), "audio_url")
    total = F.count(F.lit(1)).over(Window.partitionBy("language"))
    n = F.count(F.lit(1)).over(Window.partitionBy("language", "label"))
    k = F.ceil(F.lit(fraction) * total)
    return df.withColumn("split", F.when(F.row_number().over(w) <= F.least(n, k), "train").otherwise("test"))


def test_fair_split_edge_cases_and_equality_with_plain_window(spark):
    sizes = {("one", 1): 1, ("eq", 1): 2, ("eq", 0): 6, ("plus", 1): 3, ("plus", 0): 5,
             (None, 1): 7, (None, 0): 2, ("big", 1): 300, ("big", 0): 40}
    df = _clips_table(spark, sizes)
    got = splits.fair_split(df.repartition(5))
    exp = _plain_window_split(df)
    assert sorted(map(tuple, got.select("audio_url", "split").collect())) == \
        sorted(map(tuple, exp.select("audio_url", "split").collect()))
    per = {(r["language"], r["label"], r["split"]): r["c"] for r in
           got.groupBy("language", "label", "split").agg(F.count(F.lit(1)).alias("c")).collect()}
    assert per.get(("one", 1, "test"), 0) == 0        # one-row group: no test row
    assert per.get(("eq", 1, "test"), 0) == 0         # n = k: no test row
    assert per[("plus", 1, "train")] == 2 and per[("plus", 1, "test")] == 1   # n = k + 1
    assert per[(None, 1, "train")] == 3               # null language is its own group
    check = splits.check_partition(df, got).first()
    assert (check["missing"], check["extra"], check["repeated"], check["bad_split_values"]) == (0, 0, 0, 0)


def test_split_does_not_depend_on_partitioning(spark):
    df = _clips_table(spark, {("x", 1): 50, ("x", 0): 30, ("y", 1): 9})
    a = splits.fair_split(df.repartition(1)).select("audio_url", "split").collect()
    b = splits.fair_split(df.repartition(7, "audio_url")).select("audio_url", "split").collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_shuffle_positions_are_a_permutation(spark):
    df = _clips_table(spark, {("x", 1): 120})
    pos = splits.shuffle_order(df.repartition(4)).orderBy("position").collect()
    assert [r["position"] for r in pos] == list(range(1, 121))
    keys = [(__import__("hashlib").md5(f"42:{r['audio_url']}".encode()).hexdigest(), r["audio_url"]) for r in pos]
    assert keys == sorted(keys)


def _scored(spark, rows):
    return spark.createDataFrame(rows, "run_id bigint, audio_path string, language string, label int, "
                                       "confidence_score double")


def test_report_on_the_shipped_confusion_counts(spark):
    # Rows rebuilt from published counts: TN 14, FP 6, FN 2, TP 72 (scores made up).
    rows, i = [], 0
    for label, score, n in ((0, 0.3, 14), (0, 0.7, 6), (1, 0.3, 2), (1, 0.7, 72)):
        for _ in range(n):
            rows.append((1, f"audio/{i}.wav", "xx", label, score))
            i += 1
    v = metrics.usable_rows(_scored(spark, rows))
    rep = {r["name"]: r for r in metrics.classification_report(v, ["run_id"]).collect()}
    assert round(rep["non-native"]["precision"], 6) == 0.875 and round(rep["non-native"]["recall"], 6) == 0.7
    assert round(rep["native"]["f1"], 6) == 0.947368
    assert round(rep["macro avg"]["f1"], 6) == 0.862573
    assert round(rep["weighted avg"]["precision"], 6) == 0.912848
    assert round(rep["accuracy"]["f1"], 6) == 0.914894 and rep["accuracy"]["precision"] is None


def test_auc_edges(spark):
    equal = [(1, f"p{i}", "a", i % 2, 0.4) for i in range(10)]
    perfect = [(2, f"p{i}", "a", i % 2, 0.1 + 0.8 * (i % 2) + i / 1000) for i in range(10)]
    one_class = [(3, f"p{i}", "a", 1, i / 10) for i in range(5)]
    odd = [(4, "p0", "a", 1, float("nan")), (4, "p1", "a", 0, None), (4, "p2", "a", 1, 0.5),
           (4, "p2", "a", 1, 0.5), (4, "p3", "a", 0, 0.2)]
    v = metrics.usable_rows(_scored(spark, equal + perfect + one_class + odd))
    auc = {r["run_id"]: r["auc"] for r in metrics.roc_auc(v, ["run_id"]).collect()}
    assert auc[1] == 0.5 and auc[2] == 1.0 and auc[3] is None and auc[4] == 1.0
    approx = {r["run_id"]: r["auc"] for r in metrics.approx_roc_auc(v, ["run_id"]).collect()}
    assert approx[1] == 0.5 and abs(approx[2] - 1.0) < 0.005 and approx[3] is None


def test_roc_curve_matches_brute_force(spark):
    rng = np.random.default_rng(11)
    rows = [(1, f"p{i}", "a", int(rng.random() < 0.6), float(np.round(rng.random(), 2))) for i in range(400)]
    v = metrics.usable_rows(_scored(spark, rows))
    curve = sorted(metrics.roc_curve(v, ["run_id"]).collect(), key=lambda r: r["point"])
    scores = sorted({r[4] for r in rows}, reverse=True)
    P = sum(r[3] for r in rows)
    N = len(rows) - P
    tp = [sum(1 for r in rows if r[3] == 1 and r[4] >= s) for s in scores]
    fp = [sum(1 for r in rows if r[3] == 0 and r[4] >= s) for s in scores]
    keep = [i for i in range(len(scores)) if i in (0, len(scores) - 1) or not (
        fp[i - 1] - 2 * fp[i] + fp[i + 1] == 0 and tp[i - 1] - 2 * tp[i] + tp[i + 1] == 0)]
    assert [(r["fpr"], r["tpr"]) for r in curve] == [(0.0, 0.0)] + [(fp[i] / N, tp[i] / P) for i in keep]
    area = sum((curve[j]["fpr"] - curve[j - 1]["fpr"]) * (curve[j]["tpr"] + curve[j - 1]["tpr"]) / 2
               for j in range(1, len(curve)))
    auc = metrics.roc_auc(v, ["run_id"]).first()["auc"]
    assert math.isclose(area, auc, rel_tol=1e-12)


def test_histogram_of_equal_scores_spans_plus_minus_half(spark):
    v = metrics.usable_rows(_scored(spark, [(1, f"p{i}", "a", 1, 0.7) for i in range(4)]))
    h = sorted(metrics.score_histogram(v, ["run_id"]).collect(), key=lambda r: r["bin"])
    assert len(h) == 20 and math.isclose(h[0]["lower"], 0.2) and math.isclose(h[-1]["upper"], 1.2)
    assert sum(r["n"] for r in h) == 4 and h[10]["n"] == 4


def test_best_round_takes_the_earliest_of_tied_rounds(spark):
    hist = spark.createDataFrame([(1, 1, 0.5, 0.7), (1, 2, 0.4, 0.9), (1, 3, 0.3, 0.9), (1, 4, 0.2, 0.8),
                                  (2, 1, 0.5, None)],
                                 "run_id bigint, round int, train_loss double, holdout_accuracy double")
    got = {r["run_id"]: r["round"] for r in metrics.best_round(hist).collect()}
    assert got == {1: 2}


def test_decode_audio_on_odd_clips(spark):
    # Made-up clip bytes: stereo, 8 kHz, 44.1 kHz, an MP3 header behind a .wav name,
    # a truncated WAV and an HTML error page.
    stereo = wav_bytes(np.stack([tone(300, 0.2), tone(600, 0.2)], axis=1), 16000, 2)
    rows = [("a.wav", stereo), ("b.wav", wav_bytes(tone(300, 0.25, 8000), 8000)),
            ("c.wav", wav_bytes(tone(300, 0.1, 44100), 44100)), ("d.wav", b"ID3\x04\x00\x00rest"),
            ("e.wav", wav_bytes(tone(300, 0.1), declared_extra=100)), ("f.wav", b"  <html>404</html>")]
    df = spark.createDataFrame(rows, "path string, content binary")
    got = {r["path"]: r for r in audio.decode_audio(df).collect()}
    assert got["a.wav"]["n_samples"] == 3200 and got["a.wav"]["error"] is None
    assert got["b.wav"]["n_samples"] == 4000 and got["b.wav"]["sample_rate"] == 16000
    assert got["c.wav"]["n_samples"] == math.ceil(4410 * 16000 / 44100)
    assert got["d.wav"]["error"] == "unsupported format" and got["d.wav"]["samples"] is None
    assert got["e.wav"]["error"] == "truncated"
    assert got["f.wav"]["error"] == "unsupported format"
    rms = {r["path"]: r["samples"] for r in audio.rms_normalize(df).collect()}
    assert set(rms) == {"a.wav", "b.wav", "c.wav"}
    assert abs(math.sqrt(np.mean(np.square(rms["b.wav"]))) - 0.1) < 1e-6


def test_prediction_csv_round_trip_replaces_and_reads_empty_language_as_null(spark, tmp_path):
    from clipframe.sources.predictions import write_predictions_csv
    cols = "audio_path string, language string, true_label string, predicted_label string, " \
           "confidence_score double"
    first = spark.createDataFrame([("a.wav", "xx", "native", "native", 0.9)] * 3, cols)
    rows = [("b.wav", "", "native", "non-native", 0.25), ("c.wav", None, "non-native", "native", 0.5),
            ("d,e.wav", " Tamil_IN ", "native", "native", 1.0)]
    path = str(tmp_path / "predictions")
    write_predictions_csv(spark, first, path)
    back = write_predictions_csv(spark, spark.createDataFrame(rows, cols), path)
    got = sorted(tuple(r) for r in back.collect())
    assert got == [("b.wav", None, "native", "non-native", 0.25), ("c.wav", None, "non-native", "native", 0.5),
                   ("d,e.wav", " Tamil_IN ", "native", "native", 1.0)]
    with open(next(p for p in (tmp_path / "predictions").glob("attempt=*/*.csv") if p.stat().st_size > 0)) as f:
        assert f.readline().strip() == "audio_path,language,true_label,predicted_label,confidence_score"


def test_logit_loss_is_finite_for_extreme_logits_and_matches_probability_loss(spark):
    rows = [(1, 0.0, 1), (1, 1000.0, 1), (1, -1000.0, 0), (2, 0.3, 1), (2, -1.2, 0), (2, 2.0, 0)]
    df = spark.createDataFrame(rows, "run_id bigint, logit double, label int")
    got = {r["run_id"]: r["loss"] for r in metrics.logit_loss(df, ["run_id"]).collect()}
    assert math.isclose(got[1], math.log(2) / 3, rel_tol=1e-12)
    probs = df.withColumn("confidence_score", 1 / (1 + F.exp(-F.col("logit"))))
    ref = {r["run_id"]: r["loss"] for r in metrics.log_loss(probs, ["run_id"]).collect()}
    assert math.isclose(got[2], ref[2], rel_tol=1e-9)


def test_latest_delivery_ignores_the_session_time_zone(spark):
    # 02:30 does not exist in New York on 2025-03-09; 03:15 is still the later delivery.
    earlier, later = dt.datetime(2025, 3, 9, 2, 30), dt.datetime(2025, 3, 9, 3, 15)
    m = spark.createDataFrame([(1, "u", "no", "a", earlier), (2, "u", "yes", "a", later)],
                              "dp_id bigint, audio_url string, nativity_status string, language string, "
                              "received_at timestamp_ntz")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = clips.current_clips(m).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got["label"] == 1 and got["received_at"] == later
