"""What each block of the classifier's input is worth, and settings chosen by cross-validation."""

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import Observation, functions as F

from clipframe.operators import selection
from clipframe.operators.classifier import score_left_out_folds
from clipframe.plans import classification
from clipframe.plans.splits import fair_split_available
from tests.conftest import local_scratch

CLIPS = "audio_url string, language string, label int, split string, embedding array<double>, mfcc array<double>"


def test_blocks_are_compared_on_the_test_clips(spark, sf_dir):
    out = local_scratch(spark) + "/blocks"
    rows = classification.compare_feature_blocks(spark, sf_dir, out_dir=out).collect()
    test = {r.audio_url for r in fair_split_available(spark, sf_dir).where("split = 'test'").collect()}
    assert rows and {r.audio_url for r in rows} <= test
    wrong = {b: sum((r[b] >= 0.5) != (r.label == 1) for r in rows) for b in selection.BLOCKS}
    assert max(wrong["by_speech"], wrong["by_all"]) <= len(rows) / 10 + 2
    of = {}
    for r in rows:
        of.setdefault(r.language, set()).add(r.by_language)
    assert all(len(v) == 1 for v in of.values())
    written = {r.block: r for r in spark.read.parquet(f"{out}/quality").collect()}
    assert {b: r.accuracy for b, r in written.items()} == pytest.approx({b: 1 - n / len(rows) for b, n in wrong.items()})
    assert all(0 <= r.auc <= 1 for r in written.values())


def test_blocks_with_one_class_or_without_training(spark):
    rows = [("a", "x", 1, "train", [1.0, 0.0], [2.0]), ("b", "y", 1, "test", [0.0, 1.0], [1.0])]
    clips = spark.createDataFrame(rows, CLIPS)
    assert selection.score_blocks(clips).select(*selection.BLOCKS).collect() == [(1.0,) * 4]
    assert selection.score_blocks(clips.where("split = 'test'")).select(*selection.BLOCKS).collect() == [(None,) * 4]


def test_models_score_after_the_session_observed_a_metric(spark):
    spark.range(1).observe(Observation(), F.count("*").alias("n")).collect()
    rows = [("a", "x", 1, "train", [1.0, 0.0], [2.0]), ("b", "y", 0, "train", [0.0, 1.0], [1.0]), ("c", "y", 0, "test", [0.0, 1.0], [1.0])]
    clips = spark.createDataFrame(rows, CLIPS)
    assert selection.score_blocks(clips).first().by_all < 0.5
    folds = clips.where("split = 'train'").withColumn("fold", F.col("label")).select("audio_url", "fold", "embedding", "label")
    assert {r.audio_url: r.probability for r in score_left_out_folds(folds).collect()} == {"a": 0.0, "b": 1.0}


def test_folds_differ_by_at_most_one(spark):
    clips = spark.range(23).select(F.concat(F.lit("clip "), "id").alias("audio_url"))
    sizes = [r["count"] for r in selection.deal_folds(clips).groupBy("fold").count().collect()]
    assert sorted(sizes) == [4, 4, 5, 5, 5]


def test_settings_are_chosen_inside_the_training_clips(spark, sf_dir):
    out = local_scratch(spark) + "/tuning"
    rows = classification.tune_classifier(spark, sf_dir, hidden=(4, 8), rounds=(1, 3), folds=3, out_dir=out).collect()
    assert [(r.hidden, r.rounds) for r in rows] == [(4, 1), (4, 3), (8, 1), (8, 3)]
    best = min(rows, key=lambda r: (r.cv_wrong, r.hidden, r.rounds))
    assert [r for r in rows if r.chosen] == [best] == [r for r in rows if r.test_wrong is not None]
    assert best.test_wrong <= best.n_test / 10 + 2
    clips = spark.read.parquet(f"{out}/clips")
    assert best.n_train == clips.where("split = 'train'").count() and best.n_test == clips.where("split = 'test'").count()
    assert PipelineModel.load(f"{out}/model").stages[1].getLayers() == [16, best.hidden, 2]


def test_a_lone_training_clip_counts_as_wrong(spark):
    one = spark.sql("SELECT 0 AS fold, 1 AS label")
    assert selection.cross_validate_settings(one, [(4, 1), (4, 2)]) == {(4, 1): 1, (4, 2): 1}
