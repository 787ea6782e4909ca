"""Choose what a classifier is built from: blocks of its input, and its settings."""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, MultilayerPerceptronClassifier
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, functions as F

from clipframe.operators.model import stored_model
from clipframe.operators.ordering import global_positions, seeded_key

# Input columns of the classifiers that are compared.
BLOCKS = {"by_speech": ("speech",), "by_cepstra": ("cepstra",), "by_language": ("language_flags",),
          "by_all": ("speech", "cepstra", "language_flags")}


def score_blocks(clips: DataFrame, blocks: dict[str, tuple[str, ...]] = BLOCKS) -> DataFrame:
    """Clips of split ``test`` with a probability of a native speaker for each of the ``blocks``, by classifiers
    that differ in nothing but their input and are trained on split ``train``.

    Reads language, label, split, embedding and mfcc, none of them null. Languages without training clips
    share one value. Without training clips all probabilities are null."""
    rows = clips.withColumns({"speech": array_to_vector(F.col("embedding").cast("array<double>")),
                              "cepstra": array_to_vector(F.col("mfcc").cast("array<double>"))})
    train, test = rows.where("split = 'train'"), rows.where("split = 'test'")
    if train.isEmpty():
        return test.select(*clips.columns, *[F.lit(None).cast("double").alias(name) for name in blocks])
    flags = Pipeline(stages=[
        StringIndexer(inputCol="language", outputCol="language_id", stringOrderType="alphabetAsc", handleInvalid="keep"),
        OneHotEncoder(inputCols=["language_id"], outputCols=["language_flags"], dropLast=False)]).fit(train)
    train, scored = flags.transform(train), flags.transform(test)
    for name, columns in blocks.items():
        model = Pipeline(stages=[
            VectorAssembler(inputCols=list(columns), outputCol="features"),
            LogisticRegression(featuresCol="features", regParam=0.001, rawPredictionCol="raw", probabilityCol="chances",
                               predictionCol="class")]).fit(train)
        # a model that met one class only has a single probability
        native = F.coalesce(F.get(vector_to_array("chances"), F.lit(1)), F.lit(0.0))
        scored = stored_model(clips.sparkSession, model).transform(scored).withColumn(name, native).drop("features", "raw", "chances", "class")
    return scored.select(*clips.columns, *blocks)


def deal_folds(clips: DataFrame, folds: int = 5, key: str = "audio_url") -> DataFrame:
    """Add ``fold`` from 0: a repeatable deal into folds whose sizes differ by at most one."""
    placed = global_positions(clips.withColumn("__hex", seeded_key(key)), "__hex", key, "fold")
    return placed.withColumn("fold", F.pmod("fold", F.lit(folds)).cast("int")).drop("__hex")


def fit_networks(train: DataFrame, hidden: int, rounds: list[int], iterations: int = 10, seed: int = 42) -> dict[int, PipelineModel]:
    """Scaler and network of ``hidden`` units after each of the ``rounds``; later ones go on from earlier ones.
    Reads ``vector`` and ``label``."""
    scaler = StandardScaler(inputCol="vector", outputCol="scaled", withMean=True).fit(train)
    rows = scaler.transform(train).select("scaled", F.col("label").cast("double").alias("label"))
    width = scaler.mean.size
    models, weights, done = {}, None, 0
    for last in sorted(set(rounds)):
        network = MultilayerPerceptronClassifier(featuresCol="scaled", layers=[width, hidden, 2], seed=seed,
                                                 maxIter=iterations * (last - done))
        if weights is not None:
            network.setInitialWeights(weights)
        fitted = network.fit(rows)
        models[last], weights, done = PipelineModel(stages=[scaler, fitted]), fitted.weights, last
    return models


def wrongly_classed(model: PipelineModel, clips: DataFrame) -> DataFrame:
    """One row with ``wrong``: how many clips get the other class, native meaning a probability of at least 0.5."""
    native = vector_to_array("probability")[1] >= 0.5
    return model.transform(clips).agg(F.count_if(native != (F.col("label") == 1)).alias("wrong"))


def cross_validate_settings(train: DataFrame, settings: list[tuple[int, int]]) -> dict[tuple[int, int], int]:
    """For each (hidden units, rounds), how many clips are classed wrongly by networks trained on the other
    folds; all of a fold's clips if the others are empty. Reads ``fold``, ``vector`` and ``label``."""
    sizes = {r["fold"]: r["count"] for r in train.groupBy("fold").count().collect()}
    wrong = dict.fromkeys(settings, 0)
    if len(sizes) < 2:
        return dict.fromkeys(settings, sum(sizes.values()))
    for hidden in sorted({h for h, _ in settings}):
        rounds = [r for h, r in settings if h == hidden]
        counts = []
        for fold in sorted(sizes):
            models = fit_networks(train.where(F.col("fold") != fold), hidden, rounds)
            counts += [wrongly_classed(m, train.where(F.col("fold") == fold)).withColumn("rounds", F.lit(r)) for r, m in models.items()]
        for row in reduce(DataFrame.unionAll, counts).collect():
            wrong[hidden, row["rounds"]] += row["wrong"]
    return wrong
