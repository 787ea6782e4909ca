"""A classifier of clips stored with all that prediction needs.

One MLlib pipeline holds the known languages, the scaling of features and the network; a
settings table beside it says how features are made from audio. Training and prediction make
them with the same code.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipframe.functions.media import fetch_succeeded
from clipframe.functions.times import newest_first
from clipframe.operators.audio import pooled_cepstra
from clipframe.operators.frames import pooled_embeddings
from clipframe.operators.metrics import best_round
from clipframe.operators.model import save_ml_model, stored_model, train_rounds
from clipframe.session import save
from clipframe.sources.manifest import write_and_read

USABLE = "embedding IS NOT NULL AND mfcc IS NOT NULL"


@dataclass(frozen=True)
class FeatureSettings:
    """How a clip becomes numbers: strength of noise suppression before the cepstra are taken."""

    denoise_strength: float = 0.8


@dataclass
class Classifier:
    pipeline: PipelineModel
    settings: FeatureSettings

    @property
    def languages(self) -> list[str]:
        return list(self.pipeline.stages[0].labels)


def clip_features(media: DataFrame, encoder_frames: DataFrame, settings: FeatureSettings = FeatureSettings()) -> DataFrame:
    """(audio_url, path, mfcc, embedding) of every successfully fetched link, by its latest successful
    fetch and its latest encoder row. ``mfcc`` is null where the audio can't be decoded, ``embedding``
    where the encoder gave no frames.

    Cepstra are pooled where the bytes are read: one scan, and no bytes in the shuffle."""
    pooled = pooled_cepstra(media.filter(fetch_succeeded(media.columns)), strength=settings.denoise_strength)
    latest = F.min(F.struct(newest_first(pooled, "fetched_at"), F.col("path").isNull(), "path", "mfcc")).alias("first")
    fetched = pooled.groupBy("audio_url").agg(latest).select("audio_url", "first.path", "first.mfcc")
    return fetched.join(pooled_embeddings(encoder_frames), "audio_url", "left")


def _with_sound(clips: DataFrame) -> DataFrame:
    """Usable clips with their sound features as one vector."""
    return clips.where(USABLE).withColumn(
        "sound", array_to_vector(F.concat(F.col("embedding").cast("array<double>"), "mfcc")))


def fit_classifier(spark: SparkSession, examples: DataFrame, out: str, rounds: int = 5, hidden: int = 256,
                   settings: FeatureSettings = FeatureSettings()) -> tuple[DataFrame, int]:
    """Train on the usable ``examples`` of split ``train`` that have a language, and store under ``out``
    every round's network, the training history and, as ``model``, the whole classifier with the
    network of the round that was most accurate on split ``test`` (the earliest on ties).

    Returns the test clips with their ``probability``, and the best round. Languages and scaling are
    learned from training clips only; test clips of other languages are left out."""
    known = _with_sound(examples.where("language IS NOT NULL"))
    train = known.where("split = 'train'")
    if train.isEmpty():
        raise ValueError("no labelled training clip has decodable audio, encoder frames and a language")
    stages = Pipeline(stages=[
        StringIndexer(inputCol="language", outputCol="language_id", stringOrderType="alphabetAsc", handleInvalid="skip"),
        OneHotEncoder(inputCols=["language_id"], outputCols=["language_flags"], dropLast=False),
        VectorAssembler(inputCols=["sound", "language_flags"], outputCol="assembled"),
        StandardScaler(inputCol="assembled", outputCol="fv", withMean=True, withStd=True),
    ]).fit(train)
    rows = stages.transform(known).select("audio_url", "path", "language", "label", "split",
                                          vector_to_array("fv").alias("features"))
    rows = write_and_read(spark, rows, f"{out}/scaled", partition_by=["split"])
    test = rows.where("split = 'test'")
    networks, history = train_rounds(spark, rows.where("split = 'train'"), test, hidden=hidden, rounds=rounds,
                                     model_dir=f"{out}/rounds")
    save(history.write, f"{out}/history")
    chosen = best_round(history.withColumn("run_id", F.lit(1))).first()
    best = chosen["round"] if chosen else rounds  # without test clips no round is better than the last
    network = networks[best - 1]
    save_classifier(spark, Classifier(PipelineModel(stages.stages + [network]), settings), f"{out}/model")
    scored = network.transform(test.withColumn("fv", array_to_vector("features")))
    return scored.select("audio_url", "path", "language", "label",
                         vector_to_array("probability")[1].alias("probability")), best


def save_classifier(spark: SparkSession, model: Classifier, path: str) -> None:
    """Store the pipeline, then its settings: a folder with settings is complete."""
    save_ml_model(model.pipeline, f"{path}/pipeline")
    settings = spark.createDataFrame([(json.dumps(asdict(model.settings)),)], "settings STRING")
    save(settings.coalesce(1).write, f"{path}/settings")


def load_classifier(spark: SparkSession, path: str) -> Classifier:
    """A classifier that any process has stored."""
    settings = json.loads(spark.read.parquet(f"{path}/settings").first()["settings"])
    return Classifier(PipelineModel.load(f"{path}/pipeline"), FeatureSettings(**settings))


def native_probabilities(clips: DataFrame, model: Classifier) -> DataFrame:
    """``clips`` (with language, embedding and mfcc) that the model can judge, with their ``probability``
    of a native speaker. Those without sound features or of a language not trained on are left out."""
    scored = model.pipeline.transform(_with_sound(clips))
    return scored.select(*clips.columns, vector_to_array("probability")[1].alias("probability"))


def score_left_out_folds(clips: DataFrame) -> DataFrame:
    """``clips`` with the ``probability`` of a native speaker by a model of the embedding that has seen no
    clip of the same ``fold``; null where no other fold has clips."""
    rows = clips.withColumn("sound", array_to_vector(F.col("embedding").cast("array<double>")))
    scored = []
    folds = sorted(r["fold"] for r in rows.select("fold").distinct().collect())
    for fold in folds:
        own = rows.where(F.col("fold") == fold)
        if len(folds) == 1:
            scored.append(own.select(*clips.columns, F.lit(None).cast("double").alias("probability")))
            continue
        model = LogisticRegression(featuresCol="sound", regParam=0.001).fit(rows.where(F.col("fold") != fold))
        # a model that met one class only has a single probability
        of_native = F.coalesce(F.get(vector_to_array("probability"), F.lit(1)), F.lit(0.0))
        scored.append(stored_model(clips.sparkSession, model).transform(own).select(*clips.columns, of_native.alias("probability")))
    return reduce(DataFrame.union, scored) if scored else clips.withColumn("probability", F.lit(None).cast("double"))
