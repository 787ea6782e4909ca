"""Feature fusion, scoring with exported weights, and training with MLlib.

Scoring runs as an Arrow-batched pandas UDF: each batch of feature vectors is one NumPy
matrix product against weights of a checked, fixed size. Training uses MLlib's
multilayer perceptron, whose gradient work is distributed over the executors.
"""

from __future__ import annotations

import json

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType, StructField, StructType

from clipframe.functions.scores import predicted_class
from clipframe.session import save, scratch_path

# Width of the pooled cepstral block between the speech embedding and the language vector.
CEPSTRAL_WIDTH = 39
# Probabilities are clipped to [LOG_EPS, 1 - LOG_EPS] before taking logs.
LOG_EPS = 1e-15


def fuse_features(embeddings: DataFrame, languages: DataFrame, lang_vectors: DataFrame,
                  cepstra: DataFrame | None = None, cepstral_width: int = CEPSTRAL_WIDTH,
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """Concatenate speech embedding, pooled cepstra (zeros when none are given) and the
    language vector. Clips without an embedding, language or vector are not returned.
    ``keep`` names further columns of ``languages`` to carry through (such as a request id)."""
    e = embeddings.filter(F.col("embedding").isNotNull()).select("audio_url", "embedding")
    d = e.join(languages.select("audio_url", "language", *keep), "audio_url")
    d = d.join(lang_vectors.select("language", F.col("vector").cast("array<double>").alias("__lv")),
               "language")
    if cepstra is None:
        cep = F.array_repeat(F.lit(0.0), cepstral_width)
    else:
        d = d.join(cepstra.select("audio_url", F.col("cepstra").cast("array<double>").alias("__cep")),
                   "audio_url")
        cep = F.col("__cep")
    features = F.concat(F.col("embedding").cast("array<double>"), cep, F.col("__lv"))
    return d.select("audio_url", "language", *keep, features.alias("features"))


class DenseWeights:
    """Two-layer scorer weights: ``relu(W1 x + b1)`` then ``w2 . h + b2``."""

    def __init__(self, w1: np.ndarray, b1: np.ndarray, w2: np.ndarray, b2: float):
        self.w1, self.b1, self.w2, self.b2 = w1, b1, w2, float(b2)

    @classmethod
    def from_table(cls, weights: DataFrame) -> "DenseWeights":
        """Read the exported weight rows (layer 1 hidden units, layer 2 output unit)."""
        rows = weights.dropDuplicates(["layer", "unit"]).collect()
        hidden = sorted((r for r in rows if r["layer"] == 1), key=lambda r: r["unit"])
        out = [r for r in rows if r["layer"] == 2]
        if not hidden or len(out) != 1:
            raise ValueError("expected hidden units in layer 1 and one output unit in layer 2")
        if len({len(r["weights"]) for r in hidden}) != 1:
            raise ValueError("hidden units differ in their number of weights")
        w1 = np.array([r["weights"] for r in hidden], dtype=np.float64)
        b1 = np.array([r["bias"] for r in hidden], dtype=np.float64)
        w2 = np.array(out[0]["weights"], dtype=np.float64)
        if len(w2) != len(w1):
            raise ValueError(f"the output unit has {len(w2)} weights for {len(w1)} hidden units")
        return cls(w1, b1, w2, out[0]["bias"])

    def to_json(self) -> str:
        return json.dumps({"w1": self.w1.tolist(), "b1": self.b1.tolist(),
                           "w2": self.w2.tolist(), "b2": self.b2})

    @classmethod
    def from_json(cls, text: str) -> "DenseWeights":
        d = json.loads(text)
        return cls(np.array(d["w1"]), np.array(d["b1"]), np.array(d["w2"]), d["b2"])

    def logits(self, x: np.ndarray) -> np.ndarray:
        hidden = np.maximum(0.0, x @ self.w1.T + self.b1)
        return hidden @ self.w2 + self.b2


_SCORE_TYPE = StructType([StructField("logit", DoubleType()), StructField("probability", DoubleType())])


def score_dense(df: DataFrame, weights: DenseWeights, features: str = "features") -> DataFrame:
    """Add ``logit`` and native ``probability`` from the two-layer weights, null for rows without
    features."""
    w = weights

    @pandas_udf(_SCORE_TYPE)
    def _score(feats: pd.Series) -> pd.DataFrame:
        given = feats.notna().to_numpy()
        z = np.full(len(feats), np.nan)
        if given.any():
            z[given] = w.logits(np.stack(feats[given].to_numpy()).astype(np.float64))
        return pd.DataFrame({"logit": z, "probability": 1.0 / (1.0 + np.exp(-z))})

    return (df.withColumn("__s", _score(F.col(features)))
            .withColumn("logit", F.col("__s.logit")).withColumn("probability", F.col("__s.probability"))
            .drop("__s"))


def with_prediction(df: DataFrame, probability: str = "probability") -> DataFrame:
    """Class name and confidence (probability of the predicted class), null without a probability."""
    p = F.col(probability)
    return (df.withColumn("predicted_label",
                          F.when(predicted_class(p) == 1, "native").when(p.isNotNull(), "non-native"))
            .withColumn("confidence", F.greatest(p, F.lit(1.0) - p)))


def to_ml_vectors(df: DataFrame, features: str = "features", out: str = "fv") -> DataFrame:
    from pyspark.ml.functions import array_to_vector
    return df.withColumn(out, array_to_vector(F.col(features)))


def train_rounds(spark: SparkSession, train: DataFrame, holdout: DataFrame, hidden: int = 256,
                 rounds: int = 5, iters_per_round: int = 20, seed: int = 42,
                 model_dir: str | None = None):
    """Fit an MLP (one hidden layer) round by round, each round resuming from the last
    round's weights. Returns (models, history) where history has one row per round with
    mean training loss and held-out accuracy; every round's model is saved when a
    ``model_dir`` is given."""
    from pyspark.ml.classification import MultilayerPerceptronClassifier
    from pyspark.ml.functions import vector_to_array

    tr = to_ml_vectors(train).select("fv", F.col("label").cast("double").alias("label"))
    ho = to_ml_vectors(holdout).select("fv", F.col("label").cast("double").alias("label"))
    both = tr.withColumn("__set", F.lit("train")).unionByName(ho.withColumn("__set", F.lit("holdout")))
    width = len(train.select("features").first()["features"])
    models, history, init = [], [], None
    for r in range(1, rounds + 1):
        mlp = MultilayerPerceptronClassifier(featuresCol="fv", labelCol="label", layers=[width, hidden, 2],
                                             maxIter=iters_per_round, seed=seed, blockSize=128)
        if init is not None:
            mlp.setInitialWeights(init)
        model = mlp.fit(tr)
        init = model.weights
        if model_dir:
            save_ml_model(model, f"{model_dir}/round={r}")
        models.append(model)
        # Training loss and held-out accuracy in one pass over both sets.
        p1 = vector_to_array(F.col("probability"))[1]
        p = F.least(F.greatest(p1, F.lit(LOG_EPS)), F.lit(1 - LOG_EPS))
        loss = -(F.col("label") * F.log(p) + (1 - F.col("label")) * F.log(1 - p))
        hit = (predicted_class(p1) == F.col("label").cast("int")).cast("double")
        stats = {row["__set"]: row for row in model.transform(both).groupBy("__set").agg(
            F.avg(loss).alias("loss"), F.avg(hit).alias("accuracy")).collect()}
        tl = stats["train"]["loss"] if "train" in stats else None
        acc = stats["holdout"]["accuracy"] if "holdout" in stats else None
        history.append((r, None if tl is None else float(tl), None if acc is None else float(acc)))
    hist = spark.createDataFrame(history, "round INT, train_loss DOUBLE, holdout_accuracy DOUBLE")
    return models, hist


def save_ml_model(model, path: str) -> None:
    """Save an MLlib model, replacing only a folder this process wrote before."""
    save(model.write(), path, "model")


def stored_model(spark: SparkSession, model):
    """The same fitted model, read back from the work folder.

    A freshly fitted logistic regression keeps the summary of its training, and with it the session. Tasks
    that score with it can't be sent out once the session has observed a metric."""
    path = scratch_path(spark, "model")
    save_ml_model(model, path)
    return type(model).load(path)


def native_probability(model, df: DataFrame) -> DataFrame:
    """Score a feature table with a fitted MLlib model: adds ``probability`` of class 1."""
    from pyspark.ml.functions import vector_to_array
    out = model.transform(to_ml_vectors(df))
    return out.withColumn("probability", vector_to_array(F.col("probability"))[1]).drop(
        "fv", "rawPrediction", "prediction")
