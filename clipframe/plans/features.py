"""Feature, scoring and training jobs: encoder frames to fused vectors to predictions."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipframe.functions.media import fetch_succeeded
from clipframe.functions.times import newest_first
from clipframe.operators import audio as audio_ops
from clipframe.operators import frames as fr
from clipframe.operators import metrics as m
from clipframe.operators import model as mdl
from clipframe.operators.clips import current_rows, labelled_clips
from clipframe.operators.clips import keep_available as attach_paths
from clipframe.operators.splits import fair_split
from clipframe.operators.vocabulary import fit_vocabulary
from clipframe.session import save, scratch_path
from clipframe.sources.manifest import write_and_read
from clipframe.sources.tables import read_table


def _latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fr.latest_encoding(read_table(spark, tables_dir, "encoder_frames"))


def _frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "encoder_frames")


def pool_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fr.latest_values(_frames(spark, tables_dir), {"vector": fr.frame_mean("frames")})


def mean_pool_l2(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fr.latest_values(_frames(spark, tables_dir), {"embedding": fr.mean_pool_l2("frames")})


def cmvn(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _latest(spark, tables_dir).select("audio_url", fr.cmvn("frames").alias("frames"))


def attention_weights(weights: DataFrame, width: int) -> tuple[list[float], float]:
    """Scoring parameters of the dormant attention pooling: the first ``width`` weights and
    the bias of hidden unit 0 of the exported scorer (a single row)."""
    row = weights.filter((F.col("layer") == 1) & (F.col("unit") == 0)).limit(1).collect()
    if not row:
        raise ValueError("no weights for layer 1 unit 0")
    return [float(x) for x in row[0]["weights"][:width]], float(row[0]["bias"])


def attention_pool(spark: SparkSession, tables_dir: str, width: int = 16) -> DataFrame:
    w, b = attention_weights(read_table(spark, tables_dir, "dense_weights"), width)
    return fr.latest_values(_frames(spark, tables_dir), {"vector": fr.attention_pool(F.col("frames"), w, b)})


def _languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_rows(read_table(spark, tables_dir, "manifest")).select("audio_url", "language")


def fuse_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    emb = fr.pooled_embeddings(read_table(spark, tables_dir, "encoder_frames"))
    vectors = read_table(spark, tables_dir, "language_vectors")
    return mdl.fuse_features(emb, _languages(spark, tables_dir), vectors)


def score_dense(spark: SparkSession, tables_dir: str) -> DataFrame:
    weights = mdl.DenseWeights.from_table(read_table(spark, tables_dir, "dense_weights"))
    return mdl.score_dense(fuse_features(spark, tables_dir), weights).select("audio_url", "logit", "probability")


def _split_features(spark: SparkSession, tables_dir: str, out: str) -> DataFrame:
    """Fused features of available labelled clips with their split, stored once (the
    encoder is frozen, so features are computed a single time and reused every round)."""
    media = read_table(spark, tables_dir, "media")
    split = fair_split(attach_paths(labelled_clips(read_table(spark, tables_dir, "manifest")), media))
    emb = fr.pooled_embeddings(read_table(spark, tables_dir, "encoder_frames"))
    table = mdl.fuse_features(emb, split, read_table(spark, tables_dir, "language_vectors"), keep=("label", "split"))
    return write_and_read(spark, table, f"{out}/features")


def _train(spark: SparkSession, tables_dir: str, out: str, rounds: int = 5):
    feats = _split_features(spark, tables_dir, out)
    train, holdout = feats.filter(F.col("split") == "train"), feats.filter(F.col("split") == "test")
    models, history = mdl.train_rounds(spark, train, holdout, rounds=rounds, model_dir=f"{out}/models")
    return feats, holdout, models, history


def train_classifier(spark: SparkSession, tables_dir: str, rounds: int = 5,
                     out_dir: str | None = None) -> DataFrame:
    """Fit the one-hidden-layer classifier on training clips (every round's model and the
    per-round history are stored) and score the held-out clips with the best round."""
    out = out_dir or scratch_path(spark, "training")
    _, holdout, models, history = _train(spark, tables_dir, out, rounds)
    save(history.write, f"{out}/history")
    best = m.best_round(history.withColumn("run_id", F.lit(1))).first()["round"]
    scored = mdl.native_probability(models[best - 1], holdout)
    return scored.select("audio_url", "label", "probability")


def training_rounds(spark: SparkSession, tables_dir: str, rounds: int = 5, run_id: int = 1,
                    out_dir: str | None = None) -> DataFrame:
    """Mean training loss and held-out accuracy after each round of one training run."""
    out = out_dir or scratch_path(spark, "training")
    _, _, _, history = _train(spark, tables_dir, out, rounds)
    return history.select(F.lit(run_id).cast("bigint").alias("run_id"), "round", "train_loss",
                          "holdout_accuracy")


def build_features(spark: SparkSession, tables_dir: str, cmvn_cepstra: bool = False,
                   out_dir: str | None = None) -> DataFrame:
    """One example per labelled available clip: pooled speech embedding, pooled cepstra of
    the preprocessed audio, language id and label, stored with its split.

    With ``cmvn_cepstra`` the cepstra are standardised per clip before pooling, which
    makes the pooled block zero (a mean of centred values); by default they are pooled
    as they are and left for a scaler fitted on the training set."""
    out = out_dir or scratch_path(spark, "features")
    media = read_table(spark, tables_dir, "media")
    split = fair_split(attach_paths(labelled_clips(read_table(spark, tables_dir, "manifest")), media))
    vocab = fit_vocabulary(split.filter(F.col("split") == "train"))
    # Cepstra are pooled on every successful fetch row first, so only 39-value vectors (not
    # clip bytes) are shuffled when the latest row per cache path is picked.
    ok = media.filter(fetch_succeeded(media.columns) & F.col("path").isNotNull())
    pooled = audio_ops.pooled_cepstra(ok, standardize=cmvn_cepstra)
    cep = (pooled.groupBy("path")
           .agg(F.min(F.struct(newest_first(pooled, "fetched_at"), F.col("audio_url"), F.col("mfcc")))
                .alias("__b"))
           .select("path", F.col("__b.mfcc").alias("mfcc"))
           .filter(F.col("mfcc").isNotNull()))
    emb = fr.pooled_embeddings(read_table(spark, tables_dir, "encoder_frames"))
    table = (split.join(vocab, "language", "left").join(emb, "audio_url").join(cep, "path")
             .select("audio_url", "path", "language", "lang_id", "label", "split", "embedding", "mfcc"))
    return write_and_read(spark, table, f"{out}/examples", partition_by=["split"])


def save_model(spark: SparkSession, weights: mdl.DenseWeights, lang_vectors: DataFrame, path: str,
               settings: dict | None = None) -> None:
    """Store the scorer: weights, the language vectors it was trained with, and feature
    settings, as small tables under one folder."""
    conf = dict(settings or {}, cepstral_width=mdl.CEPSTRAL_WIDTH, threshold=0.5, pooling="mean_l2")
    model = spark.createDataFrame([(weights.to_json(), json.dumps(conf))], "weights STRING, settings STRING")
    save(model.coalesce(1).write, f"{path}/model", "json")
    save(lang_vectors.select("language", "vector").write, f"{path}/language_vectors")


def load_model(spark: SparkSession, path: str) -> tuple[mdl.DenseWeights, DataFrame, dict]:
    row = spark.read.json(f"{path}/model").first()
    return (mdl.DenseWeights.from_json(row["weights"]), spark.read.parquet(f"{path}/language_vectors"),
            json.loads(row["settings"]))


def save_load_model(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Save the exported scorer with its vocabulary and settings, reload it, and score the
    fused clips with both: one row per clip with both probabilities and whether they agree."""
    where = path or scratch_path(spark, "model")
    weights = mdl.DenseWeights.from_table(read_table(spark, tables_dir, "dense_weights"))
    vectors = read_table(spark, tables_dir, "language_vectors")
    save_model(spark, weights, vectors, where)
    loaded, loaded_vectors, _ = load_model(spark, where)
    emb = fr.pooled_embeddings(read_table(spark, tables_dir, "encoder_frames"))
    langs = _languages(spark, tables_dir)
    a = mdl.score_dense(mdl.fuse_features(emb, langs, vectors), weights).select(
        "audio_url", F.col("probability").alias("original"))
    b = mdl.score_dense(mdl.fuse_features(emb, langs, loaded_vectors), loaded).select(
        "audio_url", F.col("probability").alias("reloaded"))
    return a.join(b, "audio_url", "full_outer").withColumn(
        "equal", F.col("original").eqNullSafe(F.col("reloaded")))


def request_features(spark: SparkSession, tables_dir: str, requests: DataFrame) -> DataFrame:
    """Triage requests and attach the fused features of the ready ones; the others have none."""
    from clipframe.streaming.jobs import link_readiness, triage_with, with_request_features
    readiness = link_readiness(read_table(spark, tables_dir, "media"),
                               read_table(spark, tables_dir, "encoder_frames"))
    triaged = triage_with(requests, read_table(spark, tables_dir, "language_vectors"), readiness)
    return with_request_features(triaged)


def predict_clips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class and confidence for requested unlabelled clips, from the exported scorer and the
    same feature steps as training, one row per request. Requests that cannot be scored carry
    their status and null scores."""
    requests = read_table(spark, tables_dir, "clip_requests")
    weights = mdl.DenseWeights.from_table(read_table(spark, tables_dir, "dense_weights"))
    scored = mdl.with_prediction(mdl.score_dense(request_features(spark, tables_dir, requests), weights))
    return scored.select("request_id", "audio_url", "language", "status", "probability",
                         "predicted_label", "confidence")


# --- SQL statements of the same results -------------------------------------------------

# Latest encoder row per link, exploded to one row per frame value (t and j from 1).
FRAME_VALUES_CTE = """
l AS (SELECT audio_url, frames FROM (
        SELECT *, row_number() OVER (PARTITION BY audio_url ORDER BY encoded_at DESC, encoder) AS rn
        FROM encoder_frames) WHERE rn = 1),
e AS (SELECT audio_url, generate_subscripts(frames, 1) AS t, unnest(frames) AS f FROM l),
v AS (SELECT audio_url, t, generate_subscripts(f, 1) AS j, CAST(unnest(f) AS DOUBLE) AS x FROM e),
m AS (SELECT audio_url, j, avg(x) AS mu, stddev_pop(x) AS sd FROM v GROUP BY audio_url, j)
"""

POOL_FRAMES_SQL = f"""
WITH {FRAME_VALUES_CTE},
p AS (SELECT audio_url, list(mu ORDER BY j) AS vector FROM m GROUP BY audio_url)
SELECT l.audio_url, p.vector FROM l LEFT JOIN p USING (audio_url)
"""

EMBEDDING_CTE = """
n AS (SELECT audio_url, sqrt(sum(mu * mu)) AS norm FROM m GROUP BY audio_url),
p AS (SELECT audio_url, list(mu / (norm + 1e-9) ORDER BY j) AS embedding
      FROM m JOIN n USING (audio_url) GROUP BY audio_url)
"""

MEAN_POOL_L2_SQL = f"""
WITH {FRAME_VALUES_CTE}, {EMBEDDING_CTE}
SELECT l.audio_url, p.embedding FROM l LEFT JOIN p USING (audio_url)
"""

CMVN_SQL = f"""
WITH {FRAME_VALUES_CTE},
z AS (SELECT v.audio_url, v.t, v.j, (v.x - m.mu) / (m.sd + 1e-6) AS z FROM v JOIN m USING (audio_url, j)),
r AS (SELECT audio_url, t, list(z ORDER BY j) AS r FROM z GROUP BY audio_url, t),
c AS (SELECT audio_url, list(r ORDER BY t) AS frames FROM r GROUP BY audio_url)
SELECT l.audio_url, coalesce(c.frames, CAST([] AS DOUBLE[][])) AS frames FROM l LEFT JOIN c USING (audio_url)
"""

ATTENTION_POOL_SQL = f"""
WITH {FRAME_VALUES_CTE},
w AS (SELECT generate_subscripts(weights, 1) AS j, CAST(unnest(weights) AS DOUBLE) AS wj, bias
      FROM (SELECT * FROM dense_weights WHERE layer = 1 AND unit = 0 LIMIT 1)),
s AS (SELECT v.audio_url, v.t, sum(v.x * w.wj) + any_value(w.bias) AS s
      FROM v JOIN w ON v.j = w.j AND w.j <= 16 GROUP BY v.audio_url, v.t),
a AS (SELECT audio_url, t, exp(s - max(s) OVER (PARTITION BY audio_url)) AS e FROM s),
b AS (SELECT audio_url, t, e / sum(e) OVER (PARTITION BY audio_url) AS a FROM a),
y AS (SELECT v.audio_url, v.j, sum(b.a * v.x) AS y FROM v JOIN b USING (audio_url, t) GROUP BY v.audio_url, v.j),
p AS (SELECT audio_url, list(y ORDER BY j) AS vector FROM y GROUP BY audio_url)
SELECT l.audio_url, p.vector FROM l LEFT JOIN p USING (audio_url)
"""

FUSE_FEATURES_SQL = f"""
WITH {FRAME_VALUES_CTE}, {EMBEDDING_CTE},
c AS (SELECT audio_url, language FROM (
        SELECT *, row_number() OVER (PARTITION BY audio_url ORDER BY received_at DESC,
          nativity_status ASC NULLS LAST, language ASC NULLS LAST, dp_id ASC NULLS LAST) AS rn
        FROM manifest) WHERE rn = 1)
SELECT p.audio_url, c.language,
       list_concat(p.embedding, list_resize(CAST([] AS DOUBLE[]), 39, 0.0), CAST(lv.vector AS DOUBLE[])) AS features
FROM p JOIN c USING (audio_url) JOIN language_vectors lv ON lv.language = c.language
"""

SCORE_DENSE_SQL = f"""
WITH fused AS ({FUSE_FEATURES_SQL}),
fx AS (SELECT audio_url, generate_subscripts(features, 1) AS i, unnest(features) AS x FROM fused),
w1 AS (SELECT unit, bias, generate_subscripts(weights, 1) AS i, CAST(unnest(weights) AS DOUBLE) AS w
       FROM (SELECT DISTINCT ON (layer, unit) * FROM dense_weights WHERE layer = 1)),
h AS (SELECT fx.audio_url, w1.unit, greatest(0.0, sum(fx.x * w1.w) + any_value(w1.bias)) AS h
      FROM fx JOIN w1 USING (i) GROUP BY fx.audio_url, w1.unit),
w2 AS (SELECT bias, generate_subscripts(weights, 1) - 1 AS unit, CAST(unnest(weights) AS DOUBLE) AS w
       FROM (SELECT DISTINCT ON (layer, unit) * FROM dense_weights WHERE layer = 2)),
z AS (SELECT h.audio_url, sum(h.h * w2.w) + any_value(w2.bias) AS logit FROM h JOIN w2 USING (unit)
      GROUP BY h.audio_url)
SELECT audio_url, logit, 1 / (1 + exp(-logit)) AS probability FROM z
"""

