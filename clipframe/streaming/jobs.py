"""Structured Streaming jobs: manifest upserts, running accuracy, request triage and scoring.

Every job reads its table as a file stream, keeps progress in a checkpoint folder under the
session's shared work folder, and writes through a sink that is safe to replay: Spark's
Parquet file sink (exactly-once through its commit log), or ``foreachBatch`` writes keyed by
the batch id, where readers take the latest attempt of each batch so a replayed batch is
never counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from clipframe.functions.labels import parse_label
from clipframe.functions.media import fetch_succeeded
from clipframe.functions.scores import predicted_class, usable_score
from clipframe.operators import frames as fr
from clipframe.operators import model as mdl
from clipframe.session import attempt_id, scratch_path
from clipframe.sources.manifest import upsert_clips, write_and_read
from clipframe.sources.tables import read_table, table_path


def read_stream(spark: SparkSession, tables_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """One table as a file stream (new files are picked up as they land).

    The path is given as a pattern, which a file stream takes whether the table is one file or a folder
    of part files."""
    reader = spark.readStream.schema(read_table(spark, tables_dir, name).schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{table_path(tables_dir, name)[:-1]}[t]")


def run_until_caught_up(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# --- replay-safe batch outputs ------------------------------------------------------------

def write_attempt(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's output as a new attempt folder. A batch replayed after a
    failure writes another attempt next to the first; nothing is deleted."""
    df.write.mode("errorifexists").parquet(f"{path}/batch={batch_id}/attempt={attempt_id()}")


def latest_attempts(spark: SparkSession, path: str, below: int | None = None) -> DataFrame | None:
    """Rows of the latest attempt of every batch (optionally only batches before ``below``)."""
    try:
        d = spark.read.parquet(path)
    except AnalysisException:
        return None
    if below is not None:
        d = d.filter(F.col("batch") < below)
    latest = d.groupBy("batch").agg(F.max("attempt").alias("attempt"))
    return d.join(latest, ["batch", "attempt"], "left_semi")


# --- manifest upsert ---------------------------------------------------------------------

def read_clip_log(spark: SparkSession, path: str) -> DataFrame | None:
    """The keyed clip table from its change log: the merge rule applied over the latest
    attempt of every batch (older or repeated deliveries never win); None before any batch."""
    changes = latest_attempts(spark, path)
    if changes is None:
        return None
    return upsert_clips(None, changes.drop("batch", "attempt"))


def stream_manifest_upsert(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Upsert manifest deliveries, as they stream in, into the clip table keyed by link.

    Each micro-batch appends its deliveries reduced to one row per link to a change log, so
    its cost follows the batch, not the table. The table is the merge rule over the log:
    the rule is associative and idempotent, so late, out-of-order and replayed deliveries
    give the same table, and a replayed batch only adds another attempt of itself."""
    out = out_dir or scratch_path(spark, "stream_manifest")
    log = f"{out}/clip_log"

    def append_changes(batch: DataFrame, batch_id: int) -> None:
        write_attempt(upsert_clips(None, batch), log, batch_id)

    q = (read_stream(spark, tables_dir, "manifest").writeStream
         .option("checkpointLocation", f"{out}/checkpoint")
         .foreachBatch(append_changes).trigger(availableNow=True).start())
    run_until_caught_up(q)
    final = read_clip_log(spark, log)
    if final is None:
        final = upsert_clips(None, read_table(spark, tables_dir, "manifest").limit(0))
    return final.select("audio_url", "dp_id", "language", parse_label("nativity_status").alias("label"),
                        "received_at")


# --- running accuracy --------------------------------------------------------------------

def stream_accuracy_by_language(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                                threshold: float = 0.5) -> DataFrame:
    """Per-run, per-language accuracy maintained as scored clips stream in.

    Exact repeats are dropped across batches by the streaming deduplication state (no
    watermark, so late rows are never discarded). Each batch's counts are stored under its
    batch id; the running result sums the latest attempt of every batch, so a replayed
    batch is not counted twice."""
    out = out_dir or scratch_path(spark, "stream_accuracy")
    counts_path = f"{out}/counts"

    def add_counts(batch: DataFrame, batch_id: int) -> None:
        usable = batch.filter(usable_score("confidence_score"))
        correct = F.count_if(predicted_class("confidence_score", threshold) == F.col("label"))
        part = usable.groupBy("run_id", "language").agg(correct.alias("correct"),
                                                         F.count(F.lit(1)).alias("total"))
        write_attempt(part, counts_path, batch_id)

    stream = read_stream(spark, tables_dir, "scored_clips").dropDuplicates()
    q = (stream.writeStream.option("checkpointLocation", f"{out}/checkpoint")
         .foreachBatch(add_counts).trigger(availableNow=True).start())
    run_until_caught_up(q)
    return running_accuracy(spark, counts_path)


def running_accuracy(spark: SparkSession, counts_path: str) -> DataFrame:
    counts = latest_attempts(spark, counts_path)
    return (counts.groupBy("run_id", "language")
            .agg(F.sum("correct").cast("bigint").alias("correct"), F.sum("total").cast("bigint").alias("total"))
            .filter(F.col("total") > 0)
            .withColumn("accuracy", F.col("correct") / F.col("total")))


# --- request triage and scoring ----------------------------------------------------------

def link_readiness(media: DataFrame, encoder_frames: DataFrame, with_embedding: bool = True) -> DataFrame:
    """One row per link known to the media log or the encoder: whether it has a successful
    fetch, whether its latest encoding has frames, and its pooled embedding. Computed once
    and joined to every request batch (the per-row pooling happens before the reduction)."""
    fetched = media.filter(fetch_succeeded(media.columns)).select("audio_url").distinct().withColumn(
        "has_media", F.lit(True))
    values = {"has_frames": F.size("frames") > 0}
    if with_embedding:
        values["embedding"] = fr.mean_pool_l2("frames")
    encoded = fr.latest_values(encoder_frames, values)
    if not with_embedding:
        encoded = encoded.withColumn("embedding", F.lit(None).cast("array<double>"))
    return (fetched.join(encoded, "audio_url", "full_outer")
            .select("audio_url", F.coalesce("has_media", F.lit(False)).alias("has_media"),
                    F.coalesce("has_frames", F.lit(False)).alias("has_frames"), "embedding"))


def triage_with(requests: DataFrame, lang_vectors: DataFrame, readiness: DataFrame) -> DataFrame:
    """Status per request, first match: unknown_language, no_media, no_frames, ready; the
    ready ones carry the pooled embedding and the language vector."""
    vectors = lang_vectors.select("language", F.col("vector").alias("__vector"))
    d = requests.join(vectors, "language", "left").join(readiness, "audio_url", "left")
    status = (F.when(F.col("language").isNull() | F.col("__vector").isNull(), "unknown_language")
              .when(~F.coalesce(F.col("has_media"), F.lit(False)), "no_media")
              .when(~F.coalesce(F.col("has_frames"), F.lit(False)), "no_frames")
              .otherwise("ready"))
    return d.select("request_id", "audio_url", "language", "requested_at", status.alias("status"),
                    "embedding", F.col("__vector").alias("vector"))


def triage_requests(requests: DataFrame, lang_vectors: DataFrame, media: DataFrame,
                    encoder_frames: DataFrame) -> DataFrame:
    """Status per request, first match: unknown_language, no_media, no_frames, ready.

    Works on a stream or a table of requests; the lookup tables are joined as static
    sides (one row per language or link)."""
    readiness = link_readiness(media, encoder_frames, with_embedding=False)
    return triage_with(requests, lang_vectors, readiness).drop("embedding", "vector")


def _stored_readiness(spark: SparkSession, tables_dir: str, out: str) -> DataFrame:
    ready = link_readiness(read_table(spark, tables_dir, "media"), read_table(spark, tables_dir, "encoder_frames"))
    # every start writes its own copy, so a restart finds no folder in its way
    return write_and_read(spark, ready, f"{out}/link_readiness/{attempt_id()}")


def stream_request_triage(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Triage requests as they stream in, into an exactly-once Parquet sink. The per-link
    lookup is computed and stored once when the query starts, not per micro-batch."""
    out = out_dir or scratch_path(spark, "stream_triage")
    readiness = _stored_readiness(spark, tables_dir, out)
    triaged = triage_with(read_stream(spark, tables_dir, "clip_requests"),
                          read_table(spark, tables_dir, "language_vectors"), readiness)
    q = (triaged.select("request_id", "audio_url", "status").writeStream.format("parquet")
         .option("path", f"{out}/triage").option("checkpointLocation", f"{out}/checkpoint")
         .trigger(availableNow=True).start())
    run_until_caught_up(q)
    return spark.read.parquet(f"{out}/triage").select("request_id", "audio_url", "status")


def with_request_features(triaged: DataFrame, cepstral_width: int = mdl.CEPSTRAL_WIDTH) -> DataFrame:
    """Requests with their feature vector: embedding, zero cepstral block, language vector. It is
    null for those that are not ready."""
    features = F.concat(F.col("embedding").cast("array<double>"),
                        F.array_repeat(F.lit(0.0), cepstral_width), F.col("vector").cast("array<double>"))
    return triaged.withColumn("features", F.when(F.col("status") == "ready", features))


def fused_requests(triaged: DataFrame) -> DataFrame:
    """Ready requests with their feature vector."""
    return with_request_features(triaged.filter(F.col("status") == "ready"))


def stream_score_requests(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score ready requests as they stream in with the exported two-layer weights.

    Finished requests are recorded by the file sink's commit log, so a restart picks up
    only files not yet processed and never rescores what was written."""
    out = out_dir or scratch_path(spark, "stream_scores")
    readiness = _stored_readiness(spark, tables_dir, out)
    triaged = triage_with(read_stream(spark, tables_dir, "clip_requests"),
                          read_table(spark, tables_dir, "language_vectors"), readiness)
    weights = mdl.DenseWeights.from_table(read_table(spark, tables_dir, "dense_weights"))
    scored = mdl.with_prediction(mdl.score_dense(fused_requests(triaged), weights))
    q = (scored.select("request_id", "probability", "predicted_label", "confidence").writeStream
         .format("parquet").option("path", f"{out}/scores").option("checkpointLocation", f"{out}/checkpoint")
         .trigger(availableNow=True).start())
    run_until_caught_up(q)
    return spark.read.parquet(f"{out}/scores").select("request_id", "probability", "predicted_label",
                                                      "confidence")


# --- SQL statements of the same results -------------------------------------------------

STREAM_REQUEST_TRIAGE_SQL = """
WITH ok AS (SELECT DISTINCT audio_url FROM media WHERE error IS NULL AND content IS NOT NULL
              AND octet_length(content) > 0 AND (http_status IS NULL OR http_status BETWEEN 200 AND 299)),
f AS (SELECT audio_url, len(frames) > 0 AS has_frames FROM (
        SELECT *, row_number() OVER (PARTITION BY audio_url ORDER BY encoded_at DESC, encoder) AS rn
        FROM encoder_frames) WHERE rn = 1)
SELECT r.request_id, r.audio_url,
  CASE WHEN r.language IS NULL OR r.language NOT IN (SELECT language FROM language_vectors)
         THEN 'unknown_language'
       WHEN r.audio_url NOT IN (SELECT audio_url FROM ok) THEN 'no_media'
       WHEN f.has_frames IS NULL OR NOT f.has_frames THEN 'no_frames'
       ELSE 'ready' END AS status
FROM clip_requests r LEFT JOIN f USING (audio_url)
"""


def _score_requests_sql() -> str:
    from clipframe.plans.features import EMBEDDING_CTE, FRAME_VALUES_CTE
    return f"""
WITH {FRAME_VALUES_CTE}, {EMBEDDING_CTE},
t AS ({STREAM_REQUEST_TRIAGE_SQL}),
fused AS (SELECT t.request_id,
            list_concat(p.embedding, list_resize(CAST([] AS DOUBLE[]), 39, 0.0),
                        CAST(lv.vector AS DOUBLE[])) AS features
          FROM t JOIN clip_requests r USING (request_id) JOIN p ON p.audio_url = r.audio_url
          JOIN language_vectors lv ON lv.language = r.language
          WHERE t.status = 'ready'),
fx AS (SELECT request_id, generate_subscripts(features, 1) AS i, unnest(features) AS x FROM fused),
w1 AS (SELECT unit, bias, generate_subscripts(weights, 1) AS i, CAST(unnest(weights) AS DOUBLE) AS w
       FROM (SELECT DISTINCT ON (layer, unit) * FROM dense_weights WHERE layer = 1)),
h AS (SELECT fx.request_id, w1.unit, greatest(0.0, sum(fx.x * w1.w) + any_value(w1.bias)) AS h
      FROM fx JOIN w1 USING (i) GROUP BY fx.request_id, w1.unit),
w2 AS (SELECT bias, generate_subscripts(weights, 1) - 1 AS unit, CAST(unnest(weights) AS DOUBLE) AS w
       FROM (SELECT DISTINCT ON (layer, unit) * FROM dense_weights WHERE layer = 2)),
z AS (SELECT h.request_id, 1 / (1 + exp(-(sum(h.h * w2.w) + any_value(w2.bias)))) AS probability
      FROM h JOIN w2 USING (unit) GROUP BY h.request_id)
SELECT request_id, probability,
       CASE WHEN probability >= 0.5 THEN 'native' ELSE 'non-native' END AS predicted_label,
       greatest(probability, 1 - probability) AS confidence
FROM z
"""


STREAM_SCORE_REQUESTS_SQL = _score_requests_sql()
