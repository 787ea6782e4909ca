"""Operational reports: the inference request backlog and feature coverage per language."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipframe.functions.media import fetch_succeeded, sniff_format
from clipframe.operators import frames as fr
from clipframe.functions.scores import predicted_class
from clipframe.functions.urls import DEFAULT_SHARE_HOST, resolved_url
from clipframe.operators import metrics as m
from clipframe.functions.times import newest_first
from clipframe.operators.clips import current_rows, keep_available, labelled_clips, successful_paths
from clipframe.plans.clips import CURRENT_ROWS_SQL, KEEP_AVAILABLE_SQL, LABELLED_CLIPS_SQL, SUCCESSFUL_PATHS_SQL
from clipframe.sources.tables import read_table
from clipframe.streaming.jobs import STREAM_REQUEST_TRIAGE_SQL, triage_requests


def request_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inference requests per day and triage status: how many are ready and how many wait on
    a language vector, fetched audio or encoder output."""
    triaged = triage_requests(read_table(spark, tables_dir, "clip_requests"),
                              read_table(spark, tables_dir, "language_vectors"),
                              read_table(spark, tables_dir, "media"),
                              read_table(spark, tables_dir, "encoder_frames"))
    return (triaged.groupBy(F.to_date("requested_at").alias("day"), "status")
            .agg(F.count(F.lit(1)).alias("requests")))


def label_review_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Available clips whose current label at least one training run contradicts, for annotators to recheck.

    Each run counts once per clip, with its latest score. Scores are added up per path before the join."""
    scored = read_table(spark, tables_dir, "scored_clips") \
        .where(F.col("confidence_score").isNotNull() & ~F.isnan("confidence_score"))
    latest = scored.groupBy("run_id", "audio_path").agg(
        F.min(F.struct(newest_first(scored, "scored_at").alias("age"), F.col("confidence_score").alias("score"))).alias("best"))
    by_path = latest.select(F.col("audio_path").alias("path"), "best.score").groupBy("path").agg(
        F.count("*").alias("runs"), F.count_if(predicted_class("score") == 1).alias("native"),
        F.avg("score").alias("mean_score"))
    clips = keep_available(labelled_clips(read_table(spark, tables_dir, "manifest")), read_table(spark, tables_dir, "media"))
    against = F.when(F.col("label") == 1, F.col("runs") - F.col("native")).otherwise(F.col("native"))
    return clips.join(by_path, "path").withColumn("against", against).where("against > 0") \
        .select("audio_url", "language", "label", "runs", "against", "mean_score")


def feature_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per language of labelled current clips: how many have a successful fetch, WAV bytes
    behind its latest success, encoder frames, and a language vector."""
    media = read_table(spark, tables_dir, "media")
    clips = labelled_clips(read_table(spark, tables_dir, "manifest"))
    ok = media.filter(fetch_succeeded(media.columns))
    fetched = (ok.select("audio_url", newest_first(ok, "fetched_at").alias("__t"), "path",
                         (sniff_format("content") == "wav").alias("wav"))
               .groupBy("audio_url")
               .agg(F.min(F.struct(F.col("__t"), F.col("path"), F.col("wav"))).alias("__b"))
               .select("audio_url", F.col("__b.wav").alias("wav")))
    framed = fr.latest_values(read_table(spark, tables_dir, "encoder_frames"),
                              {"has_frames": F.size("frames") > 0})
    vectors = read_table(spark, tables_dir, "language_vectors").select(
        "language", F.lit(True).alias("has_vector"))
    d = (clips.join(fetched, "audio_url", "left").join(framed, "audio_url", "left")
         .join(vectors, "language", "left"))
    return d.groupBy("language").agg(
        F.count(F.lit(1)).alias("clips"),
        F.count_if(F.col("wav").isNotNull()).alias("fetched"),
        F.count_if(F.col("wav")).alias("wav"),
        F.count_if(F.col("has_frames")).alias("with_frames"),
        F.count_if(F.col("has_vector")).alias("with_vector"))


# Failures worth retrying: timeouts, dropped connections, name lookups and server-side
# HTTP errors; client errors such as 404 and unsupported share links are final.
RETRYABLE_ERROR = r"(?i)(timeout|timed out|reset|refused|resolution|temporar|HTTP 5[0-9][0-9])"


def fetch_retry_plan(spark: SparkSession, tables_dir: str, host: str = DEFAULT_SHARE_HOST) -> DataFrame:
    """Manifest links with no successful fetch whose latest attempt failed in a way worth
    retrying, with the attempt count and the direct link to retry."""
    from clipframe.plans.media import latest_fetch_state
    media = read_table(spark, tables_dir, "media")
    links = read_table(spark, tables_dir, "manifest").select("audio_url").distinct()
    state = latest_fetch_state(media).join(links, "audio_url", "left_semi")
    retry = state.filter(~F.col("ok") & F.col("last_error").rlike(RETRYABLE_ERROR))
    return retry.select("audio_url", resolved_url("audio_url", host).alias("resolved_url"), "attempts",
                        "last_fetched_at", "last_error")


def accuracy_by_delivery_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run, language and month in which the clip's current manifest row was delivered:
    test clips, accuracy and mean native probability, to see whether newer deliveries score
    differently. Scored clips are tied to links through their cache path."""
    v = m.usable_rows(read_table(spark, tables_dir, "scored_clips"))
    paths = successful_paths(read_table(spark, tables_dir, "media"))
    months = current_rows(read_table(spark, tables_dir, "manifest")).select(
        "audio_url", F.format_string("%04d-%02d", F.year("received_at"), F.month("received_at")).alias("month"))
    by_path = paths.join(months, "audio_url").select("path", "month")
    d = v.join(by_path, v.audio_path == by_path.path, "left").drop("path")
    return (d.groupBy("run_id", "language", "month")
            .agg(F.count(F.lit(1)).alias("clips"),
                 F.avg((predicted_class("confidence_score") == F.col("label")).cast("double")).alias("accuracy"),
                 F.avg("confidence_score").alias("mean_score")))


# --- SQL statements of the same results -------------------------------------------------

REQUEST_BACKLOG_SQL = f"""
SELECT CAST(r.requested_at AS DATE) AS day, t.status, count(*) AS requests
FROM ({STREAM_REQUEST_TRIAGE_SQL}) t JOIN clip_requests r USING (request_id)
GROUP BY ALL
"""

LABEL_REVIEW_QUEUE_SQL = f"""
WITH latest AS (
  SELECT audio_path, confidence_score AS score FROM scored_clips
  WHERE confidence_score IS NOT NULL AND NOT isnan(confidence_score)
  QUALIFY row_number() OVER (PARTITION BY run_id, audio_path ORDER BY scored_at DESC, confidence_score) = 1)
SELECT c.audio_url, c.language, c.label, count(*) AS runs,
       count_if((score >= 0.5) <> (c.label = 1)) AS against, avg(score) AS mean_score
FROM ({KEEP_AVAILABLE_SQL}) c JOIN latest ON c.path = latest.audio_path
GROUP BY c.audio_url, c.language, c.label HAVING against > 0
"""

FEATURE_COVERAGE_SQL = f"""
WITH c AS ({LABELLED_CLIPS_SQL}),
ok AS (SELECT audio_url,
              substr(hex(content), 1, 8) = '52494646' AND substr(hex(content), 17, 8) = '57415645' AS wav
       FROM (SELECT *, row_number() OVER (PARTITION BY audio_url ORDER BY fetched_at DESC, path) AS rn
             FROM media WHERE error IS NULL AND content IS NOT NULL AND octet_length(content) > 0
               AND (http_status IS NULL OR http_status BETWEEN 200 AND 299)) WHERE rn = 1),
f AS (SELECT audio_url, len(frames) > 0 AS has_frames FROM (
        SELECT *, row_number() OVER (PARTITION BY audio_url ORDER BY encoded_at DESC, encoder) AS rn
        FROM encoder_frames) WHERE rn = 1)
SELECT c.language, count(*) AS clips, count(ok.wav) AS fetched, count_if(coalesce(ok.wav, false)) AS wav,
       count_if(coalesce(f.has_frames, false)) AS with_frames,
       count_if(coalesce(c.language IN (SELECT language FROM language_vectors), false)) AS with_vector
FROM c LEFT JOIN ok USING (audio_url) LEFT JOIN f USING (audio_url)
GROUP BY c.language
"""

FETCH_RETRY_PLAN_SQL = r"""
WITH a AS (SELECT audio_url, count(*) AS attempts, max(fetched_at) AS last_fetched_at,
                  bool_or(error IS NULL AND content IS NOT NULL AND octet_length(content) > 0
                          AND (http_status IS NULL OR http_status BETWEEN 200 AND 299)) AS ok
           FROM media GROUP BY audio_url),
e AS (SELECT audio_url, error FROM (SELECT audio_url, error, row_number() OVER (PARTITION BY audio_url
        ORDER BY fetched_at DESC, error ASC NULLS FIRST) AS rn FROM media) WHERE rn = 1)
SELECT a.audio_url,
  CASE WHEN NOT contains(a.audio_url, 'drive.filedrop.example') THEN a.audio_url
       WHEN (CASE WHEN contains(a.audio_url, 'id=') THEN regexp_extract(a.audio_url, 'id=([^&#]*)', 1)
                  WHEN contains(a.audio_url, '/file/d/') THEN regexp_extract(a.audio_url, '/file/d/([^/?&#]*)', 1)
                  ELSE '' END) <> ''
         THEN 'https://drive.filedrop.example/uc?id=' ||
              (CASE WHEN contains(a.audio_url, 'id=') THEN regexp_extract(a.audio_url, 'id=([^&#]*)', 1)
                    ELSE regexp_extract(a.audio_url, '/file/d/([^/?&#]*)', 1) END) END AS resolved_url,
  a.attempts, a.last_fetched_at, e.error AS last_error
FROM a JOIN e USING (audio_url)
WHERE a.audio_url IN (SELECT audio_url FROM manifest) AND NOT a.ok
  AND regexp_matches(e.error, '(?i)(timeout|timed out|reset|refused|resolution|temporar|HTTP 5[0-9][0-9])')
"""

ACCURACY_BY_DELIVERY_MONTH_SQL = f"""
WITH v AS (SELECT * FROM (SELECT DISTINCT * FROM scored_clips)
           WHERE confidence_score IS NOT NULL AND NOT isnan(confidence_score)),
p AS (SELECT s.path, strftime(c.received_at, '%Y-%m') AS month
      FROM ({SUCCESSFUL_PATHS_SQL}) s JOIN ({CURRENT_ROWS_SQL}) c USING (audio_url))
SELECT v.run_id, v.language, p.month, count(*) AS clips,
       avg(CASE WHEN (CASE WHEN v.confidence_score >= 0.5 THEN 1 ELSE 0 END) = v.label THEN 1.0 ELSE 0.0 END)
         AS accuracy,
       avg(v.confidence_score) AS mean_score
FROM v LEFT JOIN p ON v.audio_path = p.path
GROUP BY v.run_id, v.language, p.month
"""
