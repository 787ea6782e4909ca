"""Split jobs: seeded order, per-language quotas, train/test tables and vocabulary."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from clipframe.operators import splits as ops
from clipframe.operators.clips import keep_available as attach_paths
from clipframe.operators.clips import current_clips, ingest_manifest, labelled_clips
from clipframe.operators.vocabulary import encode_language, fit_vocabulary
from clipframe.plans.clips import LABELLED_CLIPS_SQL, SUCCESSFUL_PATHS_SQL
from clipframe.session import save, scratch_path
from clipframe.sources.manifest import write_and_read
from clipframe.sources.tables import read_table


def _clips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labelled_clips(read_table(spark, tables_dir, "manifest"))


def _available(spark: SparkSession, tables_dir: str) -> DataFrame:
    media = read_table(spark, tables_dir, "media")
    return attach_paths(_clips(spark, tables_dir), media)


def shuffle_clips(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    return ops.shuffle_order(_clips(spark, tables_dir), seed=seed).select("audio_url", "position")


def split_quotas(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.split_quotas(_clips(spark, tables_dir))


def fair_split(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Per-language split of current labelled clips, checked to be a partition of them and
    stored as a table."""
    clips = _clips(spark, tables_dir)
    split = ops.fair_split(clips).select("audio_url", "language", "label", "split")
    stored = write_and_read(spark, split, out_path or scratch_path(spark, "fair_split"))
    check = ops.check_partition(clips, stored).first()
    if check["missing"] or check["extra"] or check["repeated"] or check["bad_split_values"]:
        raise AssertionError(f"split is not a partition of the clips: {check.asDict()}")
    return stored


def fair_split_available(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The split counted over clips that are labelled and fetched successfully."""
    return ops.fair_split(_available(spark, tables_dir)).select(
        "audio_url", "path", "language", "label", "split")


def head_clips(spark: SparkSession, tables_dir: str, n: int = 15) -> DataFrame:
    split = ops.fair_split(_clips(spark, tables_dir))
    return ops.head_clips(split, n).select("position", "audio_url", "language", "label")


def balanced_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.balanced_split(_clips(spark, tables_dir)).select("audio_url", "language", "label", "split")


def undersample(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.undersample(_clips(spark, tables_dir)).select("audio_url", "language", "label")


def stratified_split(spark: SparkSession, tables_dir: str, test_fraction: float = 0.5) -> DataFrame:
    return ops.stratified_split(_clips(spark, tables_dir), test_fraction=test_fraction).select(
        "audio_url", "label", "split")


def split_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.split_summary(ops.fair_split(_clips(spark, tables_dir)))


def language_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    split = ops.fair_split(_clips(spark, tables_dir))
    return fit_vocabulary(split.filter(F.col("split") == "train"))


def encode_language_job(spark: SparkSession, tables_dir: str,
                        observation: Observation | None = None) -> DataFrame:
    """Language ids for labelled clips; clips whose language is null or unseen in
    training are rejected and counted as ``rejected_language``."""
    clips = _clips(spark, tables_dir)
    vocab = fit_vocabulary(ops.fair_split(clips).filter(F.col("split") == "train"))
    encoded, _rejected = encode_language(clips, vocab,
                                         observation or Observation("encode_language"))
    return encoded.select("audio_url", "language", "lang_id", "label")


def prepare_split_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The stored training table: available labelled clips with cache path, language id and
    split, written partitioned by split next to its language vocabulary.

    The leaking id goes first; rows with unknown labels are set aside in a quarantine table."""
    out = out_dir or scratch_path(spark, "split_table")
    raw = ingest_manifest(read_table(spark, tables_dir, "manifest"))
    current = current_clips(raw)
    save(current.filter(F.col("label").isNull()).write, f"{out}/quarantine")
    clips = current.filter(F.col("label").isNotNull())
    available = attach_paths(clips, read_table(spark, tables_dir, "media"))
    split = write_and_read(spark, ops.fair_split(available), f"{out}/split")
    vocab = write_and_read(spark, fit_vocabulary(split.filter(F.col("split") == "train")),
                           f"{out}/vocabulary")
    table = split.join(vocab, "language", "left").select(
        "audio_url", "path", "language", "lang_id", "label", "split")
    return write_and_read(spark, table, f"{out}/table", partition_by=["split"]).select(
        "audio_url", "path", "language", "lang_id", "label", "split")


# --- SQL statements of the same results -------------------------------------------------

def _split_sql(clips_sql: str, extra_cols: str = "") -> str:
    """Fair split of a clip query: first min(n, ceil(T/4)) per language and class."""
    return f"""
WITH c AS ({clips_sql}),
q AS (SELECT language, label, count(*) AS n,
             sum(count(*)) OVER (PARTITION BY language) AS total FROM c GROUP BY language, label),
r AS (SELECT c.*, row_number() OVER (PARTITION BY language, label
        ORDER BY md5('42:' || audio_url), audio_url) AS rn FROM c)
SELECT r.audio_url{extra_cols}, r.language, r.label,
       CASE WHEN r.rn <= least(q.n, CAST(ceil(0.25 * q.total) AS BIGINT)) THEN 'train' ELSE 'test' END
         AS split
FROM r JOIN q ON r.language IS NOT DISTINCT FROM q.language AND r.label = q.label
"""


FAIR_SPLIT_SQL = _split_sql(LABELLED_CLIPS_SQL)

AVAILABLE_CLIPS_SQL = f"""
SELECT c.audio_url, p.path, c.language, c.label
FROM ({LABELLED_CLIPS_SQL}) c JOIN ({SUCCESSFUL_PATHS_SQL}) p USING (audio_url)
"""

FAIR_SPLIT_AVAILABLE_SQL = _split_sql(AVAILABLE_CLIPS_SQL, ", r.path")

SHUFFLE_CLIPS_SQL = f"""
SELECT audio_url, row_number() OVER (ORDER BY md5('42:' || audio_url), audio_url) AS position
FROM ({LABELLED_CLIPS_SQL})
"""

SPLIT_QUOTAS_SQL = f"""
SELECT language, label, total, n, k, least(n, k) AS train_quota FROM (
  SELECT language, label, count(*) AS n, sum(count(*)) OVER (PARTITION BY language) AS total,
         CAST(ceil(0.25 * sum(count(*)) OVER (PARTITION BY language)) AS BIGINT) AS k
  FROM ({LABELLED_CLIPS_SQL}) GROUP BY language, label)
"""

HEAD_CLIPS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY md5('42:' || audio_url), audio_url) AS INTEGER) AS position,
       audio_url, language, label
FROM ({FAIR_SPLIT_SQL}) WHERE split = 'test'
ORDER BY md5('42:' || audio_url), audio_url LIMIT 15
"""

BALANCED_SPLIT_SQL = f"""
WITH c AS ({LABELLED_CLIPS_SQL}),
s AS (SELECT language, label, count(*) AS n FROM c GROUP BY language, label),
g AS (SELECT language, sum(n) AS total, CASE WHEN count(*) < 2 THEN 0 ELSE min(n) END AS m
      FROM s GROUP BY language),
q AS (SELECT s.language, s.label,
        least(s.n, CASE WHEN g.m < 0.25 * g.total THEN g.m ELSE CAST(floor(0.25 * g.total) AS BIGINT) END)
          AS quota
      FROM s JOIN g ON s.language IS NOT DISTINCT FROM g.language),
r AS (SELECT c.*, row_number() OVER (PARTITION BY language, label
        ORDER BY md5('42:' || audio_url), audio_url) AS rn FROM c)
SELECT r.audio_url, r.language, r.label, CASE WHEN r.rn <= q.quota THEN 'train' ELSE 'test' END AS split
FROM r JOIN q ON r.language IS NOT DISTINCT FROM q.language AND r.label = q.label
"""

UNDERSAMPLE_SQL = f"""
WITH c AS ({LABELLED_CLIPS_SQL}),
s AS (SELECT language, label, count(*) AS n,
             sum(count(*)) OVER (PARTITION BY language) - count(*) AS other
      FROM c GROUP BY language, label),
q AS (SELECT language, label,
        CASE WHEN n > other OR (n = other AND label = 1) THEN CAST(floor(0.25 * n) AS BIGINT)
             WHEN n < 0.25 * other THEN n
             ELSE CAST(floor(0.25 * n) AS BIGINT) END AS quota FROM s),
r AS (SELECT c.*, row_number() OVER (PARTITION BY language, label
        ORDER BY md5('42:' || audio_url), audio_url) AS rn FROM c)
SELECT r.audio_url, r.language, r.label
FROM r JOIN q ON r.language IS NOT DISTINCT FROM q.language AND r.label = q.label
WHERE r.rn <= q.quota
"""

STRATIFIED_SPLIT_SQL = f"""
WITH c AS ({LABELLED_CLIPS_SQL}),
r AS (SELECT audio_url, label,
        row_number() OVER (PARTITION BY label ORDER BY md5('42:' || audio_url), audio_url) AS rn,
        count(*) OVER (PARTITION BY label) AS n FROM c)
SELECT audio_url, label, CASE WHEN rn <= CAST(floor(0.5 * n) AS BIGINT) THEN 'train' ELSE 'test' END AS split
FROM r
"""

SPLIT_SUMMARY_SQL = f"""
SELECT split, count(*) AS rows, count_if(label = 1) AS native, count_if(label = 0) AS non_native,
       count(DISTINCT language) + max(CASE WHEN language IS NULL THEN 1 ELSE 0 END) AS languages
FROM ({FAIR_SPLIT_SQL}) GROUP BY split
"""

LANGUAGE_VOCABULARY_SQL = f"""
SELECT language, CAST(row_number() OVER (ORDER BY language) - 1 AS INTEGER) AS lang_id
FROM (SELECT DISTINCT language FROM ({FAIR_SPLIT_SQL}) WHERE split = 'train' AND language IS NOT NULL)
"""

ENCODE_LANGUAGE_SQL = f"""
SELECT c.audio_url, c.language, v.lang_id, c.label
FROM ({LABELLED_CLIPS_SQL}) c JOIN ({LANGUAGE_VOCABULARY_SQL}) v ON c.language = v.language
"""

PREPARE_SPLIT_TABLE_SQL = f"""
SELECT s.audio_url, s.path, s.language, v.lang_id, s.label, s.split
FROM ({FAIR_SPLIT_AVAILABLE_SQL}) s
LEFT JOIN (SELECT language, CAST(row_number() OVER (ORDER BY language) - 1 AS INTEGER) AS lang_id
           FROM (SELECT DISTINCT language FROM ({FAIR_SPLIT_AVAILABLE_SQL})
                 WHERE split = 'train' AND language IS NOT NULL)) v
  ON s.language = v.language
"""
