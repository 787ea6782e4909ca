"""The table of training examples, kept current while its three sources arrive as streams.

Deliveries of labels, fetches and encoder output are one stream of partial facts per link. Its keyed
state holds the best fact of each kind so far: a minimum, so arrival order, batching and repeats don't
matter, and no fact is too late. After every batch the links it touched are written out, those that
don't make an example any more as removals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clipframe.functions.labels import parse_label
from clipframe.functions.media import fetch_succeeded
from clipframe.functions.times import newest_first
from clipframe.operators.clips import manifest_order
from clipframe.operators.frames import mean_pool_l2
from clipframe.session import attempt_id, scratch_path
from clipframe.sources.manifest import latest_version
from clipframe.streaming.jobs import latest_attempts, read_stream, run_until_caught_up, write_attempt

COLUMNS = ("audio_url", "path", "language", "label", "embedding")


def _facts(rows: DataFrame, kind: str, order: list[Column], values: list[Column]) -> DataFrame:
    """(audio_url, kind): each row as one comparable value, the better the smaller."""
    ranked = [c.alias(f"o{i}") for i, c in enumerate(order)]
    return rows.select("audio_url", F.struct(*ranked, *values).alias(kind))


def example_facts(manifest: DataFrame, media: DataFrame, encoder_frames: DataFrame) -> DataFrame:
    """All three sources as rows of (audio_url, labelled, fetched, encoded), each with one of the three."""
    labelled = _facts(manifest, "labelled", manifest_order(manifest),
                      [F.col("language"), parse_label("nativity_status").alias("label")])
    ok = media.where(fetch_succeeded(media.columns))
    fetched = _facts(ok, "fetched", [newest_first(ok, "fetched_at"), F.col("path").isNull()], [F.col("path")])
    encoded = _facts(encoder_frames, "encoded", [newest_first(encoder_frames, "encoded_at"), F.col("encoder")],
                     [mean_pool_l2("frames").alias("embedding")])
    return labelled.unionByName(fetched, allowMissingColumns=True).unionByName(encoded, allowMissingColumns=True)


def current_examples(facts: DataFrame) -> DataFrame:
    """One row per link with its example, and ``complete``: whether it is one (a fetch succeeded, the
    label is known and the latest encoder output has frames)."""
    best = facts.groupBy("audio_url").agg(*[F.min(k).alias(k) for k in ("labelled", "fetched", "encoded")])
    complete = F.col("fetched").isNotNull() & F.col("labelled.label").isNotNull() & F.col("encoded.embedding").isNotNull()
    return best.select("audio_url", "fetched.path", "labelled.language", "labelled.label", "encoded.embedding",
                       complete.alias("complete"))


def _latest_change(changes: DataFrame) -> DataFrame:
    """Every link's row of its last batch."""
    rows = changes.groupBy("audio_url").agg(F.max_by(F.struct("complete", *COLUMNS[1:]), "batch").alias("row"))
    return rows.select("audio_url", "row.*")


def update_examples(spark: SparkSession, out: str) -> DataFrame | None:
    """Fold the changes since the last version of the stored table into a new version, by ``audio_url``,
    and return the table; None before any batch.

    A version is named after the last batch it holds, so a run that was cut short is made up for by the
    next one, and reading never goes back to the first batch."""
    table, changes = f"{out}/table", latest_attempts(spark, f"{out}/changes")
    last = latest_version(spark, table)
    read = lambda version, attempt: spark.read.parquet(f"{table}/version={version}/attempt={attempt}")
    if changes is None:
        return None
    through = changes.agg(F.max("batch")).first()[0]
    if through is None or (last and last[0] >= through):
        return read(*last) if last else None
    new = changes
    if last:
        new = changes.where(F.col("batch") > last[0]).select("audio_url", *COLUMNS[1:], "complete", "batch").unionByName(
            read(*last).withColumns({"complete": F.lit(True), "batch": F.lit(last[0])}))
    attempt = attempt_id()
    _latest_change(new).where("complete").select(*COLUMNS).write.parquet(f"{table}/version={through}/attempt={attempt}")
    return read(through, attempt)


def stream_training_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                          max_files: int | None = None) -> DataFrame:
    """Take in what has arrived in ``manifest``, ``media`` and ``encoder_frames`` and return the table of
    training examples: audio_url, path, language, label and pooled embedding.

    Run again with the same ``out_dir`` to continue: the checkpoint knows which files were read and holds
    the state, and a batch replayed after a failure only adds another attempt of itself."""
    out = out_dir or scratch_path(spark, "training-table")
    manifest, media, frames = (read_stream(spark, tables_dir, t, max_files) for t in ("manifest", "media", "encoder_frames"))
    run_until_caught_up(
        current_examples(example_facts(manifest, media, frames)).writeStream.outputMode("update")
        .option("checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True)
        .foreachBatch(lambda batch, n: write_attempt(batch, f"{out}/changes", n)).start())
    table = update_examples(spark, out)
    if table is None:  # nothing has arrived yet
        return spark.createDataFrame([], "audio_url string, path string, language string, label int, embedding array<double>")
    return table


# --- SQL statement of the same result -----------------------------------------------------

TRAINING_TABLE_SQL = """
WITH m AS (SELECT *, row_number() OVER (PARTITION BY audio_url
             ORDER BY received_at DESC, nativity_status NULLS LAST, language NULLS LAST, dp_id NULLS LAST) AS rn FROM manifest),
l AS (SELECT audio_url, language,
        CASE WHEN s IN ('native', 'native speaker', 'n', 'yes', '1') THEN 1
             WHEN s IN ('non-native', 'non native', 'non_native', 'nn', 'no', '0') THEN 0 END AS label
      FROM (SELECT *, lower(regexp_replace(nativity_status, '^\\s+|\\s+$', '', 'g')) AS s FROM m WHERE rn = 1)),
f AS (SELECT audio_url, path, row_number() OVER (PARTITION BY audio_url ORDER BY fetched_at DESC, path NULLS LAST) AS rn
      FROM media WHERE error IS NULL AND octet_length(content) > 0 AND (http_status IS NULL OR http_status BETWEEN 200 AND 299)),
e AS (SELECT *, row_number() OVER (PARTITION BY audio_url ORDER BY encoded_at DESC, encoder) AS rn FROM encoder_frames),
v AS (SELECT audio_url, i, avg(frame[i]) AS x
      FROM (SELECT audio_url, unnest(CAST(frames AS DOUBLE[][])) AS frame FROM e WHERE rn = 1), range(1, 17) r(i)
      GROUP BY audio_url, i),
p AS (SELECT audio_url, list(x ORDER BY i) AS mean, sqrt(sum(x * x)) + 1e-9 AS norm FROM v GROUP BY audio_url)
SELECT audio_url, path, language, label, list_transform(mean, lambda x: x / norm) AS embedding
FROM l JOIN f USING (audio_url) JOIN p USING (audio_url) WHERE label IS NOT NULL AND f.rn = 1
"""
