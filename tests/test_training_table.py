"""The streamed table of training examples against SQL over the same rows, whatever the order they come in."""

import os

import pytest
from pyspark.sql import functions as F

from clipframe.sources.tables import read_table
from clipframe.streaming import examples
from tests.conftest import assert_same, local_scratch, tables_root

TABLES = ("manifest", "media", "encoder_frames")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_equals_the_sql_statement(spark, folder):
    tables = os.path.join(tables_root(), folder)
    assert_same(examples.stream_training_table(spark, tables), examples.TRAINING_TABLE_SQL, tables)


def _rows(table):
    return sorted((r.audio_url, r.path, r.language, r.label, tuple(round(x, 9) for x in r.embedding)) for r in table.collect())


def test_order_batches_restarts_and_repeats_change_nothing(spark, small_dir):
    """Files arrive in thirds, newest rows first, a third twice, with a restart after each."""
    tables, out = local_scratch(spark), local_scratch(spark)
    for step, part in enumerate((2, 0, 0, 1)):
        for name, time in zip(TABLES, ("received_at", "fetched_at", "encoded_at")):
            rows = read_table(spark, small_dir, name)
            day = F.datediff(time, F.lit("2025-01-01"))
            third = rows.where(F.least(F.floor(day / 180), F.lit(2)) == part)
            third.repartition(1 + step % 2).write.mode("append").parquet(f"{tables}/{name}.parquet")
        table = examples.stream_training_table(spark, tables, out, max_files=1)
    assert _rows(table) == _rows(examples.stream_training_table(spark, small_dir))
    assert _rows(examples.stream_training_table(spark, tables, out)) == _rows(table)  # nothing new


def test_clips_leave_the_table(spark):
    """Made-up clips: one loses its label, one its frames, one has a later failed fetch."""
    tables, out = local_scratch(spark), local_scratch(spark)

    def deliver(day: int, labels: dict, fetches: dict, frames: dict) -> list[str]:
        at = F.expr(f"TIMESTAMP_NTZ'2025-01-0{day}'")
        for name, rows, schema, more in (
            ("manifest", labels, "audio_url string, nativity_status string",
             {"dp_id": F.lit(1).cast("long"), "language": F.lit("Hindi_IN"), "received_at": at}),
            ("media", fetches, "audio_url string, http_status int",
             {"path": F.lit("p"), "content": F.lit(b"x"), "error": F.lit(None).cast("string"), "fetched_at": at}),
            ("encoder_frames", frames, "audio_url string, frames array<array<float>>", {"encoder": F.lit("e"), "encoded_at": at}),
        ):
            spark.createDataFrame(list(rows.items()), schema).withColumns(more).write.mode("append").parquet(f"{tables}/{name}.parquet")
        return sorted(r.audio_url for r in examples.stream_training_table(spark, tables, out).collect())

    clips = ["a", "b", "c"]
    assert deliver(1, dict.fromkeys(clips, "native"), dict.fromkeys(clips, 200), {"a": [[1.0]], "b": [[1.0]]}) == ["a", "b"]
    assert deliver(3, {"a": "unknown"}, {"c": 500}, {"b": [], "c": [[2.0]]}) == ["c"]
    assert deliver(2, {"a": "no"}, {}, {"b": [[3.0]]}) == ["c"]  # late, and older than what is known
    assert deliver(4, {"a": "no"}, {}, {}) == ["a", "c"]
