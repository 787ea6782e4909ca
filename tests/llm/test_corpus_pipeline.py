"""Stages of the corpus pipeline on made-up rows: odd texts, shared ids, clashing columns, no rows."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from tests.conftest import tables_root

from .conftest import prose

ROWS = "doc_id long, text string, lang string, source string, n_chars long, new_text string, gone int"


@pytest.fixture(scope="module")
def tables():
    return os.path.join(tables_root(), "odd")


def table(spark, texts):
    rows = [(i, t, "en", "s", None if t is None else len(t), "mine", 7) for i, t in texts]
    return spark.createDataFrame(rows, ROWS).repartition(3)


def left(stage, spark, docs, tables):
    out = stage(spark, docs, tables)
    assert out.columns == docs.columns and dict(out.dtypes) == dict(docs.dtypes)
    rows = out.collect()
    assert all(r.new_text == "mine" and r.gone == 7 and r.n_chars == (None if r.text is None else len(r.text)) for r in rows)
    return sorted(((r.doc_id, r.text) for r in rows), key=str)


def test_copies_go_and_what_shares_their_id_stays(spark, tables):
    one, other = prose(71, 90), prose(72, 90)
    docs = table(spark, [(1, one), (2, one), (3, one), (3, other), (None, one), (4, None), (5, "")])
    got = left(pipeline.drop_near_duplicates, spark, docs, tables)
    assert got == sorted([(1, one), (3, one), (3, other), (None, one), (4, None)], key=str)


def test_passages_are_cut_from_their_own_text(spark, tables):
    shared, own = prose(73, 60), prose(74, 80)
    docs = table(spark, [(1, shared), (2, shared + " end"), (2, own), (2, own), (None, shared), (4, None), (5, "")])
    got = left(pipeline.cut_repeated_passages, spark, docs, tables)
    assert got == sorted([(1, shared), (2, "end"), (2, own), (2, own), (None, shared), (4, None), (5, "")], key=str)


def test_short_texts_are_of_low_quality(spark, tables):
    good = prose(75, 300)
    docs = table(spark, [(1, good), (2, "too short"), (3, "too short"), (3, good), (4, None), (5, ""), (None, "short")])
    assert left(pipeline.drop_low_quality, spark, docs, tables) == sorted([(1, good), (3, "too short"), (3, good), (None, "short")], key=str)


def test_toxic_documents_go(spark, sf_dir):
    """By the tables' own labels, of which there are few: most toxic documents go, nearly all others stay."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    toxic = {r.doc_id: r.toxic for r in spark.read.parquet(f"{sf_dir}/labels.parquet").collect()}
    kept = {r.doc_id for r in pipeline.drop_toxic(spark, docs, sf_dir).select("doc_id").collect()}
    known = [(i in kept, toxic[i]) for i in {r.doc_id for r in docs.select("doc_id").collect()} if toxic.get(i) in (0, 1)]
    bad = [k for k, t in known if t == 1]
    assert bad and sum(bad) < 0.4 * len(bad)
    assert sum(k for k, t in known if t == 0) > 0.95 * (len(known) - len(bad))


@pytest.mark.parametrize("name, stage", pipeline.STAGES, ids=[s[0] for s in pipeline.STAGES])
def test_stages_take_no_rows(spark, tables, name, stage):
    assert stage(spark, table(spark, [(1, "x")]).where(F.lit(False)), tables).count() == 0
