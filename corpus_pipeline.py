"""From raw documents to packed training sequences, stage by stage.

Every stage gets what the one before it kept, is written as a table, and is read again by the
next one. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from clipframe.llm import jobs, packing, quality_rules, simhash, substring_dedup, toxicity
from clipframe.session import scratch_path
from clipframe.sources.tables import read_table


def without(docs: DataFrame, verdicts: DataFrame, rejected: str) -> DataFrame:
    """``docs`` but those that the verdicts reject. Of rows that share a doc_id, none goes unless all are
    rejected; rows without doc_id stay."""
    gone = verdicts.groupBy("doc_id").agg(F.every(F.expr(rejected)).alias("gone")).where("gone").select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject; null and empty texts are scored like others."""
    scores = toxicity.score_toxicity(docs, jobs.toxic_labels(spark, sf_dir), held_out=F.lit(False))
    return without(docs, scores, "predicted = 1")


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules; null and empty texts have too few words."""
    return without(docs, quality_rules.apply_quality_rules(docs, jobs.good_labels(spark, sf_dir)), "NOT kept")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates; empty texts are one group."""
    return without(docs, simhash.near_duplicate_groups(docs), "doc_id <> component_id")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the long passages that an earlier one holds; a column n_chars follows the text.
    Rows that share a doc_id are cut each by its own text."""
    cut = substring_dedup.remove_repeated_passages(docs).where("n_removed > 0").dropDuplicates(["doc_id", "source_crc32"])
    joined = docs.join(cut, (docs["doc_id"] == cut["doc_id"]) & (F.crc32(docs["text"]) == cut["source_crc32"]), "left")
    new = {"text": cut["text"], "n_chars": F.char_length(cut["text"]).cast("long")}
    return joined.select(*[F.when(cut["n_removed"] > 0, new[c]).otherwise(docs[c]).alias(c) if c in new else docs[c]
                           for c in docs.columns])


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of all documents' tokens in training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed sequences."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
