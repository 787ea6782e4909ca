"""Jobs over the stored text tables, each with the signature job(spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from clipframe.llm import bpe, context_tree, near_duplicates as shingle_groups, packing, periodic_runs, quality_rules, simhash, \
    source_audit, substring_dedup, toxicity, training_order, url_filter, vector_search
from clipframe.sources.tables import read_table

URL_RULES = (
    url_filter.HostRule("allow", "org", "/"),
    url_filter.HostRule("block", "example.org", "/es/"),
    url_filter.HostRule("block", "example.org", "/en/1"),
    url_filter.HostRule("allow", "com", "/fr/"),
    url_filter.HostRule("block", "com", "/de/"),
)

# Gambling, adult, medicine and advertising hosts, and pages without prose, wherever no rule decides.
BLOCKED_URLS = ("*casino**", "*poker**", "*betting**", "*porn**", "*xxx**", "*viagra**", "*pharmacy**", "*.ads.**", "*adserver**",
                "**/login**", "**/cart/**")


def id_part(parts: int, part: int) -> Column:
    """Whether a document falls into one of equal parts by the CRC-32 of its id's digits."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(parts)) == part


def good_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "labels").select("doc_id", (F.col("quality") == 1).alias("good"))


def toxic_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "labels").select("doc_id", F.col("toxic").alias("label"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document loses as a repeat of passages of 50 words, with a digest of the words it keeps."""
    kept = substring_dedup.remove_repeated_passages(read_table(spark, tables_dir, "documents"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), "[ \t-\r]+", " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def training_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token shards in training order and list their sequences."""
    return training_order.write_training_order(read_table(spark, tables_dir, "documents"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and verdict of every document, with cut-offs proven on the labelled ones."""
    return quality_rules.apply_quality_rules(read_table(spark, tables_dir, "documents"), good_labels(spark, tables_dir))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near duplicates that it belongs to."""
    groups = simhash.near_duplicate_groups(read_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the text decoded from them."""
    tokens = bpe.encode_texts(read_table(spark, tables_dir, "documents"), decoded=True)
    return tokens.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                         F.sha2("decoded", 256).alias("decoded_sha256"))


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of every document under a language model that a seventh of them is held out from."""
    return context_tree.score_texts(read_table(spark, tables_dir, "documents"), id_part(7, 2))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each document is toxic, by a model that a fifth of the labels is held out from."""
    return toxicity.score_toxicity(read_table(spark, tables_dir, "documents"), toxic_labels(spark, tables_dir),
                                   id_part(5, 0))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document's tokens in training sequences of 2,048 tokens."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"))


def nearest_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return vector_search.nearest_vectors(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each crawled page's URL is allowed, and by which rule."""
    return url_filter.judge_urls(read_table(spark, tables_dir, "pages"), URL_RULES, BLOCKED_URLS)


def run_digests(docs: DataFrame) -> DataFrame:
    """The longest run of every document (earliest, then shortest period on ties), with digests of
    all its runs and of the text without their repeats."""
    found = periodic_runs.collapse_runs(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length, (-r.start).alias("start"),
                                                                 (-r.period).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"), (-F.col("longest.period")).alias("period"),
        F.expr("-(1000 * longest.length div longest.period)").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far every source's words are from those of the other sources of its language, and its most
    telling words."""
    return source_audit.audit_sources(read_table(spark, tables_dir, "documents"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of every document whose runs of four words are at least 80% the same, and whether it stays."""
    return shingle_groups.near_duplicate_sets(read_table(spark, tables_dir, "documents"), words_per_shingle=4)
