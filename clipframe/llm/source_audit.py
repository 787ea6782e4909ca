"""How far the sources of each language differ in the words they use, and by which words.

Shares of words are whole numbers in billionths, smoothed by one occurrence, so all arithmetic is
exact. The divergence of one source from another sums over all words of the language. Pairs of
sources are never listed word by word: in a block of words, each source walks through its own
words and, through an index from words to the sources that use them, adds to one total per
other source. Words that one or both sources lack have a fixed smoothed share; they enter
through counts of equal shares, and each word that both use corrects for that.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from clipframe.llm.words import slices, split_words
from clipframe.session import scratch_path

UNIT = 1_000_000_000
SLICE_BYTES = 8 << 20
BLOCK_ROWS = 400_000
# Letters of words: A-Z as a-z, a-z and everything beyond ASCII; all else parts words.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def letters_only(texts: pa.Array) -> pa.Array:
    """Texts with A-Z in lower case and a space for every other ASCII character that is no letter."""
    texts = texts.fill_null("")
    _, ends, data = texts.buffers()
    ends = np.frombuffer(ends, np.int32)[texts.offset:texts.offset + len(texts) + 1]
    data = bytes(memoryview(data)[ends[0]:ends[-1]]) if data else b""
    return pa.Array.from_buffers(pa.string(), len(texts),
                                 [None, pa.py_buffer(ends - ends[0]), pa.py_buffer(data.translate(LETTERS))])


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, n_docs): occurrences of every word and documents that hold it."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, max_bytes=SLICE_BYTES):
            words = split_words(letters_only(part.column("text")))
            size = max(len(words.distinct), 1)
            in_text, n = np.unique(words.text_of_word() * size + words.codes, return_counts=True)
            lang, source = (part.column(c).dictionary_encode() for c in ("lang", "source"))
            group = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
            keys, place, n_docs = np.unique(group[in_text // size] * size + in_text % size,
                                            return_inverse=True, return_counts=True)
            total = np.zeros(len(keys), np.int64)
            np.add.at(total, place, n)
            group, term = keys // size, keys % size
            yield pa.RecordBatch.from_arrays(
                [lang.dictionary.take(pa.array(group // len(source.dictionary))),
                 source.dictionary.take(pa.array(group % len(source.dictionary))),
                 words.distinct.take(pa.array(term)), pa.array(total), pa.array(n_docs)],
                ["lang", "source", "term", "n", "n_docs"])

    counts = docs.mapInArrow(emit, "lang string, source string, term string, n long, n_docs long")
    return counts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))


def smoothed_share(count: str | int, total: str) -> Column:
    """Share of a word in billionths, from 1 on; ``total`` counts all occurrences and one per word."""
    return F.expr(f"1 + (CAST({UNIT} AS DECIMAL(38, 0)) * (CAST({count} AS DECIMAL(20, 0)) + 1)) "
                  f"div CAST(greatest({total}, 1) AS DECIMAL(20, 0))")


def _gap(p, q):
    return (p - q) * (p - q) // q


def add_up_rows(source: np.ndarray, term: np.ndarray, share: np.ndarray, zero: np.ndarray) -> np.ndarray:
    """Divergence of every source (row) from every other (column), summed over the given words.

    Entries say which source has which word with what share; ``zero`` is the share that a source
    gives to words it lacks. Each word must occur in some entry."""
    order = np.argsort(term, kind="stable")
    source, term, share = source[order], term[order], share[order]
    n_terms = int(term.max(initial=-1)) + 1
    index = np.searchsorted(term, np.arange(n_terms + 1))  # the entries of each word
    by_source = np.argsort(source, kind="stable")
    rows = np.searchsorted(source[by_source], np.arange(len(zero) + 1))
    kinds, times = np.unique(np.stack([source, share]), axis=1, return_counts=True)
    peers, shares = kinds
    kind_rows = np.searchsorted(peers, np.arange(len(zero) + 1))
    out = np.empty((len(zero), len(zero)), np.int64)
    for me, lacking in enumerate(zero):
        both_lack = _gap(lacking, zero)
        totals = n_terms * both_lack
        np.add.at(totals, peers, times * (_gap(lacking, shares) - both_lack[peers]))
        for at in range(kind_rows[me], kind_rows[me + 1]):
            totals += times[at] * (_gap(shares[at], zero) - both_lack)
        own = by_source[rows[me]:rows[me + 1]]
        begin, count = index[term[own]], index[term[own] + 1] - index[term[own]]
        entry = np.repeat(begin - np.cumsum(count) + count, count) + np.arange(count.sum())
        peer, theirs, mine = source[entry], share[entry], np.repeat(share[own], count)
        np.add.at(totals, peer, _gap(mine, theirs) - _gap(mine, zero[peer]) - _gap(lacking, theirs) + both_lack[peer])
        out[me] = totals
    return out


def _divergence(block: pa.Table) -> pa.Table:
    """Partial divergences of one block of words; rows without a term name the language's sources."""
    block = block.combine_chunks()
    peers = block.filter(block["term"].is_null())
    entries = block.filter(block["term"].is_valid())
    names = peers["source"].combine_chunks()
    source = pa.compute.index_in(entries["source"], names).to_numpy().astype(np.int64)
    term = entries["term"].combine_chunks().dictionary_encode().indices.to_numpy().astype(np.int64)
    values = add_up_rows(source, term, entries["share"].to_numpy(), peers["share"].to_numpy())
    row, column = np.nonzero(~np.eye(len(names), dtype=bool))
    return pa.table({"lang": pa.repeat(block["lang"][0], len(row)), "source": names.take(pa.array(row)),
                     "item": names.take(pa.array(column)), "value": values[row, column]})


def audit_sources(docs: DataFrame, min_docs: int = 3, top_terms: int = 200) -> DataFrame:
    """Compare the sources of each language by the words found in at least ``min_docs`` of its documents.

    Reads ``text``, ``lang`` and ``source``, null as the empty string; returns lang, source, part,
    item, value and rank. Part ``pair`` has the divergence of a source from every other one of its
    language; part ``term`` the ``top_terms`` words that the source uses more than its language does,
    by their share of the divergence. Ties go to the smaller item. Sources without words are compared
    too; a language without kept words gives zeros. Every row counts as a document of its own."""
    spark = docs.sparkSession
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")))
    word = Window.partitionBy("lang", "term")
    path = scratch_path(spark, "term-counts")
    term_counts(docs).withColumn("in_docs", F.sum("n_docs").over(word)).withColumn("lang_n", F.sum("n").over(word)) \
        .withColumn("leads", F.col("source") == F.min("source").over(word)) \
        .where(F.col("in_docs") >= min_docs).select("lang", "source", "term", "n", "lang_n", "leads").write.parquet(path)
    counts = spark.read.parquet(path)

    by_source = docs.select("lang", "source").distinct().join(
        counts.groupBy("lang", "source").agg(F.sum("n").alias("n"), F.count("*").alias("rows"),
                                             F.count_if("leads").alias("terms")), ["lang", "source"], "left")
    lang = Window.partitionBy("lang")
    terms = F.coalesce(F.sum("terms").over(lang), F.lit(0))
    totals = by_source.select(
        "lang", "source", (F.coalesce("n", F.lit(0)) + terms).alias("total"),
        (F.coalesce(F.sum("n").over(lang), F.lit(0)) + terms).alias("lang_total"),
        F.greatest(F.lit(1), F.ceil(F.coalesce(F.sum("rows").over(lang), F.lit(0)) / BLOCK_ROWS)).alias("blocks"))

    shares = counts.join(totals, ["lang", "source"]).withColumn("share", smoothed_share("n", "total"))
    columns = ["lang", "source", "term", "share", "block"]
    entries = shares.withColumn("block", F.pmod(F.xxhash64("term"), "blocks")).select(columns)
    peers = totals.withColumn("term", F.lit(None).cast("string")).withColumn("share", smoothed_share(0, "total")) \
        .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).select(columns)
    pairs = entries.union(peers).groupBy("lang", "block") \
        .applyInArrow(_divergence, "lang string, source string, item string, value long") \
        .groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    gaps = shares.withColumn("usual", smoothed_share("lang_n", "lang_total")).where("share > usual") \
        .select("lang", "source", F.col("term").alias("item"),
                F.expr("(share - usual) * (share - usual) div usual").alias("value"))
    best = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    order = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.withColumn("part", F.lit("pair")).withColumn("rank", best).select(order).union(
        gaps.withColumn("part", F.lit("term")).withColumn("rank", best).where(F.col("rank") <= top_terms).select(order))
