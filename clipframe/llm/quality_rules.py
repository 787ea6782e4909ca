"""Quality rules whose cut-offs come with a guarantee against rejecting good documents.

Each rule rejects documents whose measure reaches a cut-off. Cut-offs are chosen per stratum
from documents labelled good or bad. Going from the most lenient cut-off to stricter ones, each
is tested with an exact binomial bound on the share of good documents that it would reject;
the last one that passes is used. A fixed order of tests needs no correction among cut-offs,
and the error level is divided among all rules and strata. Where too few labels exist to prove
a cut-off safe, the rule rejects nothing.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from clipframe.llm.words import Words, slices, split_words, window_hashes
from clipframe.session import scratch_path

SPACES, SYMBOLS = b" \t\n\v\f\r", b"#*$%&|<>"
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
MARKS = b"!?"
REPEAT_WINDOW = 8
# Measures that rules apply to, each a share from 0 to 1: the higher, the worse.
RULES = ("symbol_share", "capital_share", "mark_share", "dup_line_share", "repeat_share")
CUTOFF_STEPS = 100

MEASURES_SCHEMA = ("doc_id long, stratum string, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                   "n_repeat_words long, " + ", ".join(f"{r} double" for r in RULES))


def repeated_words(words: Words, width: int = REPEAT_WINDOW) -> np.ndarray:
    """Words per text that lie in a window of ``width`` words found twice or more in that text."""
    hashes = window_hashes(words.hashes(), width)
    text = words.text_of_word()
    start = np.flatnonzero(words.room()[:len(hashes)] >= width)
    order = start[np.lexsort((hashes[start], text[start]))]
    same = (hashes[order[1:]] == hashes[order[:-1]]) & (text[order[1:]] == text[order[:-1]])
    twice = np.zeros(len(order), bool)
    twice[1:] |= same
    twice[:-1] |= same
    edge = np.zeros(len(text) + 1, np.int32)
    edge[order[twice]] += 1
    np.subtract.at(edge, order[twice] + width, 1)
    return np.bincount(text[np.cumsum(edge[:-1]) > 0], minlength=len(words.counts))


def _without(text: bytes, chars: bytes) -> int:
    """Bytes of the text that are among ``chars``."""
    return len(text) - len(text.translate(None, chars))


def _repeated_lines(text: bytes) -> tuple[int, int]:
    """Lines with a word that equal an earlier line, and all lines with a word."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines)), len(lines)


def quality_measures(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Counts and shares that describe a text's quality, one row per input row; a null text has
    no words. Shares of empty texts are zero. A null stratum becomes the empty string."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            texts = part.column("text").fill_null("")
            words = split_words(texts)
            raw = texts.cast(pa.binary()).to_pylist()
            count = lambda chars: np.fromiter((_without(t, chars) for t in raw), np.int64, len(raw))
            lines = np.array([_repeated_lines(t) for t in raw], np.int64).reshape(-1, 2)
            word_chars = pc.utf8_length(texts).to_numpy() - count(SPACES)
            symbols, repeats = count(SYMBOLS), repeated_words(words)
            share = lambda part_of, whole: part_of / np.maximum(whole, 1)
            columns = [words.counts, word_chars, symbols, lines[:, 0], repeats, share(symbols, word_chars),
                       share(count(CAPITALS), word_chars), share(count(MARKS), word_chars),
                       share(lines[:, 0], lines[:, 1]), share(repeats, words.counts)]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("stratum"), *map(pa.array, columns)],
                                             [f.split()[0] for f in MEASURES_SCHEMA.split(", ")])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                       F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum")) \
        .mapInArrow(emit, MEASURES_SCHEMA)


def binomial_cdf(k: int, n: int, p: float) -> float:
    """Probability of at most k successes in n independent trials."""
    if k >= n:
        return 1.0
    terms = [math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1)
             + i * math.log(p) + (n - i) * math.log1p(-p) for i in range(k + 1)]
    top = max(terms)
    return min(1.0, math.exp(top) * math.fsum(math.exp(t - top) for t in terms))


def safe_cutoff(good: list[int], bad: list[int], max_rejected: float, error: float) -> float | None:
    """Strictest proven cut-off of one rule in one stratum, or None.

    ``good`` and ``bad`` count labelled documents by measure in ``CUTOFF_STEPS`` equal steps, the
    last count holding those at 1. A cut-off passes if seeing so few good documents at or above it
    would have a probability of at most ``error`` were their true share ``max_rejected``."""
    total, rejected, gained, best = sum(good), 0, 0, None
    for step in range(len(good) - 1, 0, -1):
        rejected += good[step]
        gained += bad[step]
        if not total or binomial_cdf(rejected, total, max_rejected) > error:
            break
        if bad[step]:
            best = step / CUTOFF_STEPS
    return best


def fit_cutoffs(measures: DataFrame, labels: DataFrame, max_rejected: float = 0.02,
                error: float = 0.05) -> dict[str, dict[str, float]]:
    """Cut-offs by stratum and rule from ``labels`` (doc_id, good).

    With a chance of at least 1 - ``error`` no stratum loses more than ``max_rejected`` of its
    good documents to all rules together. All labelled rows are counted in Spark; only the counts
    per stratum, rule and step reach the driver. Rows without a label are left out."""
    steps = F.array(*[F.struct(F.lit(r).alias("rule"), F.floor(F.least(F.col(r), F.lit(1.0)) * CUTOFF_STEPS)
                               .cast("int").alias("step")) for r in RULES])
    counts = (measures.join(labels.where("good is not null").select("doc_id", "good"), "doc_id")
              .select("stratum", "good", F.explode(steps).alias("s"))
              .groupBy("stratum", "good", "s.rule", "s.step").count().collect())
    found: Counter = Counter({(r["stratum"], r["rule"], bool(r["good"]), r["step"]): r["count"] for r in counts})
    strata = sorted({key[0] for key in found})
    cutoffs: dict[str, dict[str, float]] = {}
    for stratum in strata:
        for rule in RULES:
            good, bad = ([found[stratum, rule, kind, s] for s in range(CUTOFF_STEPS + 1)] for kind in (True, False))
            cut = safe_cutoff(good, bad, max_rejected / len(RULES), error / (len(RULES) * len(strata)))
            if cut is not None:
                cutoffs.setdefault(stratum, {})[rule] = cut
    return cutoffs


def apply_quality_rules(docs: DataFrame, labels: DataFrame, stratum: str = "lang", min_words: int = 20,
                        max_repeat_percent: int = 30, max_rejected: float = 0.02, error: float = 0.05) -> DataFrame:
    """Decide which documents to keep.

    Reads ``doc_id``, ``text`` and the ``stratum`` column of ``docs``, and (doc_id, good) of
    ``labels``. Returns the counts of ``quality_measures`` with base_failed, kept and failed_rules,
    one row per input row. base_failed marks texts of fewer than ``min_words`` words or with more
    than ``max_repeat_percent`` percent of their words in repeated windows; so null and empty texts
    always fail. The other documents are kept unless a measure reaches its stratum's proven
    cut-off. A null stratum is a stratum of its own; a repeated doc_id in ``labels`` counts once
    per row."""
    spark = docs.sparkSession
    path = scratch_path(spark, "quality-measures")
    quality_measures(docs, stratum).write.parquet(path)
    measures = spark.read.parquet(path)
    cutoffs = fit_cutoffs(measures, labels, max_rejected, error)
    failed = F.array_compact(F.array(F.lit(None).cast("string"), *[
        F.when((F.col("stratum") == group) & (F.col(rule) >= cut), F.lit(rule))
        for group, rules in cutoffs.items() for rule, cut in rules.items()]))
    base_failed = (F.col("n_words") < min_words) | \
        (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    return measures.withColumn("base_failed", base_failed).withColumn("failed_rules", failed) \
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0)) \
        .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                "base_failed", "kept", "failed_rules")
