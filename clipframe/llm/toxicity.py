"""Score texts for toxicity with boosted trees over a few dense features.

The features count insults, insults close to a second-person pronoun, capitals, exclamation and
question marks, and disguised words. Besides a short fixed list of insults, a lexicon of word
beginnings is learned from the labelled texts, so other languages and inflected forms are covered.
Isotonic regression on labels that the trees have not seen turns their output into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, functions as F

from clipframe.llm.words import id_and_text, slices, split_words
from clipframe.session import scratch_path

# Common English insults.
INSULTS = ("idiot", "stupid", "moron", "loser", "scum", "trash", "clown", "pathetic", "disgusting", "worthless",
           "dumb", "jerk", "bastard", "bitch", "imbecile", "retard", "vermin", "filth", "coward", "creep")
# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = ("you", "your", "yours", "yourself", "u", "ur", "du", "dich", "dir", "dein", "deine", "ihr", "euch",
                 "tu", "toi", "ton", "vous", "votre", "te", "ti", "usted", "ustedes", "vosotros")
NEARBY = 5  # words between an insult and a pronoun
FEATURES = ("insults", "insult_density", "learned_weight", "learned_density", "strong_terms", "at_reader",
            "capital_share", "mark_share", "disguised_share")
STRONG = 3.0  # log odds


def plain_words(words: pa.Array) -> pa.Array:
    """Lower-cased words without the punctuation around them."""
    return pc.utf8_lower(pc.replace_substring_regex(words, r"^[^\pL\pN]+|[^\pL\pN]+$", ""))


def learn_lexicon(labelled: DataFrame, letters: int = 5, size: int = 2000, min_docs: int = 4) -> dict[str, float]:
    """Word beginnings of up to so many ``letters`` that mark toxic texts, with their log odds, from (text, label).

    A beginning must occur in ``min_docs`` toxic texts and be at least e times as frequent there as
    in the others. The strongest ``size`` are kept."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            words = split_words(part.column("text"))
            coded = pc.utf8_slice_codeunits(plain_words(words.distinct), 0, letters).dictionary_encode()
            stem = coded.indices.to_numpy()[words.codes]
            pairs = np.unique(words.text_of_word() * len(coded.dictionary) + stem)
            text, stem = np.divmod(pairs, max(1, len(coded.dictionary)))
            toxic = part.column("label").to_numpy()[text] == 1
            count = lambda rows: pa.array(np.bincount(stem[rows], minlength=len(coded.dictionary)))
            yield pa.RecordBatch.from_arrays([coded.dictionary, count(toxic), count(~toxic)], ["stem", "toxic", "clean"])

    totals = labelled.agg(F.count_if(F.col("label") == 1).alias("toxic"), F.count_if(F.col("label") == 0).alias("clean")).first()
    odds = F.log((F.col("toxic") / max(1, totals["toxic"])) / ((F.col("clean") + 0.5) / (totals["clean"] + 1)))
    rows = labelled.mapInArrow(emit, "stem string, toxic long, clean long") \
        .groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")) \
        .where((F.col("toxic") >= min_docs) & (F.col("stem") != "")).withColumn("odds", odds).where("odds >= 1") \
        .orderBy(F.desc(F.col("odds") * F.log(F.col("toxic"))), "stem").limit(size).collect()
    return {r["stem"]: r["odds"] for r in rows}


def text_features(docs: DataFrame, lexicon: dict[str, float], letters: int = 5) -> DataFrame:
    """(doc_id, features): ``FEATURES`` of every text, by a lexicon of word beginnings of up to so many
    ``letters``; all are zero for null and empty texts."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, weight = pa.array(lexicon, pa.string()), np.array([*lexicon.values(), 0.0])
        for part in slices(batches):
            words = split_words(part.column("text"))
            plain, n_texts = plain_words(words.distinct), part.num_rows
            text = words.text_of_word()
            spread = lambda flags: np.asarray(flags)[words.codes]
            insult = spread(pc.is_in(plain, pa.array(INSULTS)))
            reader = spread(pc.is_in(plain, pa.array(SECOND_PERSON)))
            learned = spread(weight[pc.fill_null(pc.index_in(pc.utf8_slice_codeunits(plain, 0, letters), terms), -1).to_numpy()])
            disguised = spread(pc.match_substring_regex(plain, r"\pL[0-9@$*!]+\pL"))
            capitals = spread(pc.count_substring_regex(words.distinct, r"\p{Lu}"))
            marks = spread(pc.count_substring_regex(words.distinct, "[!?]"))
            lengths = spread(pc.utf8_length(words.distinct))
            # pronouns within a few words, before or after, in the same text
            seen = np.concatenate([[0], np.cumsum(reader)])
            at = np.arange(len(text))
            low = np.maximum(at - NEARBY, words.starts[text])
            high = np.minimum(at + NEARBY + 1, words.starts[text + 1])
            at_reader = (insult | (learned >= STRONG)) & (seen[high] > seen[low])
            total = lambda values: np.bincount(text, weights=values, minlength=n_texts)
            n, chars = np.maximum(words.counts, 1), np.maximum(total(lengths), 1)
            table = np.stack([total(insult), total(insult) / n, total(learned), total(learned) / n,
                              total(learned >= STRONG), total(at_reader), total(capitals) / chars,
                              total(marks) / chars, total(disguised) / n], axis=1)
            offsets = np.arange(n_texts + 1, dtype=np.int32) * len(FEATURES)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.ListArray.from_arrays(pa.array(offsets), pa.array(table.ravel()))],
                ["doc_id", "features"])

    return id_and_text(docs).mapInArrow(emit, "doc_id long, features array<double>")


def score_toxicity(docs: DataFrame, labels: DataFrame, held_out: Column, sample: int = 20_000,
                   letters: int = 5, lexicon_size: int = 2000) -> DataFrame:
    """Probability that a text is toxic.

    Reads ``doc_id`` and ``text`` of ``docs`` and (doc_id, label) of ``labels``; ``held_out`` is a
    condition on doc_id whose labels are never learned from. Learns from at most ``sample`` labelled
    texts, chosen by a hash of their id; a quarter of them calibrate. The lexicon learned from them holds
    the ``lexicon_size`` most telling word beginnings of up to ``letters`` letters. Returns doc_id, held_out, score
    and predicted (1 from a score of 0.5 on), one row per input row. Null and empty texts are scored
    like texts without insults. Labels other than 0 and 1 are ignored. Without both labels among those
    learned from, every text gets score 0."""
    spark = docs.sparkSession
    chosen = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("label").cast("double").alias("label")) \
        .where(~held_out & F.col("label").isin(0.0, 1.0)).dropDuplicates(["doc_id"]) \
        .orderBy(F.xxhash64("doc_id", F.lit("sample")), "doc_id").limit(sample)
    path = scratch_path(spark, "toxicity-labels")
    chosen.withColumn("calibrates", F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(4)) == 0).write.parquet(path)
    chosen = spark.read.parquet(path)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(chosen.where("not calibrates"), "doc_id")
    lexicon = learn_lexicon(texts.select("text", "label"), letters, lexicon_size)

    path = scratch_path(spark, "toxicity-features")
    text_features(docs, lexicon, letters).write.parquet(path)
    rows = spark.read.parquet(path).withColumn("features", array_to_vector("features"))
    known = rows.join(chosen, "doc_id").coalesce(4)
    fit, calibration = known.where("not calibrates"), known.where("calibrates")
    classes = lambda part: part.select("label").distinct().count()
    if classes(fit) < 2:
        scored = rows.withColumn("score", F.lit(0.0))
    else:
        trees = GBTClassifier(maxIter=20, maxDepth=3, seed=7).fit(fit)
        margin = lambda part: trees.transform(part).withColumn("margin", vector_to_array("probability")[1])
        scored = margin(rows)
        if classes(calibration) < 2:
            scored = scored.withColumn("score", F.col("margin"))
        else:
            steps = IsotonicRegression(featuresCol="margin", predictionCol="score").fit(margin(calibration))
            scored = steps.transform(scored.drop("prediction"))
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
