"""Remove long passages that an earlier document already holds.

Hashing every window of every text to find repeats would move one row per word. Instead,
short anchor windows are hashed only where a word's position modulo a period falls into a
difference cover. Whatever the offset between two copies of a passage, some anchor inside it
sits at a cover position in both, so every long match shares an anchor. Only around shared
anchors are the full windows compared, and each window is traced to the smallest document id
that holds it.

Rows that meet the same anchor or window within a slice of texts are settled there. Of these only one
asks the other tasks, so however common a passage is, its rows don't gather in one task.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from clipframe.llm.words import Words, id_and_text, pack_texts, slices, split_words, unpack_texts, window_hashes

# Perfect difference sets: every difference modulo the period occurs between two members.
DIFFERENCE_COVERS = {31: (1, 5, 11, 24, 25, 27), 13: (0, 1, 3, 9), 7: (0, 1, 3), 3: (0, 1), 1: (0,)}

WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def cover_period(min_words: int) -> int:
    """Largest period that leaves anchors of at least a third of the passage."""
    return max(p for p in DIFFERENCE_COVERS if p == 1 or 3 * (p - 1) <= 2 * min_words)


def _anchors(words: Words, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Index of the first word and hash of every anchor window."""
    period = cover_period(min_words)
    width = min_words - period + 1
    hashes = window_hashes(words.hashes(), width)
    at_cover = np.zeros(period, bool)
    at_cover[list(DIFFERENCE_COVERS[period])] = True
    position = np.arange(len(hashes)) - np.repeat(words.starts[:-1], words.counts)[:len(hashes)]
    first = np.flatnonzero(at_cover[position % period] & (words.room()[:len(hashes)] >= width))
    return first, hashes[first]


def _groups(keys: np.ndarray, *more: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order that puts equal keys together, and the start of every group in it. Rows also need to agree in
    ``more``; if two keys collide, a group may fall apart."""
    order = np.argsort(keys, kind="stable")
    new = np.ones(len(order), bool)
    new[1:] = np.any([x[order[1:]] != x[order[:-1]] for x in (keys, *more)], axis=0)
    return order, np.flatnonzero(new)


def anchor_hashes(docs: DataFrame, min_words: int) -> DataFrame:
    """(doc_id, anchor, mark): the distinct anchor hashes of every text. Anchors that several texts of a
    slice share have a positive mark; one row of each anchor and slice has mark 0."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            words = split_words(part.column("text"))
            first, anchor = _anchors(words, min_words)
            text = words.text_of_word()[first]
            order, starts = _groups(anchor)
            text, anchor = text[order], anchor[order]  # by anchor, then text
            new = np.ones(len(text), bool)
            new[1:] = (text[1:] != text[:-1]) | (anchor[1:] != anchor[:-1])
            asks = np.zeros(len(text), bool)
            asks[starts] = True
            several = np.repeat(np.add.reduceat(new, starts) > 1 if len(starts) else new, np.diff(np.append(starts, len(text))))
            known = np.flatnonzero(new & several)
            rows = np.concatenate([np.flatnonzero(asks), known])
            mark = np.concatenate([np.zeros(len(starts), np.int32), 1 + text[known].astype(np.int32)])
            yield pa.RecordBatch.from_arrays([part.column("doc_id").take(pa.array(text[rows])),
                                              pa.array(anchor[rows].view(np.int64)), pa.array(mark)], ["doc_id", "anchor", "mark"])

    return docs.mapInArrow(emit, "doc_id long, anchor long, mark int")


def passage_windows(docs: DataFrame, min_words: int) -> DataFrame:
    """(doc_id, start, high, low, mark): a 96-bit hash of each window of ``min_words`` words that contains
    one of the row's shared anchors. The mark is positive if a smaller doc_id of the slice has the window
    too, else 0."""
    period = cover_period(min_words)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in unpack_texts(batches):
            words = split_words(part.column("text"))
            first, anchor = _anchors(words, min_words)
            shared = part.column("anchors").flatten().to_numpy().view(np.uint64)
            first = first[np.isin(anchor, shared)]
            begins = np.repeat(words.starts[:-1], words.counts)
            # windows start at most period - 1 words before an anchor that they contain
            edge = np.zeros(len(words.words) + 1, np.int32)
            np.add.at(edge, np.maximum(first - period + 1, begins[first]), 1)
            np.add.at(edge, first + 1, -1)
            start = np.flatnonzero((np.cumsum(edge[:-1]) > 0) & (words.room() >= min_words))
            hashes = words.hashes()
            text = words.text_of_word()[start]
            doc = part.column("doc_id").to_numpy()[text]
            high = window_hashes(hashes, min_words, 1)[start]
            low = _low_hashes(hashes, min_words)[start]
            order, groups = _groups(high, low)
            least = np.minimum.reduceat(doc[order], groups) if len(groups) else doc
            later = doc[order] > np.repeat(least, np.diff(np.append(groups, len(order))))
            mark = np.zeros(len(start), np.int32)
            mark[order[later]] = 1 + text[order[later]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc), pa.array((start - begins[start]).astype(np.int32)), pa.array(high.view(np.int64)),
                 pa.array(low.view(np.int32)), pa.array(mark)], ["doc_id", "start", "high", "low", "mark"])

    return docs.mapInArrow(emit, "doc_id long, start int, high long, low int, mark int")


def _low_hashes(hashes: np.ndarray, min_words: int) -> np.ndarray:
    return (window_hashes(hashes, min_words, 2) >> np.uint64(32)).astype(np.uint32)


def cut_windows(text: bytes, starts: np.ndarray, min_words: int) -> tuple[bytes, int, int]:
    """Text without the words in windows beginning at ``starts``, its word count, and how many
    were removed. Each removed run goes with the white space after it."""
    spans = np.array([m.span() for m in WORD.finditer(text)], np.int64).reshape(-1, 2)
    edge = np.zeros(len(spans) + min_words + 1, np.int32)
    starts = starts[starts < len(spans)]
    np.add.at(edge, starts, 1)
    np.add.at(edge, starts + min_words, -1)
    gone = np.cumsum(edge)[:len(spans)] > 0
    turns = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
    kept, at = [], 0
    for begin, end in turns.reshape(-1, 2):
        kept.append(text[at:spans[begin, 0]])
        at = spans[end, 0] if end < len(spans) else len(text)
    kept.append(text[at:])
    return b"".join(kept), len(spans), int(gone.sum())


def _cut(min_words: int):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in unpack_texts(batches):
            texts, found = part.column("text"), part.column("found")
            words = split_words(texts)
            removed = np.zeros(len(words.counts), np.int64)
            raw = texts.cast(pa.binary()).to_pylist()
            checks = [None if t is None else zlib.crc32(t) for t in raw]
            hit = np.flatnonzero(found.is_valid().to_numpy(zero_copy_only=False))
            low = _low_hashes(words.hashes(), min_words) if len(hit) else None
            for i in hit:
                if raw[i] is None:
                    continue
                start, hashed = np.divmod(found[int(i)].values.to_numpy(), 1 << 32)
                inside = start <= words.counts[i] - min_words
                start, hashed = start[inside], hashed[inside]
                # windows of another text under the same doc_id don't fit here
                start = start[low[words.starts[i] + start] == hashed]
                raw[i], _, removed[i] = cut_windows(raw[i], start, min_words)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(raw, pa.binary()).cast(pa.string()), pa.array(words.counts), pa.array(removed),
                 pa.array(checks, pa.int64())], ["doc_id", "text", "n_words", "n_removed", "source_crc32"])

    return emit


def remove_repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Cut every passage of ``min_words`` or more words that a document with a smaller id holds too.

    Reads ``doc_id`` and ``text``; returns doc_id, text (what is left, white space kept),
    n_words (before the cut), n_removed and source_crc32 (of the text as it was), one row per input row.
    Windows are judged on the input, so a passage survives in exactly the smallest document that has it.
    A null text has no words and stays null; an empty text stays empty; shorter texts are never cut. A row
    without doc_id is returned whole and removes nothing elsewhere. Rows that share a doc_id are judged by
    their own texts and cut nothing from each other."""
    docs = id_and_text(docs)
    # both joins below move the same rows in the same way, so the texts are shuffled once
    named = docs.where(F.col("doc_id").isNotNull())
    holders = F.count("*").over(Window.partitionBy("anchor", "mark"))
    shared_by_doc = (anchor_hashes(named, min_words).withColumn("holders", holders).where("mark > 0 OR holders > 1")
                     .groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors")))
    packed = pack_texts(named).where(F.col("doc_id").isNotNull())
    first = F.min("doc_id").over(Window.partitionBy("high", "low", "mark"))
    repeated = (passage_windows(packed.join(shared_by_doc, "doc_id"), min_words).withColumn("first", first)
                .where("mark > 0 OR doc_id > first")
                .groupBy("doc_id").agg(F.collect_set(F.expr("(CAST(start AS BIGINT) << 32) | (low & 4294967295L)")).alias("found")))
    unnamed = pack_texts(docs.where(F.col("doc_id").isNull())).withColumn("found", F.lit(None).cast("array<bigint>"))
    return packed.join(repeated, "doc_id", "left").unionByName(unnamed).mapInArrow(
        _cut(min_words), "doc_id long, text string, n_words long, n_removed long, source_crc32 long")
