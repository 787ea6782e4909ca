"""Words of many texts at once: splitting, hashing and bounded slices of Arrow batches.

A word is a run of characters other than the six ASCII white-space characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, functions as F

SLICE_BYTES = 4 << 20


def id_and_text(docs: DataFrame) -> DataFrame:
    """The columns doc_id, as a long, and text. They are cast only where their type differs: plain
    columns let Spark see that two joins shuffle the same rows."""
    kinds = dict(docs.dtypes)
    return docs.select(*(name if kinds[name] == kind else F.col(name).cast(kind).alias(name)
                         for name, kind in (("doc_id", "bigint"), ("text", "string"))))


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with about ``max_bytes`` of text, so that the arrays
    built from one run stay small. A longer text forms a run of its own."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        block = np.cumsum(sizes, dtype=np.int64) // max_bytes
        cuts = np.flatnonzero(np.diff(block)) + 1
        for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
            yield batch.slice(int(start), int(end - start))


def pack_texts(docs: DataFrame) -> DataFrame:
    """(doc_id, packed): texts compressed one by one, for plans that shuffle them."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=3).compress
        for part in slices(batches):
            texts = part.column("text").cast(pa.binary()).to_pylist()
            packed = [None if t is None else pack(t) for t in texts]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(packed, pa.binary())], ["doc_id", "packed"])

    return id_and_text(docs).mapInArrow(emit, "doc_id long, packed binary")


def unpack_texts(batches: Iterator[pa.RecordBatch], max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Rows of ``pack_texts`` with the column text in place of packed, in runs as ``slices`` gives them."""
    unpack = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        at = batch.schema.get_field_index("packed")
        texts, start, size = [], 0, 0
        for i, packed in enumerate(batch.column(at).to_pylist()):
            texts.append(None if packed is None else unpack(packed))
            size += len(texts[-1] or b"")
            if size >= max_bytes or i == batch.num_rows - 1:
                text = pa.array(texts, pa.binary()).cast(pa.string())
                yield batch.slice(start, i + 1 - start).set_column(at, "text", text)
                texts, start, size = [], i + 1, 0


class Words:
    """Words of several texts in order; text i has those from starts[i] to starts[i + 1]."""

    def __init__(self, words: pa.Array, starts: np.ndarray):
        self.words, self.starts = words, starts

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.starts)

    @cached_property
    def coded(self) -> pa.DictionaryArray:
        return self.words.dictionary_encode()

    @property
    def codes(self) -> np.ndarray:
        """Index of every word in ``distinct``."""
        return self.coded.indices.to_numpy()

    @property
    def distinct(self) -> pa.Array:
        return self.coded.dictionary

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.starts) - 1), self.counts)

    def room(self) -> np.ndarray:
        """Words from each word to the end of its text, itself included."""
        return np.repeat(self.starts[1:], self.counts) - np.arange(len(self.words))

    def hashes(self) -> np.ndarray:
        """64-bit hash of every word, taken eight bytes at a time over all words together."""
        n, (_, ends, data) = len(self.words), self.words.buffers()
        if not n:
            return np.empty(0, np.uint64)
        ends = np.frombuffer(ends, np.int32)[self.words.offset:self.words.offset + n + 1].astype(np.int64)
        at, left = ends[:-1] - ends[0], np.diff(ends)
        raw = np.append(np.frombuffer(data, np.uint8)[ends[0]:ends[-1]], np.zeros(8, np.uint8))
        eight = np.ndarray(len(raw) - 7, "<u8", raw, strides=(1,))  # the eight bytes from each place on
        out, live = left.astype(np.uint64), np.arange(n)
        while len(live):
            unused = np.maximum(8 - left, 0).astype(np.uint64) * np.uint64(8)
            out[live] = _mix(out[live], eight[at] << unused, 0)
            more = left > 8
            live, at, left = live[more], at[more] + 8, left[more] - 8
        return out


def split_words(texts: pa.Array) -> Words:
    """Split texts into words; a null text has none."""
    lists = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.fill_null(texts, "")))
    flat, starts = lists.flatten(), lists.offsets.to_numpy().astype(np.int64)
    starts = starts - starts[0]
    filled = pc.greater(pc.binary_length(flat), 0)
    if not pc.all(filled, min_count=0).as_py():  # an empty text gives one empty word
        keep = filled.to_numpy(zero_copy_only=False)
        starts = np.concatenate([[0], np.cumsum(keep)])[starts]
        flat = flat.filter(filled)
    return Words(flat, starts)


def _mix(left: np.ndarray, right: np.ndarray, salt: int) -> np.ndarray:
    out = left ^ (left >> np.uint64(31))
    out *= np.uint64(0x9E3779B97F4A7C15 + 2 * salt)
    out += right
    out ^= out >> np.uint64(29)
    out *= np.uint64(0xBF58476D1CE4E5B9)
    return out


def window_hashes(hashes: np.ndarray, width: int, salt: int = 0) -> np.ndarray:
    """Hash of every ``width`` consecutive values; element i covers hashes[i:i + width].

    Windows are put together from runs of 1, 2, 4, ... values, so the cost grows with the
    logarithm of the width. Different salts give independent hashes."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out, covered, run, size = None, 0, hashes, 1
    while covered < width:
        if width & size:
            part = run[covered:covered + n]
            out = _mix(np.full(n, salt, np.uint64), part, salt) if out is None else _mix(out, part, salt)
            covered += size
        if covered < width:
            run = _mix(run[:-size], run[size:], salt)
            size *= 2
    return out
