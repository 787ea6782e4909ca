"""Stretches of text that repeat themselves word for word: menus, loops, stuck generators.

A run is a longest stretch of words in which every word equals the one a period before it. For
each period, words are compared with those a period later at a grid of places so spaced that
every run covers one; summed over all periods this takes n log n comparisons. Where two words
agree, longest common extensions in both directions give the run's ends at once.

Extensions come from suffixes at difference-cover places only. From any two places a few words
on, both meet the cover; there the order of the sorted suffixes and a range minimum over their
common prefixes tell how far they agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from clipframe.llm.substring_dedup import DIFFERENCE_COVERS
from clipframe.llm.words import Words, id_and_text, slices, split_words, window_hashes

BLOCK = 31
COVER = np.array(DIFFERENCE_COVERS[BLOCK])
# Words from places with remainders (a, b) to the next ones that both lie in the cover.
SHIFT = np.array([[next(t for t in range(BLOCK) if {(a + t) % BLOCK, (b + t) % BLOCK} <= set(COVER.tolist()))
                   for b in range(BLOCK)] for a in range(BLOCK)])
NO_WORD = -1
PAIRS_AT_ONCE = 1 << 19
SLICE_BYTES = 2 << 20

RUN_TYPE = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


class CommonExtensions:
    """Number of equal words from two places of one text on.

    ``codes`` holds the words of several texts as numbers, each text followed by ``NO_WORD``;
    ``text`` tells which text a place belongs to."""

    def __init__(self, codes: np.ndarray, text: np.ndarray):
        self.codes = np.concatenate([codes, np.full(2 * BLOCK, NO_WORD, codes.dtype)])
        self.slot = np.zeros(BLOCK, np.int64)
        self.slot[COVER] = np.arange(len(COVER))
        places = (np.arange(len(codes) // BLOCK + 1)[:, None] * BLOCK + COVER).ravel()
        places = places[places < len(codes)]
        blocks = window_hashes(self.codes.astype(np.uint64), BLOCK)[places]
        self._sort(blocks ^ (text[places].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))

    def _sort(self, blocks: np.ndarray) -> None:
        """Rank the suffixes that start with these blocks, doubling the blocks compared each time,
        and prepare range minima of the blocks that neighbours share."""
        n, here = len(blocks), np.arange(len(blocks))
        rank = np.unique(blocks, return_inverse=True)[1].astype(np.int64)
        ranks = []
        while n and rank.max() + 1 < n:
            ranks.append(np.append(rank, -1))
            later = ranks[-1][np.minimum(here + (len(COVER) << len(ranks) - 1), n)]
            rank = np.unique(rank * (n + 1) + later + 1, return_inverse=True)[1].astype(np.int64)
        self.rank = rank
        order = np.empty(n, np.int64)
        order[rank] = here
        a, b, shared = order[:-1], order[1:], np.zeros(max(n - 1, 0), np.int64)
        for level in range(len(ranks) - 1, -1, -1):
            same = ranks[level][a] == ranks[level][b]
            shared += same * (1 << level)
            a, b = (np.minimum(x + same * (len(COVER) << level), n) for x in (a, b))
        minima = [shared]
        while (width := 1 << len(minima)) < n:
            last = minima[-1]
            minima.append(np.append(np.minimum(last[:-width // 2], last[width // 2:]), last[-width // 2:]))
        self.minima = np.stack(minima)

    def _compare(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Equal words from a and b on, counted one by one up to ``most``."""
        out, live, t = np.zeros(len(a), np.int64), np.flatnonzero(most > 0), 0
        while len(live):
            live = live[self.codes[a[live] + t] == self.codes[b[live] + t]]
            t += 1
            out[live] = t
            live = live[most[live] > t]
        return out

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For places a and b, different ones of the same text."""
        shift = SHIFT[a % BLOCK, b % BLOCK]
        out = self._compare(a, b, shift)
        live = np.flatnonzero(out == shift)
        a, b, shift = a[live], b[live], shift[live]
        low, high = (self.rank[x // BLOCK * len(COVER) + self.slot[x % BLOCK]] for x in (a + shift, b + shift))
        low, high = np.minimum(low, high), np.maximum(low, high)
        level = np.frexp((high - low).astype(float))[1] - 1
        blocks = np.minimum(self.minima[level, low], self.minima[level, high - (1 << level)])
        known = shift + blocks * BLOCK
        out[live] = known + self._compare(a + known, b + known, np.full(len(a), BLOCK))
        return out


def find_runs(words: Words, min_length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, start, length and period of every run of at least two periods and ``min_length``
    words, ordered by text, start and period."""
    counts = words.counts
    before = np.arange(len(counts)) + 1  # separators ahead of each text
    codes = np.full(len(words.words) + len(counts) + 1, NO_WORD, np.int32)
    text = np.repeat(np.arange(-1, len(counts)), np.append(1, counts + 1))
    codes[np.arange(len(words.words)) + np.repeat(before, counts)] = words.codes
    ahead, behind, n = None, None, len(codes)
    found = np.empty((0, 3), np.int64)  # start, end, period

    def extended(place: np.ndarray, period: np.ndarray) -> np.ndarray:
        """Runs around pairs of equal words, each once with its smallest period."""
        nonlocal ahead, behind
        if ahead is None:
            ahead, behind = CommonExtensions(codes, text), CommonExtensions(codes[::-1], text[::-1])
        right = ahead(place, place + period)
        left = behind(n - place, n - place - period)
        long = left + right >= np.maximum(period, min_length - period)
        start, end = (place - left)[long], (place + period + right)[long]
        rows = np.concatenate([found, np.stack([start, end, period[long]], axis=1)])
        rows = rows[np.lexsort((rows[:, 2], rows[:, 1], rows[:, 0]))]
        new = np.ones(len(rows), bool)
        new[1:] = (rows[1:, :2] != rows[:-1, :2]).any(axis=1)
        return rows[new]

    places, periods, waiting = [], [], 0
    for period in range(1, int(counts.max(initial=0)) // 2 + 1):
        step = max(period, min_length - period)
        place = np.flatnonzero(codes[:-period:step] == codes[period::step]) * step
        place = place[text[place] == text[place + period]]
        places.append(place)
        periods.append(np.full(len(place), period))
        waiting += len(place)
        if waiting > PAIRS_AT_ONCE:
            found = extended(np.concatenate(places), np.concatenate(periods))
            places, periods, waiting = [], [], 0
    if waiting:
        found = extended(np.concatenate(places), np.concatenate(periods))
    start, end, period = found.T
    owner = text[start]
    order = np.lexsort((period, start))
    first = words.starts[:-1] + before
    return owner[order], (start - first[owner])[order], (end - start)[order], period[order]


def collapse_runs(docs: DataFrame, min_length: int = 12) -> DataFrame:
    """Find every run of at least two periods and ``min_length`` words, and keep only its first period.

    Reads ``doc_id`` and ``text``; returns doc_id, n_words, runs (start and length in words,
    period; ordered by start, then period) and text, the words that no run repeats joined by
    single spaces, one row per input row. Null and empty texts have no runs and give an empty
    text. Rows are judged alone, so repeated ids and repeated rows change nothing."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, max_bytes=SLICE_BYTES):
            words = split_words(part.column("text"))
            text, start, length, period = find_runs(words, min_length)
            edge = np.zeros(len(words.words) + 1, np.int64)
            np.add.at(edge, words.starts[text] + start + period, 1)
            np.add.at(edge, words.starts[text] + start + length, -1)
            keep = np.cumsum(edge[:-1]) == 0
            kept_before = np.append(0, np.cumsum(keep))[words.starts].astype(np.int32)
            kept = pa.ListArray.from_arrays(pa.array(kept_before), words.words.filter(pa.array(keep)))
            runs = pa.StructArray.from_arrays([pa.array(x) for x in (start, length, period)], fields=list(RUN_TYPE))
            ends = np.searchsorted(text, np.arange(len(words.counts) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(words.counts), pa.ListArray.from_arrays(pa.array(ends), runs),
                 pc.binary_join(kept, " ")], ["doc_id", "n_words", "runs", "text"])

    return id_and_text(docs).mapInArrow(
        emit, "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, text string")
