"""Sketches of shingle sets: registers that agree more often the more two sets have in common.

Each register keeps the smallest of the values that its own hash function gives to a set's
elements, as an exponential variable rounded to a power of ``BASE``. Registers of a union are the
larger ones of both sets. How often one set's register is above, below or equal to the other's
has a known likelihood for every similarity.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clipframe.llm.words import split_words, window_hashes

REGISTERS = 128
BASE = 1.001
RATE = 20.0
TOP = 65_535
_random = np.random.default_rng(20)
FACTORS = _random.integers(0, 1 << 63, REGISTERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
OFFSETS = _random.integers(0, 1 << 63, REGISTERS, dtype=np.uint64) * np.uint64(2)
HASHES_AT_ONCE = 1 << 15


@dataclass
class ShingleSets:
    """Distinct shingles of several texts; text i has those from starts[i] to starts[i + 1], sorted."""

    shingles: np.ndarray
    starts: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.starts)


def shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """64-bit hashes of the distinct runs of ``width`` words, A-Z in lower case. A text of fewer
    words has all of them as its one shingle; a text without words has none."""
    words = split_words(pc.ascii_lower(texts))
    hashes = words.hashes()
    runs = window_hashes(hashes, width)
    sets = []
    for begin, count in zip(words.starts.tolist(), words.counts.tolist()):
        if count >= width:
            sets.append(np.unique(runs[begin:begin + count - width + 1]))
        else:
            sets.append(window_hashes(hashes[begin:begin + count], count, count) if count else hashes[:0])
    return ShingleSets(np.concatenate(sets or [hashes]), np.cumsum([0, *map(len, sets)]))


def set_digests(sets: ShingleSets) -> list[bytes]:
    """16 bytes that are equal for equal sets only."""
    data = np.ascontiguousarray(sets.shingles)
    return [blake2b(data[a:b], digest_size=16).digest() for a, b in zip(sets.starts[:-1], sets.starts[1:])]


def sketch(sets: ShingleSets) -> np.ndarray:
    """Registers of every set, one row each; empty sets have zeros."""
    least = np.full((len(sets.sizes), REGISTERS), np.iinfo(np.uint64).max)
    full = np.flatnonzero(sets.sizes)
    begins = sets.starts[:-1][full]
    cut = np.searchsorted(begins, np.arange(0, len(sets.shingles), HASHES_AT_ONCE))
    buffer = np.empty(0, np.uint64)
    for first, last in zip(cut, [*cut[1:], len(begins)]):
        if first == last:
            continue
        begin, end = begins[first], begins[last] if last < len(begins) else len(sets.shingles)
        part, at = sets.shingles[begin:end], begins[first:last] - begin
        if len(buffer) < len(part):
            buffer = np.empty(len(part), np.uint64)
        mixed = buffer[:len(part)]
        for register in range(REGISTERS):
            np.multiply(part, FACTORS[register], out=mixed)
            np.add(mixed, OFFSETS[register], out=mixed)
            least[full[first:last], register] = np.minimum.reduceat(mixed, at)
    value = -np.log1p(-(least.astype(float) + 0.5) / 2.0 ** 64 * (1 - 1e-16)) / RATE
    with np.errstate(divide="ignore", invalid="ignore"):
        registers = np.clip(np.floor(1 - np.log(value) / math.log(BASE)), 0, TOP)
    registers[sets.sizes == 0] = 0
    return registers.astype(np.uint16)


def _step(x: np.ndarray) -> np.ndarray:
    """Chance that a register of one set is above the other's, where x is the share of the union's
    elements that only the first set has."""
    return -np.log1p(-x * (BASE - 1) / BASE) / math.log(BASE)


def log_likelihood(above: np.ndarray, below: np.ndarray, a: int, b: np.ndarray, similarity: float) -> np.ndarray:
    """Of a similarity, given how many registers of the first set are above and below the second's
    and the sizes a and b of both sets."""
    total = a + b
    only_a, only_b = (np.maximum((x - y * similarity) / total, 1e-12) for x, y in ((a, b), (b, a)))
    up, down = _step(only_a), _step(only_b)
    return above * np.log(up) + below * np.log(down) + (REGISTERS - above - below) * np.log(np.maximum(1 - up - down, 1e-12))


def may_reach(mine: np.ndarray, others: np.ndarray, size: int, sizes: np.ndarray, least: float,
              slack: float = 20.0) -> np.ndarray:
    """Whether each of the other sets can have a similarity of ``least`` or more with the first: their
    sizes allow it, and no lower similarity is likelier by more than a factor of e to the power of ``slack``."""
    above, below = (mine > others).sum(axis=1), (mine < others).sum(axis=1)
    # the likelihood has one peak: if that lies higher, so does the value at ``least`` above all lower ones
    wanted, *lower = (log_likelihood(above, below, size, sizes, s) for s in (least, *np.arange(0, least - 0.05, 0.1)))
    return (np.minimum(size, sizes) >= least * np.maximum(size, sizes) - 1e-9) & (wanted >= np.max(lower, axis=0) - slack)
