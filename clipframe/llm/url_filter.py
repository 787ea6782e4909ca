"""Judge URLs by wildcard rules, all matched in one pass over each URL.

Every character of every rule is one bit of a multiword state. Reading a character of the URL
shifts all states at once and masks them by what each rule allows there, so the work per
character doesn't depend on how many rules are still alive. URLs are processed side by side.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from clipframe.llm.words import slices

class HostRule(NamedTuple):
    """Verdict on a host, its subdomains and every path that starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def glob(self) -> str:
        return f"*.{self.name}**"


class GlobAutomaton:
    """Shift-And automaton of globs over ``.host/path``: ``**`` stands for any characters, ``*``
    for any but a slash. A glob must cover the whole text."""

    def __init__(self, globs: Sequence[str]):
        literals: list[int | None] = []  # byte read to enter a state; None: where a glob starts
        gaps: list[str] = []  # wildcard that follows the state
        self.last = []
        for glob in globs:
            literals.append(None)
            gaps.append("")
            for part in glob.replace("**", "\0").encode():
                if part in b"\0*":
                    gaps[-1] = "**" if part == 0 or gaps[-1] == "**" else "*"
                else:
                    literals.append(part)
                    gaps.append("")
            self.last.append(len(literals) - 1)
        n_words = len(literals) // 64 + 1
        bit = lambda states: self._pack(states, n_words)
        self.start = bit([c is None for c in literals])
        self.enter = np.array([bit([c == byte for c in literals]) for byte in range(256)])
        self.stay = np.array([bit([g == "**" or g == "*" and byte != ord("/") for g in gaps]) for byte in range(256)])

    @staticmethod
    def _pack(states: list[bool], n_words: int) -> np.ndarray:
        padded = np.zeros(64 * n_words, bool)
        padded[:len(states)] = states
        return np.packbits(padded, bitorder="little").view("<u8").astype(np.uint64)

    def match(self, texts: Sequence[bytes]) -> np.ndarray:
        """Boolean matrix: text by glob."""
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        order = np.argsort(-sizes, kind="stable")
        chars = np.frombuffer(b"".join(texts), np.uint8)
        at = (np.cumsum(sizes) - sizes)[order]
        state = np.tile(self.start, (len(texts), 1))
        left = np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)), side="left")
        for step, alive in enumerate(left):
            now, char = state[:alive], chars[at[:alive] + step]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:alive] = (moved & self.enter[char]) | (now & self.stay[char])
        out = np.empty((len(texts), len(self.last)), bool)
        for i, last in enumerate(self.last):
            out[order, i] = (state[:, last // 64] >> np.uint64(last % 64)) & np.uint64(1)
        return out


def url_host(url: Column) -> Column:
    """From behind the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    rest = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(rest, upper, upper.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """From the host's end up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: Sequence[HostRule], blocked: Sequence[str] = ()) -> DataFrame:
    """Verdict on every URL.

    Reads ``page_id`` and ``url``; returns page_id, host, path, rule, verdict and pattern, one row
    per input row. Of the rules that fit, the longest decides; among equally long ones the first
    given. Where none fits, rule is null and the URL is blocked if one of the ``blocked`` globs
    matches (``pattern`` names the first), else allowed. A null URL or one without ``://`` has an
    empty host and path, which no rule fits, and is allowed."""
    ranked = sorted(rules, key=lambda r: -len(r.name))
    automaton = GlobAutomaton([*(r.glob for r in ranked), *blocked])

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*(r.name for r in ranked), None], object)
        verdicts = np.array([*(r.verdict for r in ranked), None], object)
        patterns = np.array([*blocked, None], object)
        first = lambda hits: np.where(hits.any(axis=1), hits.argmax(axis=1), -1) if hits.shape[1] else np.full(len(hits), -1)
        for part in slices(batches, "canonical"):
            hits = automaton.match(part.column("canonical").cast(pa.binary()).to_pylist())
            rule = first(hits[:, :len(ranked)])
            pattern = np.where(rule < 0, first(hits[:, len(ranked):]), -1)
            verdict = np.where(rule >= 0, verdicts[rule], np.where(pattern >= 0, "block", "allow"))
            yield pa.RecordBatch.from_arrays(
                [part.column("page_id"), part.column("host"), part.column("path"), pa.array(names[rule], pa.string()),
                 pa.array(verdict, pa.string()), pa.array(patterns[pattern], pa.string())],
                ["page_id", "host", "path", "rule", "verdict", "pattern"])

    parts = pages.select(F.col("page_id").cast("long").alias("page_id"), url_host(F.col("url")).alias("host"),
                         url_path(F.col("url")).alias("path"))
    return parts.withColumn("canonical", F.concat(F.lit("."), "host", "path")).mapInArrow(
        emit, "page_id long, host string, path string, rule string, verdict string, pattern string")
