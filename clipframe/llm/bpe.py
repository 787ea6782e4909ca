"""Byte-pair encoding and decoding with a public word vocabulary.

The ranks of all adjacent pairs of a word are the leaves of a segment tree whose root names the
leftmost pair of lowest rank. That pair is merged, the three leaves that it touches are updated
up to the root, and so on until no pair can be merged. Trees of many words are updated side by
side. Words met before are looked up.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, functions as F

from clipframe.llm.words import id_and_text, slices

WORD_END = "</w>"
REMEMBERED = 300_000
LONG_WORD = 128
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
# Characters at which str.split() splits but that are not white space.
SEPARATORS = regex.compile("[\x1c-\x1f]")
SPACES = regex.compile(r"\p{White_Space}+")
NO_PAIR = np.iinfo(np.int64).max


def default_vocabulary() -> str:
    """File of the word vocabulary in the folder of public tokenizers."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary: itself if printable in
    Latin-1, else the next free one from U+0100 on."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in shown else chr(next(spare)) for b in range(256)]


class WordBpe:
    """Encoder and decoder of one vocabulary file. Special tokens' names in a text give their ids."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocabulary = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_names = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.tokens = np.full(1 + max([*vocabulary.values(), *self.special.values()]), "", object)
        for token, number in {**vocabulary, **self.special}.items():
            self.tokens[number] = token
        letters = byte_letters()
        self.inner = np.array([vocabulary[c] for c in letters])
        self.final = np.array([vocabulary[c + WORD_END] for c in letters])
        pairs = np.array([(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in spec["model"]["merges"]])
        keys = pairs[:, 0] << 32 | pairs[:, 1]
        self.ranks = np.argsort(keys, kind="stable")
        self.keys, self.merged = keys[self.ranks], pairs[:, 2]
        self.pairs = {(a, b): (rank, new) for rank, (a, b, new) in enumerate(pairs.tolist())}
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, or -1."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where((self.keys[at] == key) & (right >= 0), self.ranks[at], -1)

    def _merge(self, words: list[bytes], width: int) -> list[bytes]:
        """Packed ids of words of at most ``width`` bytes, a power of two."""
        n, row = len(words), np.arange(len(words))
        sizes = np.fromiter(map(len, words), np.int64, n)
        inside = np.arange(width) < sizes[:, None]
        ids = np.full((n, width + 1), -1)
        raw = np.frombuffer(b"".join(words), np.uint8)
        ids[:, :width][inside] = self.inner[raw]
        ids[row, sizes - 1] = self.final[raw[np.cumsum(sizes) - 1]]
        after = np.tile(np.minimum(np.arange(1, width + 2), width), (n, 1))
        after[row, sizes - 1] = width
        before = np.tile(np.arange(-1, width), (n, 1))
        # a leaf holds rank * width + position, so that the least value is the leftmost lowest rank
        leaf = lambda rank, position: np.where(rank < 0, NO_PAIR, rank * width + position)
        tree = np.full((n, 2 * width), NO_PAIR)
        tree[:, width:] = leaf(self._rank(ids[:, :-1], ids[:, 1:]), np.arange(width))
        for level in range(width.bit_length() - 1, 0, -1):
            low, high = 1 << (level - 1), 1 << level
            tree[:, low:high] = np.minimum(tree[:, high:2 * high:2], tree[:, high + 1:2 * high:2])

        def update(rows: np.ndarray, position: np.ndarray, value: np.ndarray) -> None:
            node = position + width
            tree[rows, node] = value
            while node.size and node[0] > 1:
                tree[rows, node >> 1] = np.minimum(tree[rows, node], tree[rows, node ^ 1])
                node = node >> 1

        live = row[tree[:, 1] != NO_PAIR]
        while len(live):
            rank, at = np.divmod(tree[live, 1], width)
            gone = after[live, at]
            follow = after[live, gone]
            ids[live, at] = self.merged[rank]
            ids[live, gone] = -1
            after[live, at] = follow
            before[live, follow] = at
            update(live, gone, np.full(len(live), NO_PAIR))
            update(live, at, leaf(self._rank(ids[live, at], ids[live, follow]), at))
            first = before[live, at]
            some = first >= 0
            rows, first = live[some], first[some]
            update(rows, first, leaf(self._rank(ids[rows, first], ids[rows, at[some]]), first))
            live = live[tree[live, 1] != NO_PAIR]
        left = ids >= 0
        packed, ends = ids[left].astype("<u4").tobytes(), (4 * np.cumsum(left.sum(axis=1))).tolist()
        return [packed[a:b] for a, b in zip([0, *ends], ends)]

    def _merge_long(self, word: bytes, width: int) -> bytes:
        """The same for one long word, where updating single numbers is faster than arrays."""
        ids = [*self.inner[list(word[:-1])].tolist(), int(self.final[word[-1]])]
        size = len(ids)
        after, before = list(range(1, size + 1)), list(range(-1, size))
        tree = [NO_PAIR] * (2 * width)
        first = self._rank(np.array(ids[:-1]), np.array(ids[1:]))
        tree[width:width + size - 1] = np.where(first < 0, NO_PAIR, first * width + np.arange(size - 1)).tolist()
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])

        def update(position: int) -> None:
            follow, node = after[position], position + width
            rank, _ = self.pairs.get((ids[position], ids[follow]), (-1, 0)) if follow < size else (-1, 0)
            tree[node] = NO_PAIR if rank < 0 else rank * width + position
            while node > 1:
                node >>= 1
                tree[node] = min(tree[2 * node], tree[2 * node + 1])

        while tree[1] != NO_PAIR:
            at = tree[1] % width
            gone = after[at]
            ids[at] = self.pairs[ids[at], ids[gone]][1]
            ids[gone] = -1
            after[at] = after[gone]
            before[after[at]] = at
            after[gone] = size
            update(gone)
            update(at)
            if before[at] >= 0:
                update(before[at])
        return np.array([i for i in ids if i >= 0], "<u4").tobytes()

    def encode_words(self, words: Iterable[str]) -> dict[str, bytes]:
        """Packed ids of distinct words, as the split pattern gives them."""
        by_width: dict[int, list[str]] = {}
        for word in words:
            by_width.setdefault(1 << (len(word.encode()) - 1).bit_length(), []).append(word)
        found = {}
        for width, group in by_width.items():
            if width > LONG_WORD:
                found.update((word, self._merge_long(word.encode(), width)) for word in group)
            else:
                found.update(zip(group, self._merge([word.encode() for word in group], width)))
        return found

    def _split(self, piece: str) -> list[str]:
        """Normalised words and names of special tokens in a piece of text without white space."""
        if "<|" not in piece:
            return self._words(piece)
        parts = self.special_names.split(piece)
        return [w for i, part in enumerate(parts) for w in ([part] if i % 2 else self._words(part))]

    @staticmethod
    def _words(text: str) -> list[str]:
        # lower() would give a final sigma its own form
        return WORDS.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())

    def _learn(self, pieces: set[str]) -> None:
        new = {p: self._split(p) for p in pieces}
        plain = {w for words in new.values() for w in words} - self.special.keys()
        known = self.encode_words(plain)
        known.update({name: np.uint32(i).astype("<u4").tobytes() for name, i in self.special.items()})
        self.recent.update({p: b"".join([known[w] for w in words]) for p, words in new.items()})

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of whole texts, packed as little-endian unsigned 32-bit integers."""
        pieces = [SPACES.split(t) if SEPARATORS.search(t) else t.split() for t in texts]
        if len(self.recent) > REMEMBERED:
            self.older, self.recent = self.recent, {}
        new = set().union(*pieces) - self.recent.keys()
        for piece in new & self.older.keys():
            self.recent[piece] = self.older[piece]
        self._learn(new - self.older.keys())
        return [b"".join(map(self.recent.__getitem__, p)) for p in pieces]

    def decode(self, ids: bytes) -> str:
        """Tokens of packed ids, joined by spaces; the vocabulary file names no other decoder."""
        return " ".join(self.tokens[np.frombuffer(ids, "<u4")].tolist())


@lru_cache(maxsize=2)
def word_bpe(path: str) -> WordBpe:
    """One encoder per worker process and vocabulary file."""
    return WordBpe(path)


def encode_texts(docs: DataFrame, vocabulary: str | None = None, decoded: bool = False) -> DataFrame:
    """Token ids of every text.

    Reads ``doc_id`` and ``text``; returns doc_id, n_tokens and ids (packed little-endian unsigned
    32-bit integers), and with ``decoded`` also the text decoded from those ids, one row per input
    row. Null and empty texts have no tokens."""
    path = vocabulary or default_vocabulary()

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            bpe = word_bpe(path)
            ids = bpe.encode(part.column("text").fill_null("").to_pylist())
            columns = {"doc_id": part.column("doc_id"), "n_tokens": pa.array([len(i) // 4 for i in ids], pa.int64()),
                       "ids": pa.array(ids, pa.binary())}
            if decoded:
                columns["decoded"] = pa.array(map(bpe.decode, ids), pa.string())
            yield pa.RecordBatch.from_pydict(columns)

    return id_and_text(docs).mapInArrow(emit, "doc_id long, n_tokens long, ids binary" + ", decoded string" * decoded)


def decode_tokens(tokens: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """(doc_id, decoded) from (doc_id, ids) as ``encode_texts`` gives them; null ids give an empty text."""
    path = vocabulary or default_vocabulary()

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "ids"):
            texts = [word_bpe(path).decode(i or b"") for i in part.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "decoded"])

    return tokens.select("doc_id", "ids").mapInArrow(emit, "doc_id long, decoded string")
