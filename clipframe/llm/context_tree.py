"""Score texts with context-tree weighting over their bytes.

Every byte is eight binary decisions. For each of them the tree of a language holds
Krichevsky-Trofimov estimates under the last 0, 1, ... bytes of the text, whichever words they
belong to, and weights all these depths by how well they code the training texts.

Every context of the training texts is kept. The contexts that share their last two bytes form a
subtree, and subtrees are dealt over sections, so that no task holds a whole tree. Blocks of texts
send their distinct contexts to the sections and get the chances of these back.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, functions as F

from clipframe.llm.words import Words, slices, split_words
from clipframe.session import scratch_path

DEPTH = 5  # bytes of context, unless a caller asks for others
MAX_DEPTH = 6  # a key holds the context and the byte after it
CUT = 2  # subtrees start below this many bytes of context
SECTIONS = 128
BLOCK_BYTES = 16 << 20
MERGE_KEYS = 4_000_000
TEXT_END = 255  # no byte of UTF-8


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Natural logarithm of the gamma function for x > 0, by Stirling's series."""
    y = x + 8
    series = (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y ** 3)
    return series - sum(np.log(x + i) for i in range(8))


def log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the Krichevsky-Trofimov estimator gives to so many zeros and ones."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1.0) - np.log(np.pi)


def byte_keys(texts: pa.Array, depth: int = DEPTH) -> tuple[np.ndarray, np.ndarray]:
    """Key of every coded byte, the end of each text included, and the number of keys of each text. A key
    holds the byte and, in higher bytes, the ``depth`` bytes before it, the last one lowest."""
    filler = bytes([TEXT_END]) * depth
    sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64) + 1
    raw = np.frombuffer(filler.join([b"", *texts.to_pylist(), b""]), np.uint8)
    keys = raw[depth:].astype(np.int64)
    for back in range(1, depth + 1):
        keys |= raw[depth - back:len(raw) - back].astype(np.int64) << 8 * back
    # the first filler after a text is its end, the others only keep it apart from the next one
    coded, stops = np.ones(len(keys), bool), np.cumsum(sizes + depth - 1)
    for back in range(1, depth):
        coded[stops - back] = False
    return keys[coded], sizes


def pack(values: np.ndarray) -> bytes:
    """Compressed array, its values' first bytes first."""
    return zstandard.compress(np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), 1)


def unpack(packed: bytes, kind: str) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def merged(keys: list[np.ndarray], n: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with their summed counts."""
    found, inverse = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.zeros(len(found), np.int64)
    np.add.at(total, inverse, np.concatenate(n))
    return found, total


def climb(level: tuple, place: int, depths: range) -> list[tuple]:
    """Nodes of one binary decision at ``depths``, each one above the last, over those of ``level``: per depth
    the nodes, their zeros, ones and weighted log probability, and the parent of each node one deeper."""
    levels = [(*level, None)]
    for d in depths:
        nodes, zeros, ones, weighted, _ = levels[-1]
        parents, up = np.unique(nodes & ((1 << (8 * (d + 1) - place - 1)) - 1), return_inverse=True)
        zeros, ones, split = (np.bincount(up, x, len(parents)) for x in (zeros, ones, weighted))
        levels.append((parents, zeros, ones, np.logaddexp(log_kt(zeros, ones), split) - np.log(2), up))
    return levels


def descend(levels: list[tuple], state: np.ndarray, to_leaves: bool) -> np.ndarray:
    """Mix the estimates from the highest level down. ``state`` has a column per node: the chance of a one so
    far, the share left for deeper contexts, and the estimate of the deepest context met in training, which
    stands in for those that were not."""
    for i in range(len(levels) - 1, -1 if to_leaves else 0, -1):
        _, zeros, ones, weighted, up = levels[i]
        chance, share, last = state
        seen = zeros + ones > 0
        last = np.where(seen, (ones + 0.5) / (zeros + ones + 1), last)
        weight = np.where(seen, np.exp(log_kt(zeros, ones) - np.log(2) - weighted), 0) if i else 1.0
        state = np.stack([chance + share * weight * last, share * (1 - weight), last])
        state = state if up is None else state[:, up]
    return state


def subtree_levels(keys: np.ndarray, n: np.ndarray, depth: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, list]]:
    """For each of a byte's decisions: its place, every key's bit and leaf, and the levels of the subtrees."""
    for place in range(7, -1, -1):
        bit = keys >> place & 1
        nodes, leaf = np.unique(keys >> (place + 1), return_inverse=True)
        zeros, ones = np.bincount(leaf, n * (1 - bit), len(nodes)), np.bincount(leaf, n * bit, len(nodes))
        yield place, bit, leaf, climb((nodes, zeros, ones, log_kt(zeros, ones)), place, range(depth - 1, CUT - 1, -1))


def subtree_roots(keys: np.ndarray, n: np.ndarray, depth: int = DEPTH) -> np.ndarray:
    """Place, node, zeros, ones and weighted log probability of the subtrees' roots, a column for each."""
    return np.concatenate([np.stack([np.full(len(levels[-1][0]), place), *levels[-1][:4]])
                           for place, _, _, levels in subtree_levels(keys, n, depth)], axis=1)


def enter_subtrees(roots: np.ndarray) -> np.ndarray:
    """What ``descend`` brings to each root of a whole tree's subtrees."""
    out = np.empty((3, roots.shape[1]))
    for place in range(8):
        at = np.flatnonzero(roots[0] == place)
        levels = climb((roots[1, at].astype(np.int64), *roots[2:, at]), place, range(CUT - 1, -1, -1))
        start = np.repeat([[0.0], [1.0], [0.5]], len(levels[-1][0]), axis=1)
        out[:, at] = descend(levels, start, to_leaves=False)
    return out


def log10_chances(keys: np.ndarray, n: np.ndarray, entry: np.ndarray, depth: int = DEPTH) -> np.ndarray:
    """log10 probability of each key's byte after its context."""
    out, start = np.zeros(len(keys)), 0
    for _, bit, leaf, levels in subtree_levels(keys, n, depth):
        end = start + len(levels[-1][0])
        chance = descend(levels, entry[:, start:end], to_leaves=True)[0][leaf]
        out += np.log10(np.where(bit, chance, 1 - chance))
        start = end
    return out


class Distinct:
    """Distinct keys of a block, ordered by section and value."""

    def __init__(self, keys: np.ndarray, sections: np.ndarray):
        self.order = np.lexsort((keys, sections))
        self.keys = keys[self.order]
        self.sections, starts = np.unique(sections[self.order], return_index=True)
        self.bounds = [*starts.tolist(), len(keys)]

    def parts(self, language: str | None, n: np.ndarray) -> list[dict]:
        """Keys and counts for each section."""
        n = n[self.order].astype("<i8")
        return [{"language": language, "section": int(s), "keys": pack(np.diff(self.keys[a:b], prepend=0)), "n": pack(n[a:b])}
                for s, a, b in zip(self.sections, self.bounds, self.bounds[1:])]

    def restore(self, values: list[np.ndarray]) -> np.ndarray:
        """Values of all sections, in the order in which the keys were given."""
        out = np.empty(len(self.keys))
        if len(out):
            out[self.order] = np.concatenate(values)
        return out


class Block:
    """Texts of one language: their words and bytes as numbers of distinct keys."""

    def __init__(self, texts: pa.Array, words: Words, depth: int = DEPTH):
        keys, self.sizes = byte_keys(texts, depth)
        coded = pa.array(keys).dictionary_encode()
        self.byte_codes, found = coded.indices.to_numpy(), coded.dictionary.to_numpy()
        self.bytes = Distinct(found, ((found >> 8 & 0xFFFF) * 40503 & 0xFFFF) * SECTIONS >> 16)
        self.words, self.word_codes = words, words.codes
        hashes = Words(words.distinct, np.array([0, len(words.distinct)])).hashes()
        self.distinct_words = Distinct(hashes.view(np.int64), (hashes >> np.uint64(32)).astype(np.int64) % SECTIONS)


def text_blocks(docs: DataFrame, depth: int = DEPTH) -> DataFrame:
    """Texts in blocks of one language and bounded size: per block its documents, their words with single
    spaces between them, and its distinct words and byte contexts with their training counts."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for held in slices(batches, max_bytes=BLOCK_BYTES):
            for language in pc.unique(held.column("language")).to_pylist():
                part = held.filter(pc.equal(held.column("language"), language))
                words = split_words(pc.ascii_lower(part.column("text")))
                texts = pc.binary_join(pa.LargeListArray.from_arrays(pa.array(words.starts), words.words), " ").cast(pa.binary())
                block, learned = Block(texts, words, depth), ~part.column("held_out").to_numpy(zero_copy_only=False)
                count = lambda codes, sizes, found: np.bincount(codes[np.repeat(learned, sizes)], minlength=len(found.keys))
                yield pa.RecordBatch.from_pylist([{
                    "block": number, "language": language, "doc_ids": part.column("doc_id").to_pylist(),
                    "held_out": (~learned).tolist(), "learned": int(learned.sum()),
                    "texts": zstandard.compress(b"\n".join(texts.to_pylist())),
                    "parts": block.bytes.parts(language, count(block.byte_codes, block.sizes, block.bytes))
                    + block.distinct_words.parts(None, count(block.word_codes, words.counts, block.distinct_words))}], schema)
                number += 1

    part = pa.struct([("language", pa.string()), ("section", pa.int32()), ("keys", pa.binary()), ("n", pa.binary())])
    schema = pa.schema([("block", pa.int64()), ("language", pa.string()), ("doc_ids", pa.list_(pa.int64())),
                        ("held_out", pa.list_(pa.bool_())), ("learned", pa.int64()), ("texts", pa.binary()), ("parts", pa.list_(part))])
    return docs.mapInArrow(emit, "block long, language string, doc_ids array<long>, held_out array<boolean>, learned long, "
                                 "texts binary, parts array<struct<language:string,section:int,keys:binary,n:binary>>")


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield {name: batch.column(name)[i].as_py() for name in batch.schema.names}


def merge_sections(parts: DataFrame, depth: int = DEPTH) -> DataFrame:
    """One row for each language and section, and for each section of words, whose language is null: all
    keys with their counts, and the roots of the subtrees."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (language, section), rows in groupby(_rows(batches), lambda r: (r["language"], r["section"])):
            keys, n, held = [], [], 0
            for r in rows:
                keys.append(np.cumsum(unpack(r["keys"], "<i8")))
                n.append(unpack(r["n"], "<i8"))
                held += len(n[-1])
                if held > max(MERGE_KEYS, 2 * len(n[0])):
                    keys, n = ([x] for x in merged(keys, n))
                    held = len(n[0])
            keys, n = merged(keys, n)
            yield pa.RecordBatch.from_pydict({
                "language": pa.array([language], pa.string()), "section": pa.array([section], pa.int32()),
                "keys": [pack(np.diff(keys, prepend=0))], "n": [pack(n)], "total": [int(n.sum())], "met": [int((n > 0).sum())],
                "roots": pa.array([None if language is None else subtree_roots(keys, n, depth).tobytes()], pa.binary())})

    return parts.repartition("language", "section").sortWithinPartitions("language", "section") \
        .mapInArrow(emit, "language string, section int, keys binary, n binary, total long, met long, roots binary")


def _enter(sections: pa.Table) -> pa.Table:
    """``enter_subtrees`` for all sections of one language."""
    roots = [np.frombuffer(r).reshape(5, -1) for r in sections["roots"].to_pylist()]
    entry = np.split(enter_subtrees(np.concatenate(roots, axis=1)), np.cumsum([r.shape[1] for r in roots])[:-1], axis=1)
    return pa.table([sections["language"], sections["section"], pa.array([e.tobytes() for e in entry], pa.binary())],
                    ["language", "section", "entry"])


def answer_parts(parts: DataFrame, sections: DataFrame, depth: int = DEPTH) -> DataFrame:
    """(of_block, language, section, found): for the keys of each part, how often a word was met in training,
    or the log10 probability of a byte after its context."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for r in _rows(batches):
            own = np.cumsum(unpack(r["keys"], "<i8"))
            if r["block"] < 0:  # the section itself comes before the parts that ask it
                keys, values = own, unpack(r["n"], "<i8")
                if r["language"] is not None:
                    values = log10_chances(keys, values, np.frombuffer(r["entry"]).reshape(3, -1), depth).astype("<f4")
                continue
            yield pa.RecordBatch.from_pydict({
                "of_block": [r["block"]], "language": pa.array([r["language"]], pa.string()),
                "section": pa.array([r["section"]], pa.int32()), "found": [pack(values[np.searchsorted(keys, own)])]})

    entry = sections.where("language IS NOT NULL").select("language", "section", "roots").groupBy("language") \
        .applyInArrow(_enter, "language string, section int, entry binary")
    asked = sections.join(entry, ["language", "section"], "left") \
        .select(F.lit(-1).cast("long").alias("block"), "language", "section", "keys", "n", "entry")
    none = F.lit(None).cast("binary")
    return asked.union(parts.select("block", "language", "section", "keys", none, none)) \
        .repartition("language", "section").sortWithinPartitions("language", "section", "block") \
        .mapInArrow(emit, "of_block long, language string, section int, found binary")


def score_texts(docs: DataFrame, held_out: Column, language: str = "lang", depth: int = DEPTH) -> DataFrame:
    """Probability of every text under a model of those for which ``held_out`` doesn't hold.

    Reads ``doc_id``, ``text`` and the ``language`` column. Tokens are a text's words, A-Z lower-cased,
    and one end. Returns doc_id, held_out, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score (log10 probability by token counts plus one), score (log10 probability of the text and
    its language by the context tree) and bits_per_byte, the tree's code length, one row per input row.
    The tree codes the words in their order, with one space between them, and mixes contexts of 0 to
    ``depth`` bytes (2 to 6; more cost more and may code other texts better or worse). Words are counted by 64-bit
    hashes. Null and empty texts are the end alone. A null language is one of its own. Where the
    condition is null the text is learned from. Repeated rows count each time."""
    if not CUT <= depth <= MAX_DEPTH:
        raise ValueError(f"depth must be from {CUT} to {MAX_DEPTH}")
    spark = docs.sparkSession

    def stored(name: str, df: DataFrame) -> DataFrame:
        path = scratch_path(spark, name)
        df.write.parquet(path)
        return spark.read.parquet(path)

    blocks = stored("text-blocks", text_blocks(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
        F.coalesce(F.col(language).cast("string"), F.lit("")).alias("language"),
        F.coalesce(held_out, F.lit(False)).alias("held_out")), depth))
    parts = blocks.select("block", F.inline("parts"))
    sections = stored("sections", merge_sections(parts.select("language", "section", "keys", "n"), depth))
    words = sections.where("language IS NULL").agg(F.sum("total").alias("n"), F.sum("met").alias("distinct")).first()
    texts = {r["language"]: r["n"] for r in blocks.groupBy("language").agg(F.sum("learned").alias("n")).collect()}
    n_texts = sum(texts.values())
    train_tokens, distinct = (words["n"] or 0) + n_texts, (words["distinct"] or 0) + (n_texts > 0)
    log10_language = {name: float(np.log10((n + 1) / (n_texts + len(texts)))) for name, n in texts.items()}

    def score_block(block: pa.Table, answers: pa.Table) -> pa.Table:
        row = {name: block[name][0] for name in block.column_names}
        lines = pa.array(zstandard.decompress(row["texts"].as_py()).split(b"\n"), pa.binary())
        own = Block(lines, split_words(lines.cast(pa.string())), depth)
        found = sorted((r["language"] is None, r["section"], r["found"]) for r in answers.to_pylist())
        chances = own.bytes.restore([unpack(f, "<f4") for is_word, _, f in found if not is_word])
        n = own.distinct_words.restore([unpack(f, "<i8") for is_word, _, f in found if is_word])
        score = np.add.reduceat(chances[own.byte_codes], np.cumsum(own.sizes) - own.sizes) + log10_language[row["language"].as_py()]
        text = own.words.text_of_word()
        total = lambda values: np.bincount(text, weights=values[own.word_codes], minlength=len(lines))
        base = lambda count: np.log10((count + 1) / (train_tokens + distinct + 1))
        return pa.table({
            "doc_id": row["doc_ids"].values, "held_out": row["held_out"].values, "n_tokens": pa.array(own.words.counts + 1),
            "n_known": pa.array((total(n > 0) + (n_texts > 0)).astype(np.int64)),
            "train_tokens": pa.array(np.full(len(lines), train_tokens)),
            "base_score": pa.array(total(base(n)) + base(n_texts)), "score": pa.array(score),
            "bits_per_byte": pa.array(-score * np.log2(10) / own.sizes)})

    return blocks.select("block", "language", "doc_ids", "held_out", "texts").groupBy("block") \
        .cogroup(answer_parts(parts, sections, depth).groupBy("of_block")).applyInArrow(
            score_block, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
                         "base_score double, score double, bits_per_byte double")
