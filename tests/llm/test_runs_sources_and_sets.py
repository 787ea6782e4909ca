"""Periodic runs, the audit of sources and groups of similar shingle sets against brute force."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clipframe.llm import jobs, near_duplicates, periodic_runs, source_audit
from clipframe.llm.words import split_words

from .conftest import prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_runs(words: list[str], min_length: int = 12) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run, by trying every period from every word."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start < len(words) - period:
            at = start
            while at < len(words) - period and words[at] == words[at + period]:
                at += 1
            if at > start and at + period - start >= max(min_length, 2 * period):
                found.setdefault((start, at + period), period)
            start = max(at, start + 1)
    return sorted((start, end - start, period) for (start, end), period in found.items())


def test_runs_of_random_texts():
    pick, texts = random.Random(5), []
    for _ in range(400):
        words = [pick.choice("abcdefghijklmnopqrstuvwxyz"[:pick.choice([1, 2, 3, 26])]) for _ in range(pick.randint(0, 150))]
        if len(words) > 10 and pick.random() < 0.6:
            at = pick.randrange(len(words))
            period = pick.randint(1, max(1, (len(words) - at) // 3))
            words = [w if i < at else words[at + (i - at) % period] for i, w in enumerate(words)]
        texts.append(words)
    text, *run = periodic_runs.find_runs(split_words(pa.array([" ".join(t) for t in texts])), 12)
    found = defaultdict(list)
    for owner, *r in zip(text.tolist(), *(x.tolist() for x in run)):
        found[owner].append(tuple(r))
    assert [found[i] for i in range(len(texts))] == [plain_runs(t) for t in texts]


def test_many_pairs_are_extended_in_parts(monkeypatch):
    monkeypatch.setattr(periodic_runs, "PAIRS_AT_ONCE", 10)
    words = ("a b " * 40 + "c " + "a b " * 40).split()
    run = periodic_runs.find_runs(split_words(pa.array([" ".join(words)])), 12)
    assert list(zip(*(x.tolist() for x in run[1:]))) == plain_runs(words)


def test_run_digests(docs, texts, no_docs):
    got = {r.doc_id: r for r in jobs.run_digests(docs).collect()}
    assert got.keys() == texts.keys()
    for doc_id, text in texts.items():
        words = WORD.findall(text or "")
        if len(words) > 1_000:
            continue
        runs = plain_runs(words)
        repeats = {i for start, length, period in runs for i in range(start + period, start + length)}
        top = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None,) * 3)
        digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
        assert tuple(got[doc_id]) == (
            doc_id, len(runs), *top, 1000 * top[1] // top[2] if runs else None,
            digest("".join(f"{s},{n},{p}\n" for s, n, p in runs)),
            digest(" ".join(w for i, w in enumerate(words) if i not in repeats)))
    assert jobs.run_digests(no_docs).count() == 0


def plain_audit(rows, min_docs: int, top_terms: int) -> set:
    """All pairs and terms by the definition, in whole numbers."""
    by_source, in_docs, out = defaultdict(Counter), defaultdict(Counter), set()
    for text, lang, source in rows:
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words]
        by_source[lang or "", source or ""].update(words)
        in_docs[lang or ""].update(set(words))
    for lang, found in in_docs.items():
        kept = [t for t, n in found.items() if n >= min_docs]
        counts = {s: c for (l, s), c in by_source.items() if l == lang}
        whole = sum(counts.values(), Counter())
        share = {}
        for name, c in [*counts.items(), (None, whole)]:
            total = sum(c[t] for t in kept) + len(kept)
            share[name] = {t: 1 + 10**9 * (c[t] + 1) // total for t in kept}
        gap = lambda p, q: (p - q) ** 2 // q
        for name, c in counts.items():
            pairs = [(o, sum(gap(share[name][t], share[o][t]) for t in kept)) for o in counts if o != name]
            terms = [(t, gap(share[name][t], share[None][t])) for t in kept if c[t] and share[name][t] > share[None][t]]
            for part, items, most in (("pair", pairs, None), ("term", terms, top_terms)):
                items = sorted(items, key=lambda x: (-x[1], x[0].encode()))[:most]
                out |= {(lang, name, part, item, value, rank) for rank, (item, value) in enumerate(items, 1)}
    return out


@pytest.fixture(scope="module")
def sourced():
    """Made-up texts of several languages and sources, with nulls, empty texts and repeated rows."""
    pick, rows = random.Random(3), [(None, "en", "a"), ("", "en", "empty"), ("Only-once", "xx", "a"), ("", "xx", "b")]
    for i in range(120):
        words = prose(i % 100, pick.randint(1, 60)).split()
        words += [pick.choice(["The", "tHe", "É", "é", "of\x85x", "a1b", "don't"]) for _ in range(9)]
        rows.append((" ".join(words), pick.choice(["en", "de", None]), pick.choice(["a", "b", "c", "d", None])))
    return rows + rows[-5:]


@pytest.mark.parametrize("block_rows", [400_000, 50])
def test_source_audit(spark, sourced, monkeypatch, block_rows):
    monkeypatch.setattr(source_audit, "BLOCK_ROWS", block_rows)
    docs = spark.createDataFrame(sourced, "text string, lang string, source string") \
        .selectExpr("*", "1 AS n", "'x' AS term", "2 AS share").repartition(5)
    got = [tuple(r) for r in source_audit.audit_sources(docs, top_terms=20).collect()]
    assert len(got) == len(set(got))
    assert set(got) == plain_audit(sourced, 3, 20)


def test_source_audit_of_nothing(spark, no_docs):
    assert source_audit.audit_sources(no_docs.withColumn("source", F.lit("a"))).count() == 0


def plain_groups(texts: dict[int, str | None], width: int) -> dict[int, tuple[int, int]]:
    """Size of every document's shingle set and the smallest id that links of 80% lead to."""
    sets = {}
    for doc_id, text in texts.items():
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [words[i:i + width] for i in range(len(words) - width + 1)] or [words] * bool(words)
        sets[doc_id] = {" ".join(r) for r in runs}
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
        if all(root[root[i]] == root[i] for i in root):
            break
    return {i: (len(sets[i]), root[i]) for i in sets}


@pytest.fixture(scope="module")
def edited(texts):
    """The shared texts, and copies of one text with more and more words changed."""
    out, base, pick = dict(texts), prose(50, 150).split(), random.Random(8)
    for i in range(60):
        words = list(base)
        for _ in range(i % 12):
            words[pick.randrange(len(words))] = f"edit{i}"
        out[100 + i] = " ".join(words).upper() if i % 7 == 0 else "\n".join(words)
    return out


@pytest.mark.parametrize("members", [1_000, 4])
def test_similar_sets(spark, edited, monkeypatch, members):
    monkeypatch.setattr(near_duplicates, "CELL_MEMBERS", members)
    docs = spark.createDataFrame(list(edited.items()), "doc_id long, text string") \
        .selectExpr("*", "1 AS node", "2 AS root", "'x' AS digest", "3 AS cell").repartition(4)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicate_sets(docs).collect()}
    assert got == plain_groups(edited, 5)


def test_similar_sets_with_repeated_and_missing_ids(spark, no_docs):
    one, other = prose(60, 80), prose(61, 80)
    rows = [(1, one), (1, other), (2, other), (3, one), (None, one), (None, "unlike the others"), (None, None), (4, ""), (5, "")]
    got = near_duplicates.near_duplicate_sets(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(got.select("doc_id", "component_id", "kept").collect(), key=str) == sorted([
        (1, 1, True), (1, 1, True), (2, 1, False), (3, 1, False), (None, 1, False), (None, None, True), (None, None, True),
        (4, 4, True), (5, 5, True)], key=str)
    assert near_duplicates.near_duplicate_sets(no_docs).count() == 0
