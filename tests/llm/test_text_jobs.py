"""What the jobs over stored text tables return, against plain Python; verdicts and features by definition."""

import hashlib
import os

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clipframe.llm import jobs, packing, quality_rules, toxicity
from clipframe.sources.tables import read_table
from tests.llm.conftest import DOCS, prose


@pytest.fixture(scope="module")
def stored(spark, small_dir):
    return {r.doc_id: r.text or "" for r in read_table(spark, small_dir, "documents").select("doc_id", "text").collect()}


def sha(data) -> str:
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def test_digests_of_kept_words(spark, small_dir, stored):
    words = {i: stored[i].encode().split() for i in sorted(stored)}
    first, want = {}, {}
    for i, own in words.items():
        gone = set()
        for a in range(len(own) - 49):
            if first.setdefault(tuple(own[a:a + 50]), i) < i:
                gone.update(range(a, a + 50))
        want[i] = (len(own), len(gone), sha(b" ".join(w for j, w in enumerate(own) if j not in gone)))
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in jobs.repeated_passages(spark, small_dir).collect()}
    assert got == want and any(n for _, n, _ in want.values())


def test_digests_of_tokens(spark, small_dir, stored):
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    want = {}
    for i, text in stored.items():
        ids = reference.encode(text, add_special_tokens=False).ids
        want[i] = (len(ids), sha(np.array(ids, "<u4").tobytes()), sha(reference.decode(ids, skip_special_tokens=False)))
    got = {r.doc_id: (r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in jobs.token_round_trip(spark, small_dir).collect()}
    assert got == want


def test_written_fingerprints(spark, small_dir, stored):
    got = {r.doc_id: r for r in jobs.near_duplicates(spark, small_dir).collect()}
    assert got.keys() == stored.keys()
    for i, text in stored.items():
        own = text.encode().lower().split()
        shingles = [b" ".join(own[a:a + 4]) for a in range(max(1, len(own) - 3))] if own else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert got[i].fingerprint == f"{bits:016x}" and got[i].component_id <= i


def test_url_rules(spark, small_dir):
    for r in jobs.url_verdicts(spark, small_dir).join(read_table(spark, small_dir, "pages").select("page_id", "url"), "page_id").collect():
        rest = (r.url or "").partition("://")[2]
        end = min([rest.index(c) for c in "/?#" if c in rest], default=len(rest))
        host, path = rest[:end].lower(), rest[end:].split("?")[0].split("#")[0]
        fits = [(len(rule.host), len(rule.path), rule) for rule in jobs.URL_RULES
                if ("." + host).endswith("." + rule.host) and path.startswith(rule.path)]
        assert (r.host, r.path) == (host, path) and (r.rule is None) == (not fits)
        if fits:
            rule = max(fits, key=lambda f: f[0] + f[1])[2]
            assert r.rule == rule.host + rule.path and r.verdict == rule.verdict


def test_proven_cutoffs_reject(spark):
    """Made-up documents: plain ones are labelled good, those full of symbols bad."""
    noisy = lambda i: " ".join("#$%&" if j % 2 else w for j, w in enumerate(prose(i, 40).split()))
    rows = [(i, noisy(i) if i % 10 == 0 else prose(i, 40), "en") for i in range(4000)]
    docs = spark.createDataFrame(rows, DOCS)
    labels = docs.where("doc_id < 3000").select("doc_id", (F.col("doc_id") % 10 != 0).alias("good"))
    got = quality_rules.apply_quality_rules(docs, labels).collect()
    good = [r for r in got if r.doc_id % 10]
    assert sum(not r.kept for r in good) <= 0.02 * len(good)
    assert not any(r.kept for r in got if r.doc_id % 10 == 0) and not any(r.base_failed for r in got)


def test_toxicity_features_follow_their_definition(spark):
    """Made-up abuse, near and far from the one it speaks to."""
    docs = spark.createDataFrame([(1, "YOU idiot, zabraks!! w0rd", "en"), (2, "idiot a b c d e f you", "en"), (3, None, "en")], DOCS)
    got = {r.doc_id: dict(zip(toxicity.FEATURES, r.features)) for r in toxicity.text_features(docs, {"zab": 4.0, "wor": 1.0}, letters=3).collect()}
    assert got[1] == pytest.approx({"insults": 1, "insult_density": 1 / 4, "learned_weight": 4, "learned_density": 1, "strong_terms": 1,
                                    "at_reader": 2, "capital_share": 3 / 22, "mark_share": 2 / 22, "disguised_share": 1 / 4})
    assert (got[2]["insults"], got[2]["at_reader"]) == (1, 0) and set(got[3].values()) == {0}


def test_packing_in_many_tasks_wastes_little(spark, monkeypatch):
    """As few sequences as best fit gives that sees all pieces at once, but for one in fifty."""
    monkeypatch.setattr(packing, "TASK_ITEMS", 20)
    docs = spark.createDataFrame([(i, prose(i, 5 + i % 90), "") for i in range(500)], DOCS)
    rows = packing.pack_documents(docs, capacity=512).collect()
    at_once = packing.best_fit(sorted((r.length for r in rows), reverse=True), 512)
    assert len({r.sequence_id for r in rows}) <= 1.02 * (max(at_once) + 1) + 1
