"""Text operators against brute force, exact round trips and held-out labels."""

import math
import os
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clipframe.llm import bpe, context_tree, packing, quality_rules, simhash, substring_dedup, toxicity, \
    training_order, words
from clipframe.llm.components import connected_components
from clipframe.session import scratch_path
from tests.conftest import local_scratch
from tests.llm.conftest import DOCS, prose


def tokenizer(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def split(text):
    return (text or "").encode().split()


@pytest.mark.parametrize("min_words", [50, 20, 5])
def test_repeated_passages_match_brute_force(docs, texts, min_words):
    first = {}
    for i in sorted(texts):
        found = split(texts[i])
        for a in range(len(found) - min_words + 1):
            first.setdefault(tuple(found[a:a + min_words]), i)
    got = by_id(substring_dedup.remove_repeated_passages(docs, min_words))
    assert got.keys() == texts.keys()
    for i, text in texts.items():
        found, gone = split(text), set()
        for a in range(len(found) - min_words + 1):
            if first[tuple(found[a:a + min_words])] < i:
                gone.update(range(a, a + min_words))
        assert (got[i]["n_words"], got[i]["n_removed"]) == (len(found), len(gone)), i
        assert split(got[i]["text"]) == [w for a, w in enumerate(found) if a not in gone]
    assert got[6]["text"] is None


def test_exact_copies_have_anchors(docs, monkeypatch):
    found, hashes = [], substring_dedup.anchor_hashes
    monkeypatch.setattr(substring_dedup, "anchor_hashes", lambda *given: found.append(hashes(*given)) or found[-1])
    substring_dedup.remove_repeated_passages(docs)
    assert {2, 4, 10, 11} <= {r["doc_id"] for r in found[0].select("doc_id").distinct().collect()}


def test_cover_has_every_difference():
    for period, members in substring_dedup.DIFFERENCE_COVERS.items():
        assert {(a - b) % period for a in members for b in members} == set(range(period))


def test_rows_without_id_remove_nothing(spark):
    text = prose(1, 80)
    rows = spark.createDataFrame([(None, text, ""), (5, text, ""), (None, text, "")], DOCS)
    assert [r["n_removed"] for r in substring_dedup.remove_repeated_passages(rows).collect()] == [0, 0, 0]


def test_copies_of_whole_texts(spark):
    """An exact copy loses all its words; another text under the same doc_id keeps its own."""
    text, own = prose(1, 80), prose(2, 90)
    rows = [(1, " " + text), (2, " " + text), (3, " " + text), (3, " " + text), (4, " " + text), (4, own), (5, own), (6, "a b"), (7, "a b")]
    got = substring_dedup.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    lost = sorted((r["doc_id"], r["n_words"], r["n_removed"]) for r in got)
    assert lost == [(1, 80, 0), (2, 80, 80), (3, 80, 80), (3, 80, 80), (4, 80, 80), (4, 90, 0), (5, 90, 90), (6, 2, 0), (7, 2, 0)]
    assert [r["text"] for r in got if r["doc_id"] in (2, 3)] == [" "] * 3


def test_fingerprints_follow_their_definition(docs, texts):
    got = by_id(simhash.fingerprints(docs))
    for i, text in texts.items():
        found = (text or "").encode().lower().split()
        shingles = [b" ".join(found[a:a + 4]) for a in range(max(1, len(found) - 3))] if found else []
        ones = Counter(b for s in shingles for b in range(64) if xxhash.xxh64_intdigest(s, 42) >> b & 1)
        want = sum(1 << b for b in range(64) if 2 * ones[b] > len(shingles))
        assert got[i]["fingerprint"] % (1 << 64) == want, i


def test_close_fingerprints_are_linked(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CELL_MEMBERS", 20)  # so that a bucket is dealt into several cells
    pick = np.random.default_rng(3)
    centres = pick.integers(0, 1 << 63, 40, np.uint64)
    prints = {int(c) for c in centres}
    for c in centres[:8]:  # dense groups and chains around some of them
        at = int(c)
        for _ in range(60):
            at ^= sum(1 << int(b) for b in pick.choice(64, pick.integers(1, 6), replace=False))
            prints.add(at)
    prints = sorted(prints)
    group = list(range(len(prints)))
    for a in range(len(prints)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= 4 and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    signed = np.array(prints, np.uint64).view(np.int64).tolist()
    nodes = spark.createDataFrame(list(enumerate(signed)), "node long, fingerprint long")
    roots = dict(connected_components(simhash.link_fingerprints(nodes)).collect())
    assert [roots.get(i, i) for i in range(len(prints))] == group


def test_long_chains_are_one_component(spark):
    links = spark.range(200).selectExpr("id + 1 AS a", "id AS b").union(spark.createDataFrame([(7, 7), (900, 901)], "a long, b long"))
    assert dict(connected_components(links).collect()) == {**{i: 0 for i in range(1, 201)}, 901: 900}


def test_groups_of_odd_texts(docs, no_docs):
    got = by_id(simhash.near_duplicate_groups(docs))
    assert [got[i]["component_id"] for i in (2, 4, 6, 7, 8, 10, 11)] == [2, 2, 6, 6, 6, 10, 10]
    assert simhash.near_duplicate_groups(no_docs).count() == 0


def test_quality_counts_match_brute_force(docs, texts):
    got = by_id(quality_rules.quality_measures(docs))
    for i, text in texts.items():
        found = split(text)
        windows = Counter(tuple(found[a:a + 8]) for a in range(len(found) - 7))
        repeated = {b for a in range(len(found) - 7) if windows[tuple(found[a:a + 8])] > 1 for b in range(a, a + 8)}
        lines = [line for line in (text or "").encode().split(b"\n") if line.split()]
        want = (len(found), sum(len(w.decode()) for w in found), sum((text or "").count(c) for c in "#*$%&|<>"),
                len(lines) - len(set(lines)), len(repeated))
        assert tuple(got[i][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == want


def test_cutoffs_need_proof():
    assert quality_rules.binomial_cdf(2, 10, 0.3) == pytest.approx(sum(math.comb(10, k) * .3**k * .7**(10 - k) for k in range(3)))
    good, bad = [0] * 101, [0] * 101
    good[0], bad[60], good[30] = 5000, 40, 100
    assert quality_rules.safe_cutoff(good, bad, 0.01, 0.01) == 0.6
    good[0] = 100  # too few to prove anything
    assert quality_rules.safe_cutoff(good, bad, 0.01, 0.01) is None


def test_quality_verdicts(spark, docs, no_docs):
    labels = spark.createDataFrame([], "doc_id long, good boolean")
    got = by_id(quality_rules.apply_quality_rules(docs, labels))
    assert {i for i, r in got.items() if r["kept"]} == {1, 2, 3, 4, 5, 13}
    assert quality_rules.apply_quality_rules(no_docs, labels).count() == 0


def test_word_tokens_equal_the_library(docs, texts):
    reference = tokenizer("word_bpe_49k.json")
    tokens = bpe.encode_texts(docs, decoded=True)
    got, decoded = by_id(tokens), by_id(bpe.decode_tokens(tokens))
    for i, text in texts.items():
        ids = reference.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(got[i]["ids"], "<u4").tolist() == ids and got[i]["n_tokens"] == len(ids)
        assert got[i]["decoded"] == decoded[i]["decoded"] == reference.decode(ids, skip_special_tokens=False)


def test_packing_places_every_token_once(docs, texts, no_docs):
    reference = tokenizer("byte_bpe_50k.json")
    rows = packing.pack_documents(docs).collect()
    sequences, pieces = {}, {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        pieces.setdefault(r["doc_id"], []).append(r)
    for parts in sequences.values():
        ends = [a + n for a, n in sorted(parts)]
        assert [a for a, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 2048
    for i, text in texts.items():
        ids = np.array([*reference.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        own = sorted(pieces[i], key=lambda r: r["piece"])
        assert [r["piece"] for r in own] == list(range(len(own))) and all(r["length"] == 2048 for r in own[1:])
        assert len(own) == -(-len(ids) // 2048) and sum(r["length"] for r in own) == len(ids)
        assert all(zlib.crc32(ids[r["start"]:r["start"] + r["length"]]) == r["ids_crc32"] for r in own)
    assert len(sequences) <= -(-sum(r["length"] for r in rows) // 2048) + 1
    assert packing.pack_documents(no_docs).count() == 0


def test_packing_spreads_rows_without_own_id(spark, monkeypatch):
    paths = []

    def recorded(session, name):
        paths.append(scratch_path(session, name))
        return paths[-1]

    monkeypatch.setattr(packing, "scratch_path", recorded)
    monkeypatch.setattr(packing, "TASK_ITEMS", 50)
    rows = spark.createDataFrame([(None if i % 2 else 7, prose(i, 20), "") for i in range(400)], DOCS)
    assert packing.pack_documents(rows).count() == 400
    shares = spark.read.parquet(paths[1]).groupBy("share").agg(F.sum(F.size("members")).alias("n")).collect()
    assert max(r["n"] for r in shares) < 100


@pytest.mark.parametrize("size", [1, 2, 3, 64, 1000])
def test_slots_are_a_permutation(size):
    slots = training_order.feistel_slots(np.arange(size), size, 5)
    assert sorted(slots) == list(range(size))


def test_shards_hold_all_tokens(spark, docs, texts, no_docs):
    folder = local_scratch(spark) + "/shards"
    rows = sorted(training_order.write_training_order(docs, folder, 128, 50).collect(), key=lambda r: r["slot"])
    stored = training_order.read_sequences(folder, 0, len(rows) + 10, 128, 50)
    assert [r["slot"] for r in rows] == list(range(len(stored)))
    assert [zlib.crc32(s.tobytes()) for s in stored] == [r["ids_crc32"] for r in rows]
    assert (training_order.read_sequences(folder, 60, 7, 128, 50) == stored[60:67]).all()
    reference = tokenizer("byte_bpe_50k.json")
    want = Counter(i for t in texts.values() for i in [*reference.encode(t or "", add_special_tokens=False).ids, 50256])
    assert Counter(int(i) for s, r in zip(stored, rows) for i in s[:r["n_tokens"]]) == want
    assert training_order.write_training_order(no_docs).count() == 0


def test_text_scores(docs, texts, no_docs):
    got = by_id(context_tree.score_texts(docs, F.col("doc_id") % 5 == 3))
    counts = Counter(w for i, t in texts.items() if i % 5 != 3 for w in [*(t or "").encode().lower().split(), None])
    total, distinct = sum(counts.values()), len(counts)
    for i, text in texts.items():
        tokens = [*(text or "").encode().lower().split(), None]
        assert got[i]["base_score"] == pytest.approx(sum(math.log10((counts[t] + 1) / (total + distinct + 1)) for t in tokens))
        assert (got[i]["n_tokens"], got[i]["train_tokens"]) == (len(tokens), total)
        assert got[i]["n_known"] == sum(counts[t] > 0 for t in tokens) and got[i]["score"] < 0
    assert context_tree.score_texts(no_docs, F.lit(False)).count() == 0


def tree_chances(keys, n):
    return context_tree.log10_chances(keys, n, context_tree.enter_subtrees(context_tree.subtree_roots(keys, n)))


def test_tree_gives_a_distribution():
    import pyarrow as pa
    keys, sizes = context_tree.byte_keys(pa.array([b"tane tari", b"", b"mone tari"]))
    assert sizes.tolist() == [10, 1, 10] and len(keys) == 21
    for history in (int(keys[7]) >> 8 << 8, int.from_bytes(b"xxxri") << 8):
        found, n = np.unique(np.concatenate([keys, np.arange(256) | history]), return_counts=True)
        n -= np.isin(found, np.arange(256) | history)
        chances = 10 ** tree_chances(found, n)[found >> 8 == history >> 8]
        assert chances.sum() == pytest.approx(1)
    assert chances.argmax() == context_tree.TEXT_END


def test_tree_weights_all_depths():
    import pyarrow as pa
    raw, _ = context_tree.byte_keys(pa.array([prose(i, 40).encode() for i in range(5)]))
    keys, n = np.unique(raw, return_counts=True)
    bits = Counter()
    for key, times in zip(keys.tolist(), n.tolist()):
        for place in range(8):
            bits[key >> place + 1, place, key >> place & 1] += times
    nodes = {}
    for (node, place, bit), times in bits.items():
        for d in range(context_tree.DEPTH + 1):
            nodes.setdefault((d, place, node & (1 << 8 * (d + 1) - place - 1) - 1), [0, 0])[bit] += times
    kt = lambda a, b: math.lgamma(a + .5) + math.lgamma(b + .5) - math.lgamma(a + b + 1) - math.log(math.pi)
    weighted, split = {}, Counter()
    for (d, place, node), (a, b) in sorted(nodes.items(), reverse=True):
        own = kt(a, b)
        weighted[d, place, node] = own if d == context_tree.DEPTH else np.logaddexp(own, split[d, place, node]) - math.log(2)
        split[d - 1, place, node & (1 << max(0, 8 * d - place - 1)) - 1] += weighted[d, place, node]
    got = tree_chances(keys, n)
    for key, chance in list(zip(keys.tolist(), got))[::97]:
        want = 0
        for place in range(8):
            one, share = 0, 1
            for d in range(context_tree.DEPTH + 1):
                at = d, place, key >> place + 1 & (1 << 8 * (d + 1) - place - 1) - 1
                a, b = nodes[at]
                weight = 1 if d == context_tree.DEPTH else math.exp(kt(a, b) - math.log(2) - weighted[at])
                one, share = one + share * weight * (b + .5) / (a + b + 1), share * (1 - weight)
            want += math.log10(one if key >> place & 1 else 1 - one)
        assert chance == pytest.approx(want)


def test_rare_language_keeps_its_contexts_and_word_order_counts(spark):
    common = [(i, " ".join([prose(i, 3000)] * 10), "common") for i in range(40)]
    own = "zuvo kepi wadu"
    rare = [(100, own, "rare"), (101, own, "rare"), (102, own, "rare"), (103, "wadu kepi zuvo", "rare")]
    scores = lambda rows: by_id(context_tree.score_texts(spark.createDataFrame(rows, DOCS), F.col("doc_id") >= 102))
    got, alone = scores(common + rare), scores(rare)
    assert got[102]["base_score"] == pytest.approx(got[103]["base_score"]) and got[102]["score"] > got[103]["score"] + 1
    # other languages change only the chance of the language, which both texts share
    assert got[102]["score"] - got[103]["score"] == pytest.approx(alone[102]["score"] - alone[103]["score"], abs=1e-4)


def test_toxicity_on_held_out_texts(spark, docs, no_docs):
    # made-up texts, every third one with invented abuse
    rows = [(i, prose(i, 60) + (" you zabrak zabrakin, you " if i % 3 == 0 else "") + prose(-i, 20), "", float(i % 3 == 0))
            for i in range(1, 301)]
    table = spark.createDataFrame(rows, DOCS + ", label double")
    scores = by_id(toxicity.score_toxicity(table.drop("label"), table.select("doc_id", "label"), F.col("doc_id") % 5 == 0))
    assert sum(r["predicted"] != (i % 3 == 0) for i, r in scores.items() if r["held_out"]) <= 2
    none = table.select("doc_id", "label").limit(0)
    assert {r["score"] for r in toxicity.score_toxicity(docs, none, F.lit(False)).collect()} == {0.0}
    assert toxicity.score_toxicity(no_docs, none, F.lit(False)).count() == 0


def test_word_hashes_tell_words_apart():
    import pyarrow as pa
    found = words.split_words(pa.array([None, "a a\0 b", "", "12345678 123456789 12345678", "\x1c a"]))
    hashes = found.hashes().tolist()
    assert found.counts.tolist() == [0, 3, 0, 3, 2]
    assert hashes[3] == hashes[5] and hashes[0] == hashes[7] and len(set(hashes)) == 6


def test_fingerprints_by_mask_are_never_broadcast(spark):
    nodes = spark.range(100).select(F.col("id").alias("node"), F.xxhash64("id").alias("fingerprint"))
    plan = simhash.link_fingerprints(nodes)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
