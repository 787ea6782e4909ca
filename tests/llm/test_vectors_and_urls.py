"""Vector search and URL rules against brute force."""

import re

import numpy as np
from pyspark.sql import functions as F

from clipframe.llm import url_filter, vector_search


def test_nearest_vectors_match_brute_force(spark):
    pick = np.random.default_rng(1)
    table = pick.standard_normal((600, 16)).astype(np.float32)
    table[5] = table[3]
    rows = [(i, v.tolist()) for i, v in enumerate(table)]
    odd = [(700, None), (720, [0.0] * 16), (740, [float("nan")] * 16), (760, [None] * 16), (None, [1.0] * 16)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = {}
    for r in vector_search.nearest_vectors(df, F.col("vec_id") % 20 == 0, 10).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert got.keys() == {i for i in range(0, 600, 20)}
    hits, exact = 0, table.astype(float)
    for q, found in got.items():
        scores = exact @ exact[q]
        best = sorted((i for i in range(600) if i != q), key=lambda i: (-round(scores[i], 9), i))[:10]
        hits += len({i for i, _ in found} & set(best))
        assert all(abs(scores[i] - s) < 1e-9 for i, s in found) and len(found) == 10
    assert hits >= 0.97 * 10 * len(got)


def test_few_and_no_vectors(spark):
    df = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, [1.0, 1.0])], "vec_id long, embedding array<double>")
    rows = vector_search.nearest_vectors(df, F.col("vec_id") == 0).collect()
    assert [(r["rank"], r["vec_id"]) for r in sorted(rows, key=lambda r: r["rank"])] == [(1, 1), (2, 2)]
    assert vector_search.nearest_vectors(df.limit(0), F.col("vec_id") == 0).count() == 0


def test_shared_ids_repeated_rows_and_two_lengths(spark):
    """Made-up vectors: id 0 has two vectors, one of them twice; ids 7 to 9 are longer than the others."""
    short = [(0, [1.0, 0.0]), (0, [0.0, 1.0]), (0, [0.0, 1.0]), (1, [1.0, 0.1]), (2, [0.1, 1.0]), (3, [0.5, 0.5])]
    rows = short + [(i, [1.0, float(i), 2.0]) for i in (7, 8, 9)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3)
    got = vector_search.nearest_vectors(df, F.col("vec_id").isin(0, 7), k=2).collect()
    found = sorted((r["query_id"], r["rank"], r["vec_id"], r["score"]) for r in got)
    assert found == [(0, 1, 1, 1.0), (0, 1, 2, 1.0), (0, 2, 3, 0.5), (0, 2, 3, 0.5), (7, 1, 9, 68.0), (7, 2, 8, 61.0)]


def test_globs_match_like_patterns():
    globs = ["*.a.b/x**", "**zz", ".abc", "*q*/**r**", "**", "*", "a" * 130 + "**", "**é*"]
    patterns = [re.compile("(?s)" + re.escape(g).replace(r"\*\*", ".*").replace(r"\*", "[^/]*")) for g in globs]
    texts = ["", ".a.b/x", ".c.a.b/xyz", ".a.b", ".zz", ".abc", ".abcd", ".q.c/r", ".c/qr", "a" * 130, "a" * 131 + "/", "/é.", "é/"]
    got = url_filter.GlobAutomaton(globs).match([t.encode() for t in texts])
    assert got.tolist() == [[bool(p.fullmatch(t)) for p in patterns] for t in texts]


def test_url_verdicts(spark):
    rules = [url_filter.HostRule("allow", "org", "/"), url_filter.HostRule("block", "a.org", "/x/")]
    urls = {"http://A.org/x/1?q": ("a.org/x/", "block"), "http://b.a.org/x": ("org/", "allow"), "http://ba.org/x/1": ("org/", "allow"),
            "http://org": (None, "allow"), "no url": (None, "allow"), None: (None, "allow"), "": (None, "allow"),
            "http://c.net/a.org/x/": (None, "allow"), "http://my-casino.net/": (None, "block"), "http://c.net/" + "y" * 50_000: (None, "allow")}
    pages = spark.createDataFrame([(i, u, "r") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    got = {r["page_id"]: (r["rule"], r["verdict"]) for r in url_filter.judge_urls(pages, rules, ["*casino**"]).collect()}
    assert got == dict(enumerate(urls.values()))
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0
