"""Most similar training clips against comparing all pairs."""

import numpy as np
import pytest

from clipframe.operators import similarity
from clipframe.operators.frames import pooled_embeddings
from clipframe.plans import leakage, splits
from clipframe.sources.tables import read_table


def test_matches_are_near_the_true_highest(spark, sf_dir):
    clips = {r.audio_url: r for r in splits.fair_split_available(spark, sf_dir).join(
        pooled_embeddings(read_table(spark, sf_dir, "encoder_frames")), "audio_url").where("embedding IS NOT NULL").collect()}
    train = [u for u, r in clips.items() if r.split == "train"]
    stored = np.array([clips[u].embedding for u in train])
    got = {r.audio_url: r for r in leakage.split_leakage_audit(spark, sf_dir).collect()}
    assert got.keys() == {u for u, r in clips.items() if r.split == "test"} and got
    for url, r in got.items():
        assert r.similarity >= (stored @ np.array(clips[url].embedding)).max() - 0.01
        assert r.similarity == pytest.approx(np.dot(clips[url].embedding, clips[r.train_url].embedding), abs=1e-9)
        assert clips[r.train_url].split == "train" and r.same_label == (clips[url].label == clips[r.train_url].label)


@pytest.mark.parametrize("block", [50_000, 7])
def test_clustered_copied_and_zero_vectors(spark, monkeypatch, block):
    """Made-up vectors around a few centres, a third of them equal."""
    monkeypatch.setattr(similarity, "BLOCK", block)
    pick = np.random.default_rng(1)
    centres = pick.normal(size=(30, 8))
    points = centres[pick.integers(0, 30, 600)] + 0.1 * pick.normal(size=(600, 8))
    points[::3] = points[0]
    points /= np.linalg.norm(points, axis=1)[:, None]
    points[5] = points[403] = 0
    rows = [(f"v{i}", p.tolist()) for i, p in enumerate(points)]
    table = lambda r: spark.createDataFrame(r, "id string, vector array<double>").repartition(3)
    compared = []
    cells = similarity._best_in_cells
    monkeypatch.setattr(similarity, "_best_in_cells", lambda q, i, w: (compared.append(q.join(i, "cell").count()), cells(q, i, w))[1])
    got = {r.query: r for r in similarity.most_similar(table(rows[400:]), table(rows[:400])).collect()}
    true = (points[400:] @ points[:400].T).max(axis=1)
    assert len(got) == 200
    assert all(got[f"v{400 + i}"].similarity >= t - 0.01 for i, t in enumerate(true))
    assert sum(compared) < 200 * 267 / 3  # pairs compared, of queries and different items
    assert similarity.most_similar(table(rows[:3]), table(rows[:3]).limit(0)).count() == 0
