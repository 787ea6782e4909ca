"""Recognise the language of clips by their sound.

Every language is a Gaussian cloud of pooled embeddings, and all share one covariance. The model is
nothing but sums over the clips, so a clip's own share can be taken out again before it is judged:
each clip gets the answer of a model trained on all others, from one pass over the table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.functions import pandas_udf

# Added to the variance of every direction, so that few clips give a usable covariance too.
RIDGE = 1e-5


@dataclass
class LanguageSums:
    """Clips and summed embeddings of each language, and the summed outer products of all embeddings."""

    languages: list[str]
    counts: np.ndarray
    sums: np.ndarray
    products: np.ndarray


def sum_languages(clips: DataFrame) -> LanguageSums:
    """Sum the embeddings of all clips that state a language. Partitions are summed where they lie; what
    reaches the driver has one vector per language and one matrix."""

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums, products = {}, 0
        for pdf in batches:
            x = np.stack(pdf["embedding"].to_numpy())
            products = products + x.T @ x
            for language, at in pdf.groupby("stated").indices.items():
                sums[language] = sums.get(language, 0) + np.append(x[at].sum(axis=0), len(at))
        if sums:
            yield pd.DataFrame({"language": [*sums, None], "part": [*sums.values(), products.ravel()]})

    parts = clips.where("stated IS NOT NULL").select("stated", "embedding").mapInPandas(partial, "language string, part array<double>")
    totals = parts.select("language", F.posexplode("part")).groupBy("language", "pos").agg(F.sum("col").alias("total"))
    rows = totals.groupBy("language").agg(F.transform(F.array_sort(F.collect_list(F.struct("pos", "total"))), lambda r: r.total)
                                          .alias("totals")).collect()
    of = {r["language"]: np.array(r["totals"]) for r in rows}
    products = of.pop(None, np.zeros(0))
    width = int(round(len(products) ** 0.5))
    languages = sorted(of)
    table = np.stack([of[name] for name in languages]) if of else np.zeros((0, width + 1))
    return LanguageSums(languages, table[:, -1], table[:, :-1], products.reshape(width, width))


def judge(x: np.ndarray, own: np.ndarray, model: LanguageSums) -> np.ndarray:
    """Probability of each language for every embedding, by all clips but the judged one. ``own`` is the
    number of the language under which the model holds the clip, or -1. A row is zero if no clip is left."""
    rows, held = np.arange(len(x)), own >= 0
    total = model.counts.sum()
    means = model.sums / model.counts[:, None]
    scatter = model.products - model.sums.T @ means + total * RIDGE * np.eye(x.shape[1])
    whiten = np.linalg.inv(np.linalg.cholesky(scatter)).T
    x, means = x @ whiten, means @ whiten
    counts = np.tile(model.counts, (len(x), 1))
    counts[rows[held], own[held]] -= 1
    apart = x[:, None, :] - means
    # without the clip its language's mean moves away from it, and the scatter loses one outer product
    off = np.where(held[:, None], apart[rows, own], 0.0)
    before = model.counts[own]
    grown = np.where(held & (before > 1), before / np.maximum(before - 1, 1), 0.0)
    apart[rows[held], own[held]] *= grown[held, None]
    along = np.einsum("nld,nd->nl", apart, off)
    left = np.maximum(1 - grown * (off * off).sum(axis=1), 1e-12)
    distance = (apart * apart).sum(axis=2) + (grown / left)[:, None] * along ** 2
    freedom = np.maximum(total - held - (counts > 0).sum(axis=1), 1)
    score = np.where(counts > 0, np.log(np.maximum(counts, 1)) - freedom[:, None] * distance / 2, -np.inf)
    best = score.max(axis=1, keepdims=True)
    chance = np.exp(score - np.where(np.isfinite(best), best, 0))
    return chance / np.maximum(chance.sum(axis=1, keepdims=True), 1e-300)


def recognise_languages(clips: DataFrame) -> DataFrame:
    """``clips`` (with ``embedding`` and the language ``stated``, which may be null) and the language
    ``recognised`` in each by the other clips, with its ``probability``. Both are null if no other clip
    states a language. Clips need an embedding; a repeated row counts as a clip of its own."""
    model = sum_languages(clips)
    number = {name: i for i, name in enumerate(model.languages)}

    @pandas_udf("recognised string, probability double")
    def recognise(embedding: pd.Series, stated: pd.Series) -> pd.DataFrame:
        if not number or embedding.empty:
            return pd.DataFrame({"recognised": [None] * len(embedding), "probability": [None] * len(embedding)})
        chances = judge(np.stack(embedding.to_numpy()), np.array([number.get(s, -1) for s in stated]), model)
        best = chances.argmax(axis=1)
        found = chances.max(axis=1)
        return pd.DataFrame({"recognised": [model.languages[i] if p > 0 else None for i, p in zip(best, found)],
                             "probability": [min(p, 1.0) if p > 0 else None for p in found]})

    return clips.withColumn("__r", recognise("embedding", "stated")).select(*clips.columns, "__r.*")
