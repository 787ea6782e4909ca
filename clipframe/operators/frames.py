"""Operators on frame-major matrices (``ARRAY<ARRAY<...>>``, one inner array per frame).

Each is a row-local, Arrow-batched pandas UDF: a clip's matrix never leaves its row (no
shuffle) and the arithmetic is one vectorised NumPy call per clip. Spark's array lambdas
were measured instead and rejected: a per-clip statistic used inside ``transform`` is
re-evaluated for every element, which makes normalising a long clip quadratic.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, DoubleType

from clipframe.functions.times import newest_first
from clipframe.operators.latest import first_rows

# Guards against division by zero in normalisation.
L2_EPS = 1e-9
STD_EPS = 1e-6

_VECTOR = ArrayType(DoubleType())
_MATRIX = ArrayType(ArrayType(DoubleType()))


def latest_encoding(encoder_frames: DataFrame) -> DataFrame:
    """One encoder row per link: the latest ``encoded_at``, ties by smallest encoder."""
    return first_rows(encoder_frames, "audio_url", [newest_first(encoder_frames, "encoded_at")],
                      ["encoder", "encoded_at", "frames"])


def latest_values(encoder_frames: DataFrame, values: dict[str, Column]) -> DataFrame:
    """Per link, ``values`` computed on its latest encoder row (ties: smallest encoder).

    The expressions run on every row before the reduction, so only their (small) results
    cross the shuffle, never the frame matrices."""
    names = list(values)
    rows = encoder_frames.select("audio_url", "encoded_at", "encoder",
                                 *[c.alias(n) for n, c in values.items()])
    pick = F.min(F.struct(newest_first(rows, "encoded_at"), F.col("encoder"), *[F.col(n) for n in names]))
    return rows.groupBy("audio_url").agg(pick.alias("__best")).select(
        "audio_url", *[F.col(f"__best.{n}").alias(n) for n in names])


def to_matrix(frames) -> np.ndarray | None:
    """Frames of one row as a (T, W) float64 matrix; None for a null row."""
    if frames is None:
        return None
    if len(frames) == 0:
        return np.zeros((0, 0))
    return np.stack([np.asarray(f, dtype=np.float64) for f in frames])


def mean_vector(m: np.ndarray) -> np.ndarray | None:
    return None if m is None or m.shape[0] == 0 else m.mean(axis=0)


def unit_vector(v: np.ndarray | None, eps: float = L2_EPS) -> np.ndarray | None:
    return None if v is None else v / (np.sqrt(np.sum(v * v)) + eps)


def standardize(m: np.ndarray, eps: float = STD_EPS) -> np.ndarray:
    if m.shape[0] == 0:
        return m
    return (m - m.mean(axis=0)) / (m.std(axis=0) + eps)


def softmax_pool(m: np.ndarray, w: np.ndarray, b: float) -> np.ndarray | None:
    if m is None or m.shape[0] == 0:
        return None
    s = m @ w + b
    a = np.exp(s - s.max())
    return (a / a.sum()) @ m


def _vectors(values) -> pd.Series:
    return pd.Series([None if v is None else v.tolist() for v in values], dtype=object)


@pandas_udf(_VECTOR)
def frame_mean(frames: pd.Series) -> pd.Series:
    """Mean over frames per coefficient; null for a clip without frames."""
    return _vectors(mean_vector(to_matrix(f)) for f in frames)


@pandas_udf(_VECTOR)
def mean_pool_l2(frames: pd.Series) -> pd.Series:
    """Mean over frames, then unit length; null for a clip without frames."""
    return _vectors(unit_vector(mean_vector(to_matrix(f))) for f in frames)


@pandas_udf(_MATRIX)
def cmvn(frames: pd.Series) -> pd.Series:
    """Per coefficient (c - mean) / (population std + 1e-6); no frames gives an empty matrix."""
    out = []
    for f in frames:
        m = to_matrix(f)
        out.append(None if m is None else [row.tolist() for row in standardize(m)])
    return pd.Series(out, dtype=object)


def attention_pool(frames: Column, w: list[float], b: float) -> Column:
    """Softmax over time of w . frame + b, then the weighted sum of frames."""
    wv = np.asarray(w, dtype=np.float64)
    bias = float(b)

    @pandas_udf(_VECTOR)
    def _pool(col: pd.Series) -> pd.Series:
        return _vectors(softmax_pool(to_matrix(f), wv, bias) for f in col)

    return _pool(frames)


def pooled_embeddings(encoder_frames: DataFrame) -> DataFrame:
    """Unit-length pooled embedding per link (null for a clip without frames)."""
    return latest_values(encoder_frames, {"embedding": mean_pool_l2("frames")})
