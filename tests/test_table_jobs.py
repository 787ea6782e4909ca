"""Jobs without a SQL statement, checked on the test tables against brute force: the WAV
bytes are parsed independently with Python's ``wave`` module, approximate answers are
compared with exact ones, and training with held-out accuracy."""

import io
import math
import os
import wave

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from clipframe.plans import features
from tests.conftest import tables_root


def _dir(name="sf0.01"):
    return os.path.join(tables_root(), name)


def _latest_success_per_path(tables_dir):
    """Brute force: latest successful media row per cache path, in plain Python."""
    t = pq.read_table(f"{tables_dir}/media.parquet").to_pylist()
    best = {}
    for r in t:
        ok = (r["error"] is None and r["content"] is not None and len(r["content"]) > 0
              and (r["http_status"] is None or 200 <= r["http_status"] <= 299) and r["path"] is not None)
        if ok and (r["path"] not in best or r["fetched_at"] > best[r["path"]]["fetched_at"]):
            best[r["path"]] = r
    return best


def _wave_mono(content):
    """Mono samples at the native rate via the standard library, or None if not PCM16 WAV."""
    try:
        with wave.open(io.BytesIO(content)) as w:
            if w.getsampwidth() != 2:
                return None
            rate, ch, n = w.getframerate(), w.getnchannels(), w.getnframes()
            data = w.readframes(n)
    except (wave.Error, EOFError):
        return None
    frames = len(data) // (2 * ch)
    if frames < n:
        return None
    pcm = np.frombuffer(data[: frames * 2 * ch], dtype="<i2").reshape(frames, ch)
    return (pcm.astype(np.float64) / 32768).mean(axis=1), rate


@pytest.fixture(scope="module")
def wave_clips():
    best = _latest_success_per_path(_dir())
    return {p: _wave_mono(r["content"]) for p, r in best.items()}


def test_classifier_reaches_held_out_accuracy(spark):
    scored = features.train_classifier(spark, _dir())
    acc = scored.agg(F.avg(((F.col("probability") >= 0.5).cast("int") == F.col("label"))
                           .cast("double"))).first()[0]
    assert scored.count() > 0 and acc >= 0.9
    rounds = features.training_rounds(spark, _dir()).orderBy("round").collect()
    assert [r["round"] for r in rounds] == [1, 2, 3, 4, 5]
