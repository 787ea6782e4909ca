"""Audio operators: decode fetched clips and derive waveforms and cepstra.

Byte-level work (WAV parsing, resampling, denoising, cepstra) runs in Python stages that take
a few MB of clips at a time; element-wise rescaling of a waveform stays in
JVM array expressions. Relational work (picking one media row per path) happens before
any Python stage so filters and column pruning still reach the Parquet scan.
"""

from __future__ import annotations

from typing import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, StructType

from clipframe.functions import dsp
from clipframe.functions.media import fetch_answered, fetch_succeeded
from clipframe.functions.times import newest_first
from clipframe.operators.latest import first_rows

DECODED_SCHEMA = "path string, sample_rate int, n_samples int, samples array<float>, error string"
NATIVE_SCHEMA = "path string, rate int, samples array<double>"
WAVEFORM_SCHEMA = "path string, samples array<float>, error string"
FRAMES_SCHEMA = "path string, frames array<array<float>>, error string"
GRID_SCHEMA = "path string, frame int, time_s double, coeff int, z double"
# Clip bytes that a Python stage turns into samples at a time; samples take several times as much.
SLICE_BYTES = 2 << 20


def one_per_path(media: DataFrame) -> DataFrame:
    """Successful media rows, one per cache path (the latest fetch; ties by link)."""
    answered = media.filter(fetch_answered() & F.col("path").isNotNull())
    ok = answered.filter(fetch_succeeded(media.columns))
    return first_rows(ok, "path", [newest_first(ok, "fetched_at")], ["audio_url", "content"], candidates=answered)


def _small_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
    """The rows of each batch in frames of about ``SLICE_BYTES`` of content, besides at most one longer clip."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column("content")), 0).to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES)) + 1
        for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
            yield batch.slice(int(start), int(end - start)).to_pandas()


def map_clips(clips: DataFrame, run: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]], schema: str) -> DataFrame:
    """Apply ``run`` to frames of clips with a column content, whatever the size of Spark's batches, so that
    a worker's memory doesn't grow with the number of clips."""
    kinds = to_arrow_schema(StructType.fromDDL(schema))

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for out in run(_small_frames(batches)):
            yield pa.RecordBatch.from_pandas(out, kinds, preserve_index=False)
    return clips.mapInArrow(emit, schema)


def _decode_batches(it: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in it:
        rates, counts, samples, errors = [], [], [], []
        for content in pdf["content"]:
            try:
                y = dsp.decode(content).astype(np.float32)
                rates.append(dsp.TARGET_RATE)
                counts.append(len(y))
                samples.append(y)
                errors.append(None)
            except dsp.DecodeError as exc:
                rates.append(None)
                counts.append(None)
                samples.append(None)
                errors.append(str(exc))
        yield pd.DataFrame({"path": pdf["path"], "sample_rate": pd.array(rates, dtype="Int32"),
                            "n_samples": pd.array(counts, dtype="Int32"),
                            "samples": pd.Series(samples, dtype=object),
                            "error": errors})


def decode_audio(clips: DataFrame) -> DataFrame:
    """Mono 16 kHz samples per clip; undecodable content becomes a row with an error."""
    return map_clips(clips.select("path", "content"), _decode_batches, DECODED_SCHEMA)


def native_samples(clips: DataFrame, fn: Callable[[np.ndarray], np.ndarray] = lambda x: x) -> DataFrame:
    """Channel-mean samples at the clip's own rate, passed through ``fn``, for clips that
    decode; others are dropped. Runs in the same Python stage as the WAV parsing."""
    def run(it: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in it:
            paths, rates, samples = [], [], []
            for path, content in zip(pdf["path"], pdf["content"]):
                try:
                    pcm, rate, _ = dsp.parse_wav(content)
                except dsp.DecodeError:
                    continue
                paths.append(path)
                rates.append(rate)
                samples.append(fn(dsp.mono(pcm)))
            if paths:
                yield pd.DataFrame({"path": paths, "rate": pd.array(rates, dtype="Int32"),
                                    "samples": pd.Series(samples, dtype=object)})
    return map_clips(clips.select("path", "content"), run, NATIVE_SCHEMA)


def remove_dc(clips: DataFrame) -> DataFrame:
    """x - mean(x) at the clip's own rate."""
    return native_samples(clips, dsp.remove_dc)


def peak_normalize(clips: DataFrame, eps: float = 1e-9) -> DataFrame:
    """x / (max |x| + eps) at the clip's own rate; silence stays zeros."""
    return native_samples(clips, lambda x: dsp.peak_normalize(x, eps))


def rms_normalize(clips: DataFrame, target: float = 0.1, eps: float = 1e-9) -> DataFrame:
    """x * target / sqrt(mean(x^2) + eps) at the clip's own rate."""
    return native_samples(clips, lambda x: dsp.rms_normalize(x, target, eps))


def _waveform_stage(fn: Callable[[bytes], np.ndarray]):
    def run(it: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in it:
            out, errors = [], []
            for content in pdf["content"]:
                try:
                    out.append(fn(content).astype(np.float32))
                    errors.append(None)
                except dsp.DecodeError as exc:
                    out.append(None)
                    errors.append(str(exc))
            yield pd.DataFrame({"path": pdf["path"], "samples": pd.Series(out, dtype=object),
                                "error": errors})
    return run


def denoise(clips: DataFrame, strength: float = 0.8) -> DataFrame:
    """Decode and apply spectral gating at ``strength``; the clip keeps its length."""
    return map_clips(
        clips.select("path", "content"), _waveform_stage(lambda c: dsp.spectral_gate(dsp.decode(c), dsp.TARGET_RATE, strength)),
        WAVEFORM_SCHEMA)


def preprocess_audio(clips: DataFrame, strength: float = 0.8, target_rms: float = 0.1) -> DataFrame:
    """Decode, remove DC, peak-normalise, denoise and scale to the RMS, fused in one stage."""
    return map_clips(
        clips.select("path", "content"), _waveform_stage(lambda c: dsp.preprocess(c, strength, target_rms)), WAVEFORM_SCHEMA)


def _matrix_stage(fn: Callable[[bytes], np.ndarray]):
    def run(it: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in it:
            out, errors = [], []
            for content in pdf["content"]:
                try:
                    m = fn(content).astype(np.float32)
                    out.append([row for row in m])
                    errors.append(None)
                except dsp.DecodeError as exc:
                    out.append(None)
                    errors.append(str(exc))
            yield pd.DataFrame({"path": pdf["path"], "frames": pd.Series(out, dtype=object),
                                "error": errors})
    return run


def mfcc(clips: DataFrame, n_mfcc: int = 40, n_fft: int = 400, hop: int = 160,
         strength: float = 0.8) -> DataFrame:
    """Cepstra (coefficient 0 dropped) per 10 ms frame of each preprocessed clip."""
    def fn(content: bytes) -> np.ndarray:
        return dsp.mfcc(dsp.preprocess(content, strength), dsp.TARGET_RATE, n_mfcc, n_fft, hop)
    return map_clips(clips.select("path", "content"), _matrix_stage(fn), FRAMES_SCHEMA)


POOLED_SCHEMA = "path string, audio_url string, fetched_at timestamp_ntz, mfcc array<double>"


def pooled_cepstra(media_rows: DataFrame, standardize: bool = False, strength: float = 0.8) -> DataFrame:
    """Per fetch row, the cepstra of the preprocessed clip averaged over frames (39 values;
    with ``standardize`` each coefficient is first standardised over the clip, which makes
    the average zero). Undecodable clips get a null vector. Runs row by row, so the clip
    bytes never need to be shuffled before it."""
    def run(it: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in it:
            out = []
            for content in pdf["content"]:
                try:
                    m = dsp.mfcc(dsp.preprocess(content, strength))
                except dsp.DecodeError:
                    out.append(None)
                    continue
                if standardize:
                    m = (m - m.mean(axis=0)) / (m.std(axis=0) + 1e-6)
                out.append(m.mean(axis=0))
            yield pd.DataFrame({"path": pdf["path"], "audio_url": pdf["audio_url"],
                                "fetched_at": pdf["fetched_at"], "mfcc": pd.Series(out, dtype=object)})
    cols = media_rows.select("path", "audio_url", "fetched_at", "content")
    return map_clips(cols, run, POOLED_SCHEMA)


def embed_frames(clips: DataFrame, encoder_factory: Callable[[], Callable[[np.ndarray], np.ndarray]]
                 = lambda: dsp.log_band_encoder, strength: float = 0.8) -> DataFrame:
    """Run a frozen encoder over each preprocessed clip: one vector per 20 ms frame.

    ``encoder_factory`` is called once per Python worker batch iterator, so a model is
    loaded once and reused for every clip of the partition."""
    def run(it: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = encoder_factory()
        yield from _matrix_stage(lambda c: encoder(dsp.preprocess(c, strength)))(it)
    return map_clips(clips.select("path", "content"), run, FRAMES_SCHEMA)


def onnx_encoder_factory(model_path: str, input_name: str | None = None):
    """Factory for an ONNX speech encoder taking (1, samples) float32 and returning
    (1, frames, width); the model file must be readable from every executor."""
    def make():
        import onnxruntime as ort
        sess = ort.InferenceSession(model_path, providers=["CPUExecutionProvider"])
        name = input_name or sess.get_inputs()[0].name

        def encode(x: np.ndarray) -> np.ndarray:
            x = ((x - x.mean()) / (x.std() + 1e-7)).astype(np.float32)[None, :]
            return np.asarray(sess.run(None, {name: x})[0])[0]
        return encode
    return make


def mfcc_grid(clips: DataFrame, n_mfcc: int = 40, n_fft: int = 1024, hop: int = 512,
              eps: float = 1e-6) -> DataFrame:
    """Heat-map data of the unprocessed audio: cepstra with wider frames, z-scored over the
    whole matrix, in long form. Clips that fail to decode are skipped."""
    def run(it: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in it:
            parts = []
            for path, content in zip(pdf["path"], pdf["content"]):
                try:
                    m = dsp.mfcc(dsp.decode(content), dsp.TARGET_RATE, n_mfcc, n_fft, hop)
                except dsp.DecodeError:
                    continue
                z = (m - m.mean()) / (m.std() + eps)
                t, c = np.meshgrid(np.arange(z.shape[0]), np.arange(z.shape[1]), indexing="ij")
                parts.append(pd.DataFrame({"path": path, "frame": t.ravel().astype(np.int32),
                                           "time_s": t.ravel() * hop / dsp.TARGET_RATE,
                                           "coeff": (c.ravel() + 1).astype(np.int32),
                                           "z": z.ravel()}))
            if parts:
                yield pd.concat(parts, ignore_index=True)
    return map_clips(clips.select("path", "content"), run, GRID_SCHEMA)


@pandas_udf(DoubleType())
def _duration(content: pd.Series) -> pd.Series:
    out = []
    for clip in content:
        try:
            rate, channels, size = dsp.wav_layout(clip, len(clip or b""))
            out.append((size // (2 * channels)) / rate)
        except dsp.DecodeError:
            out.append(None)
    return pd.Series(out, dtype="float64")


def with_wav_duration(media: DataFrame, out: str = "duration_s") -> DataFrame:
    """Seconds of audio of each row's WAV content, from its header and size (null when not
    decodable)."""
    return media.withColumn(out, _duration("content"))
