"""Per-clip signal helpers used inside Arrow-batched Spark stages.

They work on one clip's NumPy samples; Spark partitions the clips and runs these per row
inside ``mapInPandas`` / pandas UDFs. The definitions follow the published methods:
PCM WAV (RIFF), band-limited Fourier resampling, short-time Fourier transforms with a
periodic Hann window, Slaney's area-normalised mel filter bank, the orthonormal DCT-II
(Davis and Mermelstein, 1980) and non-stationary spectral gating (Sainburg et al., 2020).
"""

from __future__ import annotations

import math
import struct
from functools import lru_cache

import numpy as np

TARGET_RATE = 16000
UNSUPPORTED = "unsupported format"
TRUNCATED = "truncated"


class DecodeError(ValueError):
    pass


def is_pcm16(fmt: tuple, chunk: bytes) -> bool:
    """Whether a format chunk describes 16-bit PCM; the extensible format names its real one from
    byte 24 on."""
    audio_format, channels, rate, _, _, bits = fmt
    if audio_format == 0xFFFE and len(chunk) >= 26:
        audio_format = struct.unpack("<H", chunk[24:26])[0]
    return audio_format == 1 and bits == 16 and channels >= 1 and rate > 0


def parse_wav(content: bytes) -> tuple[np.ndarray, int, int]:
    """Return (int16 samples shaped frames x channels, sample rate, channels).

    Raises DecodeError('unsupported format') for anything but 16-bit PCM WAV and
    DecodeError('truncated') when the data chunk is shorter than it declares."""
    if content is None or len(content) < 12 or content[:4] != b"RIFF" or content[8:12] != b"WAVE":
        raise DecodeError(UNSUPPORTED)
    pos, fmt, data = 12, None, None
    n = len(content)
    while pos + 8 <= n:
        cid = content[pos:pos + 4]
        size = struct.unpack("<I", content[pos + 4:pos + 8])[0]
        body = pos + 8
        if cid == b"fmt ":
            if body + 16 > n:
                raise DecodeError(TRUNCATED)
            fmt = struct.unpack("<HHIIHH", content[body:body + 16])
            supported = is_pcm16(fmt, content[body:body + 26])
        elif cid == b"data":
            if fmt is None or not supported:
                raise DecodeError(UNSUPPORTED)
            if body + size > n:
                raise DecodeError(TRUNCATED)
            data = (body, size)
            break
        pos = body + size + (size & 1)
    if fmt is None or data is None:
        raise DecodeError(UNSUPPORTED)
    _, channels, rate, _, _, _ = fmt
    start, size = data
    frames = size // (2 * channels)
    pcm = np.frombuffer(content, dtype="<i2", count=frames * channels, offset=start)
    return pcm.reshape(frames, channels), rate, channels


class NeedMoreBytes(Exception):
    """The data chunk header lies beyond the bytes given."""


def wav_layout(head: bytes, total: int) -> tuple[int, int, int]:
    """(sample rate, channels, data bytes) of a 16-bit PCM WAV from its leading bytes and
    total size. Raises DecodeError like ``parse_wav``, or NeedMoreBytes when ``head`` ends
    before the data chunk header."""
    if head is None or len(head) < 12 or head[:4] != b"RIFF" or head[8:12] != b"WAVE":
        if head is not None and len(head) < 12 and total > len(head):
            raise NeedMoreBytes()
        raise DecodeError(UNSUPPORTED)
    pos, fmt = 12, None
    while pos + 8 <= total:
        if pos + 8 > len(head):
            raise NeedMoreBytes()
        cid = head[pos:pos + 4]
        size = struct.unpack("<I", head[pos + 4:pos + 8])[0]
        body = pos + 8
        if cid == b"fmt ":
            if body + 16 > total:
                raise DecodeError(TRUNCATED)
            if body + 16 > len(head):
                raise NeedMoreBytes()
            fmt = struct.unpack("<HHIIHH", head[body:body + 16])
            supported = is_pcm16(fmt, head[body:body + 26])
        elif cid == b"data":
            if fmt is None or not supported:
                raise DecodeError(UNSUPPORTED)
            if body + size > total:
                raise DecodeError(TRUNCATED)
            return fmt[2], fmt[1], size
        pos = body + size + (size & 1)
    raise DecodeError(UNSUPPORTED)


def wav_duration(content: bytes) -> float | None:
    """Seconds of audio in a decodable WAV, None otherwise."""
    try:
        pcm, rate, _ = parse_wav(content)
    except DecodeError:
        return None
    return pcm.shape[0] / rate


def mono(pcm: np.ndarray) -> np.ndarray:
    """Channel mean of value / 32768 as float64."""
    return (pcm.astype(np.float64) / 32768.0).mean(axis=1)


def resample(x: np.ndarray, rate: int, target: int = TARGET_RATE) -> np.ndarray:
    """Band-limited Fourier resampling to ceil(len * target / rate) samples."""
    n = len(x)
    if rate == target or n == 0:
        return x.copy()
    m = int(math.ceil(n * target / rate))
    spec = np.fft.rfft(x)
    keep = min(len(spec), m // 2 + 1)
    out = np.zeros(m // 2 + 1, dtype=complex)
    out[:keep] = spec[:keep]
    if m < n and m % 2 == 0:
        out[-1] = out[-1].real
    return np.fft.irfft(out, m) * (m / n)


def decode(content: bytes, target: int = TARGET_RATE) -> np.ndarray:
    pcm, rate, _ = parse_wav(content)
    return resample(mono(pcm), rate, target)


def remove_dc(x: np.ndarray) -> np.ndarray:
    return x - x.mean() if len(x) else x


def peak_normalize(x: np.ndarray, eps: float = 1e-9) -> np.ndarray:
    return x / (np.abs(x).max() + eps) if len(x) else x


def rms_normalize(x: np.ndarray, target: float = 0.1, eps: float = 1e-9) -> np.ndarray:
    return x * (target / math.sqrt(float(np.mean(x * x)) + eps)) if len(x) else x


def hann(n: int) -> np.ndarray:
    """Periodic Hann window."""
    return 0.5 - 0.5 * np.cos(2.0 * np.pi * np.arange(n) / n)


def _frames(x: np.ndarray, n_fft: int, hop: int) -> np.ndarray:
    padded = np.pad(x, (n_fft // 2, n_fft // 2))
    count = 1 + len(x) // hop
    need = (count - 1) * hop + n_fft
    if len(padded) < need:
        padded = np.pad(padded, (0, need - len(padded)))
    idx = np.arange(n_fft)[None, :] + hop * np.arange(count)[:, None]
    return padded[idx]


def stft(x: np.ndarray, n_fft: int, hop: int) -> np.ndarray:
    """Centred, zero-padded STFT: frames x (n_fft // 2 + 1) complex bins."""
    return np.fft.rfft(_frames(x, n_fft, hop) * hann(n_fft), axis=1)


def istft(spec: np.ndarray, n_fft: int, hop: int, length: int) -> np.ndarray:
    """Weighted overlap-add inverse of ``stft``, trimmed to ``length`` samples."""
    win = hann(n_fft)
    frames = np.fft.irfft(spec, n_fft, axis=1) * win
    total = n_fft + hop * (len(frames) - 1)
    out = np.zeros(total)
    norm = np.zeros(total)
    for i, f in enumerate(frames):
        out[i * hop:i * hop + n_fft] += f
        norm[i * hop:i * hop + n_fft] += win * win
    out = np.divide(out, norm, out=np.zeros_like(out), where=norm > 1e-10)
    start = n_fft // 2
    res = out[start:start + length]
    return np.pad(res, (0, length - len(res))) if len(res) < length else res


def _hz_to_mel(f):
    f = np.asarray(f, dtype=np.float64)
    lin = f / (200.0 / 3)
    log = 15.0 + np.log(np.maximum(f, 1e-10) / 1000.0) / (np.log(6.4) / 27.0)
    return np.where(f >= 1000.0, log, lin)


def _mel_to_hz(m):
    m = np.asarray(m, dtype=np.float64)
    lin = m * (200.0 / 3)
    log = 1000.0 * np.exp((np.log(6.4) / 27.0) * (m - 15.0))
    return np.where(m >= 15.0, log, lin)


@lru_cache(maxsize=8)
def mel_filters(rate: int, n_fft: int, n_mels: int = 128) -> np.ndarray:
    """Triangles of unit area over the FFT bins. Each spans two steps of an even grid on the Slaney mel
    scale and peaks between them."""
    bins = np.arange(n_fft // 2 + 1) * rate / n_fft
    grid = _mel_to_hz(np.linspace(0.0, float(_hz_to_mel(rate / 2)), n_mels + 2))
    return np.array([np.interp(bins, (low, peak, high), (0.0, 2.0 / (high - low), 0.0))
                     for low, peak, high in zip(grid, grid[1:], grid[2:])])


@lru_cache(maxsize=8)
def dct_ortho(n_in: int, n_out: int) -> np.ndarray:
    """Orthonormal DCT-II basis, n_out x n_in."""
    k = np.arange(n_out)[:, None]
    n = np.arange(n_in)[None, :]
    basis = np.cos(np.pi * k * (2 * n + 1) / (2 * n_in)) * math.sqrt(2.0 / n_in)
    basis[0] /= math.sqrt(2.0)
    return basis


def mfcc(x: np.ndarray, rate: int = TARGET_RATE, n_mfcc: int = 40, n_fft: int = 400, hop: int = 160,
         n_mels: int = 128, top_db: float = 80.0, drop_first: bool = True) -> np.ndarray:
    """Cepstral coefficients, frames x coefficients (coefficient 0 dropped by default)."""
    power = np.abs(stft(x, n_fft, hop)) ** 2
    mel = power @ mel_filters(rate, n_fft, n_mels).T
    db = 10.0 * np.log10(np.maximum(mel, 1e-10))
    db = np.maximum(db, db.max() - top_db)
    cep = db @ dct_ortho(n_mels, n_mfcc).T
    return cep[:, 1:] if drop_first else cep


def _moving_average(a: np.ndarray, width: int, axis: int) -> np.ndarray:
    """Centred moving average with shrinking windows at the edges."""
    width = max(1, int(width))
    if width == 1 or a.shape[axis] == 0:
        return a
    a = np.moveaxis(a, axis, 0)
    c = np.cumsum(np.concatenate([np.zeros((1,) + a.shape[1:]), a]), axis=0)
    n = a.shape[0]
    lo = np.clip(np.arange(n) - width // 2, 0, n)
    hi = np.clip(np.arange(n) + (width - width // 2), 0, n)
    out = (c[hi] - c[lo]) / (hi - lo).reshape((-1,) + (1,) * (a.ndim - 1))
    return np.moveaxis(out, 0, axis)


def spectral_gate(x: np.ndarray, rate: int = TARGET_RATE, strength: float = 0.8, n_fft: int = 1024,
                  hop: int = 256, floor_s: float = 2.0, thresh: float = 2.0, slope: float = 10.0,
                  smooth_hz: float = 500.0, smooth_ms: float = 50.0) -> np.ndarray:
    """Non-stationary spectral gating: a time-smoothed magnitude floor per frequency, a
    sigmoid mask on the excess over it, a smoothed mask, and gain 1 - strength * (1 - mask).
    Keeps the clip's length; strength 0 returns the input."""
    n = len(x)
    if n == 0 or strength == 0:
        return x.copy()
    spec = stft(x, n_fft, hop)
    mag = np.abs(spec)
    floor = _moving_average(mag, floor_s * rate / hop, axis=0)
    excess = (mag - floor) / np.maximum(floor, 1e-12)
    mask = 1.0 / (1.0 + np.exp(-slope * (excess - thresh)))
    mask = _moving_average(mask, smooth_hz / (rate / n_fft), axis=1)
    mask = _moving_average(mask, smooth_ms / 1000.0 * rate / hop, axis=0)
    gain = 1.0 - strength * (1.0 - mask)
    return istft(spec * gain, n_fft, hop, n)


def preprocess(content: bytes, strength: float = 0.8, target_rms: float = 0.1) -> np.ndarray:
    """Decode to mono 16 kHz, remove DC, peak-normalise, denoise, then scale to the RMS."""
    x = decode(content)
    x = peak_normalize(remove_dc(x))
    x = spectral_gate(x, TARGET_RATE, strength)
    return rms_normalize(x, target_rms)


def log_band_encoder(x: np.ndarray, rate: int = TARGET_RATE, width: int = 16,
                     frame_ms: float = 20.0) -> np.ndarray:
    """Frozen stand-in speech encoder: per-clip standardised input, one vector of ``width``
    log mel-band energies per 20 ms frame. A real encoder plugs in through ``embed_frames``."""
    if len(x) == 0:
        return np.zeros((0, width))
    x = (x - x.mean()) / (x.std() + 1e-7)
    hop = int(rate * frame_ms / 1000)
    n_fft = 2 * hop
    power = np.abs(stft(x, n_fft, hop)) ** 2
    return np.log(power @ mel_filters(rate, n_fft, width).T + 1e-6)
