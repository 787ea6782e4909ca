"""Builders for small synthetic PCM WAV clips used by the tests (made up for the tests)."""

import struct

import numpy as np


def wav_bytes(samples: np.ndarray, rate: int = 16000, channels: int = 1, declared_extra: int = 0) -> bytes:
    """16-bit PCM WAV of float samples in [-1, 1] (frames x channels, or 1-D for mono)."""
    x = np.asarray(samples, dtype=np.float64)
    if x.ndim == 1:
        x = x[:, None].repeat(channels, axis=1)
    pcm = np.clip(np.round(x * 32767), -32768, 32767).astype("<i2").tobytes()
    fmt = struct.pack("<HHIIHH", 1, channels, rate, rate * channels * 2, channels * 2, 16)
    data_size = len(pcm) + declared_extra
    body = b"WAVE" + b"fmt " + struct.pack("<I", 16) + fmt + b"data" + struct.pack("<I", data_size) + pcm
    return b"RIFF" + struct.pack("<I", 4 + len(body) - 4) + body


def tone(freq: float, seconds: float, rate: int = 16000, amp: float = 0.5, offset: float = 0.0) -> np.ndarray:
    t = np.arange(int(seconds * rate)) / rate
    return offset + amp * np.sin(2 * np.pi * freq * t)
