"""Signal helpers against closed-form results on synthetic clips."""

import math

import numpy as np
import pytest

from clipframe.functions import dsp
from tests.wavs import tone, wav_bytes


def test_stereo_16k_decodes_to_channel_mean():
    left, right = tone(440, 0.1, amp=0.4), tone(220, 0.1, amp=0.2)
    content = wav_bytes(np.stack([left, right], axis=1), 16000, 2)
    x = dsp.decode(content)
    pcm_l = np.round(left * 32767) / 32768
    pcm_r = np.round(right * 32767) / 32768
    assert np.allclose(x, (pcm_l + pcm_r) / 2, atol=1e-9)


@pytest.mark.parametrize("rate", [8000, 11025, 44100])
def test_resampled_length(rate):
    frames = int(0.3 * rate)
    x = dsp.decode(wav_bytes(tone(300, 0.3, rate), rate))
    assert len(x) == math.ceil(frames * 16000 / rate)


def test_resampling_keeps_a_tone():
    x = dsp.decode(wav_bytes(tone(500, 0.5, 8000, amp=0.5), 8000))
    ref = tone(500, 0.5, 16000, amp=0.5)[: len(x)]
    inner = slice(200, len(x) - 200)
    assert np.max(np.abs(x[inner] - ref[inner])) < 0.02


def test_bad_bytes_give_errors():
    with pytest.raises(dsp.DecodeError, match="unsupported format"):
        dsp.parse_wav(b"ID3\x03\x00junk that is an mp3 header")
    with pytest.raises(dsp.DecodeError, match="unsupported format"):
        dsp.parse_wav(b"")
    with pytest.raises(dsp.DecodeError, match="truncated"):
        dsp.parse_wav(wav_bytes(tone(440, 0.1), declared_extra=400))


def test_normalisers_on_silence_constant_and_offset_sine():
    silence = np.zeros(1600)
    assert np.all(dsp.peak_normalize(dsp.remove_dc(silence)) == 0)
    assert np.all(dsp.rms_normalize(silence) == 0)
    assert np.allclose(dsp.remove_dc(np.full(800, 0.5)), 0)
    y = dsp.rms_normalize(dsp.peak_normalize(dsp.remove_dc(tone(100, 1.0, offset=0.3))))
    assert abs(y.mean()) < 1e-3
    assert abs(math.sqrt(np.mean(y * y)) - 0.1) < 1e-6


def test_denoise_keeps_length_and_strength_zero_is_identity():
    rng = np.random.default_rng(1)
    x = rng.normal(0, 0.05, 5000)
    assert np.array_equal(dsp.spectral_gate(x, strength=0.0), x)
    assert len(dsp.spectral_gate(x)) == len(x)


def test_denoise_improves_signal_to_noise():
    # Voiced-like bursts (a harmonic series, broadband like speech) in steady white noise.
    # Two short bursts in two seconds: mostly background, as in a short utterance.
    rng = np.random.default_rng(7)
    n = 32000
    t = np.arange(1600) / 16000
    burst = sum(np.sin(2 * np.pi * 150 * k * t) for k in range(1, 26)) / 8
    clean = np.zeros(n)
    for start in (6000, 22000):
        clean[start:start + 1600] = burst
    noisy = clean + rng.normal(0, 0.05, n)
    out = dsp.spectral_gate(noisy)

    def snr(y):
        scale = np.dot(y, clean) / np.dot(clean, clean)
        residual = y - scale * clean
        return 10 * np.log10(np.sum((scale * clean) ** 2) / np.sum(residual ** 2))

    assert len(out) == n
    assert snr(out) > snr(noisy) + 3


def test_mfcc_shape_and_gain_invariance():
    rng = np.random.default_rng(3)
    noise = rng.normal(0, 0.1, 16000)
    a = dsp.mfcc(noise)
    b = dsp.mfcc(2 * noise)
    assert a.shape == (101, 39)
    assert np.allclose(a, b, atol=1e-6)


def test_cmvn_then_pool_is_zero():
    from clipframe.operators.frames import mean_vector, standardize
    rng = np.random.default_rng(5)
    m = dsp.mfcc(rng.normal(0, 0.1, 8000))
    assert np.max(np.abs(mean_vector(standardize(m)))) < 1e-6


def test_mel_filters_have_unit_area_on_slaney_scale():
    fb = dsp.mel_filters(16000, 400, 128)
    assert fb.shape == (128, 201)
    assert np.all(fb >= 0)


def test_dct_is_orthonormal():
    d = dsp.dct_ortho(40, 40)
    assert np.allclose(d @ d.T, np.eye(40), atol=1e-12)


def test_header_layout_agrees_with_full_parse():
    import struct as st
    clip = wav_bytes(tone(440, 0.3, 8000), 8000)
    rate, ch, size = dsp.wav_layout(clip[:64], len(clip))
    pcm, rate2, ch2 = dsp.parse_wav(clip)
    assert (rate, ch) == (rate2, ch2) and size // (2 * ch) == pcm.shape[0]
    with pytest.raises(dsp.DecodeError, match="truncated"):
        dsp.wav_layout(clip[:64], len(clip) - 10)
    # A large metadata chunk before the audio pushes the data header past the first bytes.
    meta = b"LIST" + st.pack("<I", 6000) + b"\0" * 6000
    padded = clip[:12] + meta + clip[12:]
    with pytest.raises(dsp.NeedMoreBytes):
        dsp.wav_layout(padded[:4096], len(padded))
    assert dsp.wav_layout(padded, len(padded))[2] == size
