"""Audio stages turn clips into samples a few at a time, whatever the size of the batches they get."""

import pyarrow as pa
import pytest

from clipframe.operators import audio
from tests.wavs import tone, wav_bytes


class OneBatch:
    """Stands for a table whose clips reach a stage in a single batch; gives the batches that come out."""

    def __init__(self, clips: int):
        content = wav_bytes(tone(440, 2.0))  # made up for the test
        self.batch = pa.RecordBatch.from_pydict({"path": [str(i) for i in range(clips)], "content": [content] * clips})

    def select(self, *columns):
        return self

    def mapInArrow(self, stage, schema):
        return list(stage(iter([self.batch])))


@pytest.mark.parametrize("stage", [
    audio.peak_normalize,
    audio.denoise,
    audio.rms_normalize,
    audio.remove_dc,
    audio.preprocess_audio,
    audio.decode_audio,
    audio.mfcc,
    audio.embed_frames,
])
def test_clips_are_worked_on_a_few_at_a_time(spark, stage):
    out = stage(OneBatch(80))
    assert [p for b in out for p in b.column("path").to_pylist()] == [str(i) for i in range(80)]
    assert max(b.num_rows for b in out) * 64044 <= audio.SLICE_BYTES + 64044
