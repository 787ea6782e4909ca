"""Column expressions over the media fetch log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# Byte size column of a media index (see ``media_index``); present instead of the bytes.
SIZE = "content_bytes"


def content_size(columns) -> Column:
    """Byte size of a fetch row's content (null when there is none): the stored size of a
    media index, or the length of the bytes of a raw fetch log."""
    return F.col(SIZE) if SIZE in columns else F.octet_length(F.col("content"))


def fetch_answered() -> Column:
    """No error and no HTTP error status, whether or not any bytes came."""
    status = F.col("http_status")
    return F.col("error").isNull() & (status.isNull() | status.between(200, 299))


def fetch_succeeded(columns=("content",)) -> Column:
    """A fetch counts when it raised no error, returned bytes, and had no HTTP error status.

    Pass the frame's ``columns`` so a media index is judged by its stored size and the clip
    bytes are never read."""
    size = content_size(columns)
    return fetch_answered() & size.isNotNull() & (size > 0)


def media_index(media: DataFrame) -> DataFrame:
    """The fetch log without the bytes: size and detected format per row. Built once after
    fetching, it lets every metadata job skip reading clip bytes."""
    return media.select("audio_url", "path", "http_status", "error", "fetched_at",
                        F.octet_length("content").alias(SIZE),
                        F.when(F.col("content").isNotNull(), sniff_format("content")).alias("format"))


def _byte(content: Column, pos: int) -> Column:
    """Unsigned value of the byte at 1-based ``pos`` (null past the end)."""
    return F.conv(F.hex(F.substring(content, pos, 1)), 16, 10).cast("int")


def sniff_format(content="content") -> Column:
    """Container format from the leading bytes: wav, aac, mp3, html, empty or other."""
    c = F.col(content) if isinstance(content, str) else content
    b0, b1 = _byte(c, 1), _byte(c, 2)
    is_wav = (F.substring(c, 1, 4) == F.lit(b"RIFF")) & (F.substring(c, 9, 4) == F.lit(b"WAVE"))
    is_aac = (b0 == 0xFF) & (b1.bitwiseAND(0xF6) == 0xF0)
    is_mp3 = (F.substring(c, 1, 3) == F.lit(b"ID3")) | ((b0 == 0xFF) & (b1.bitwiseAND(0xE0) == 0xE0))
    # The first byte after any leading blanks; the anchored match stops there.
    is_html = F.regexp_extract(c.cast("string"), r"^[ \t\n\r\f\x0B]*(.)", 1) == "<"
    return (F.when(is_wav, "wav")
            .when(is_aac, "aac")
            .when(is_mp3, "mp3")
            .when(is_html, "html")
            .when(F.octet_length(c) == 0, "empty")
            .otherwise("other"))
