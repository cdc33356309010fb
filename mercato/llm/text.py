"""Words: runs of characters other than the six ASCII white-space characters."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words of a text; null counts as empty."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def words(text: bytes | None) -> list[bytes]:
    """Words of UTF-8 text, with A-Z in lower case (bytes methods touch ASCII only)."""
    return text.lower().split() if text else []


def byte_chunks(texts: pa.Array, most_bytes: int = 4 << 20) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Consecutive rows with their bytes back to back, and where each row begins (and the last one ends).

    A chunk has ``most_bytes`` at most, unless a single row is longer.
    """
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, "i8")[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data and data.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + most_bytes, "right")) - 1)
        yield slice(at, to), raw[ends[at] : ends[to]], ends[at : to + 1] - ends[at]
        at = to
