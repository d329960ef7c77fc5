"""Lower-cased words of letters and digits, and a filter for hashed ones.

Letters are A to Z, which are lower-cased, and every character beyond ASCII.
All other ASCII characters separate words.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F

_FOLDED = bytes(
    code + 32 if 65 <= code <= 90 else code if code >= 128 or chr(code).isalnum() else 32 for code in range(256))

# A filter has this many bits whatever it holds: 4 MB.
FILTER_BITS = 25


def split_words(text: str | None) -> list[bytes]:
    """The words of a text in UTF-8; null has none."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_FOLDED).split()


def slot_filter(slots: DataFrame) -> np.ndarray:
    """One bit for every slot in the only column of ``slots``, whole numbers of ``FILTER_BITS`` bits.

    Spark builds the bits, so the driver gets 4 MB at most, however many rows
    there are.  A fuller filter lets more words pass but never loses one.
    """
    place = F.col(slots.columns[0]) + 1  # Spark numbers the bits of a bitmap from 1
    rows = (slots.where(F.col(slots.columns[0]).isNotNull())
            .groupBy(F.bitmap_bucket_number(place).alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect())
    found = np.zeros(1 << (FILTER_BITS - 3), dtype=np.uint8)
    for bucket, bits in rows:
        found[(bucket - 1) * len(bits):bucket * len(bits)] = np.frombuffer(bits, dtype=np.uint8)
    return found


def in_filter(found: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """Which of the slots are set in a filter."""
    return (found[slots >> 3] >> (slots & 7).astype(np.uint8)) & 1 > 0
