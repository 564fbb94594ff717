"""A set of 64-bit keys small enough to send to every executor."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_BITS = 29  # 64 MB
_SEGMENT_BITS = 19


class KeyFilter:
    """Answers whether a key may be in a table: never a false no, and a false yes for about one key in thirty.

    Keys are random 64-bit numbers whose leading bits name a bit of the map.  It has some 32 bits a key up to
    64 MB; with more keys than that false positives become more frequent, which costs traffic but no correctness.
    """

    def __init__(self, bits: int, words: np.ndarray):
        self._shift = np.uint64(64 - bits)
        self._words = words

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        place = keys >> self._shift
        return (self._words[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def key_filter(keys: DataFrame, column: str) -> KeyFilter:
    """Build the filter for a BIGINT column; each segment of the map is made in its own group."""
    n = keys.count()
    bits = min(MOST_BITS, max(_SEGMENT_BITS, (32 * max(n, 1)).bit_length()))

    def segment(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        place = group["k"].to_numpy().view(np.uint64) >> np.uint64(64 - bits) & np.uint64((1 << _SEGMENT_BITS) - 1)
        flags = np.zeros(1 << _SEGMENT_BITS, np.uint8)
        flags[place] = 1
        return pd.DataFrame({"s": [key[0]], "map": [np.packbits(flags, bitorder="little").tobytes()]})

    where = F.shiftrightunsigned(F.col(column), 64 - bits + _SEGMENT_BITS) if bits > _SEGMENT_BITS else F.lit(0).cast("long")
    parts = keys.select(F.col(column).alias("k"), where.alias("s")).groupBy("s").applyInPandas(segment, "s long, map binary")
    words = np.zeros(1 << (bits - 3), np.uint8)
    size = 1 << (_SEGMENT_BITS - 3)
    for row in parts.toLocalIterator():
        words[row["s"] * size:(row["s"] + 1) * size] = np.frombuffer(row["map"], np.uint8)
    return KeyFilter(bits, words)
