"""Words and word hashes of one document, for use inside tasks.

A word is a maximal run of bytes other than space and the controls 0x09 to
0x0D. That is what ``bytes.split()`` splits on, so texts reach Python as
UTF-8 bytes and are never decoded.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_ODD = np.uint64(0x9E3779B97F4A7C15)  # 2^64 / golden ratio, the usual hash multiplier
_MIX = np.uint64(0xFF51AFD7ED558CCD)  # finalizer constant of MurmurHash3
_SHIFT = np.uint64(32)


def word_count(text: Column) -> Column:
    """Number of words of a text column; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("bigint")


def word_hashes(words: list[bytes]) -> np.ndarray:
    """One 64-bit hash per word, the same in every process."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    values = (values ^ (values >> _SHIFT)) * _MIX
    return values ^ (values >> _SHIFT)


def shingle_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` successive words.

    Fewer words than that form one run of their own; no words form none.
    """
    size = min(size, len(hashes))
    if size == 0:
        return hashes
    count = len(hashes) - size + 1
    total = hashes[:count].copy()
    for i in range(1, size):
        total = total * _ODD + hashes[i : i + count]
    return mix(total + np.uint64(size))
