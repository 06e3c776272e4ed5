"""Hashed character n-gram vectors of whole texts."""

from __future__ import annotations

import numpy as np

# Everything in ASCII but letters reads as a space.
LETTERS_ONLY = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))
WIDTH = 2048
# Bytes hashed at once; bounds the memory of a long text.
SLICE = 1 << 20
# Odd factors that mix a trigram's bytes into 16 bits.
FACTORS = np.array([40503, 10007, 30011], dtype=np.uint16)


def ngram_vector(text: str | None, width: int = WIDTH) -> np.ndarray:
    """Counts of a text's lower-case byte trigrams in ``width`` hashed buckets, a
    power of two up to 65,536, scaled to length 1. The bucket that runs of spaces
    fall in stays empty. A text without letters gives zeros."""
    raw = np.frombuffer(b" " + (text or "").lower().encode().translate(LETTERS_ONLY) + b" ", dtype=np.uint8)
    counts, shift = np.zeros(width), 17 - width.bit_length()
    for start in range(0, len(raw) - 2, SLICE):
        part = raw[start:start + SLICE + 2].astype(np.uint16)
        code = part[:-2] * FACTORS[0]
        code += part[1:-1] * FACTORS[1]
        code += part[2:] * FACTORS[2]
        code >>= shift
        counts += np.bincount(code, minlength=width)
    counts[(32 * int(FACTORS.sum(dtype=np.int64)) & 0xFFFF) >> shift] = 0
    length = np.sqrt(counts @ counts)
    return counts / length if length else counts
