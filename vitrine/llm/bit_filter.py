"""A filter of fixed size over a set of any size, for tasks that can't hold the set.

It lets through every value of the set and, the fuller it is, more of the others, so
whatever passes is still checked exactly elsewhere.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A filter takes 4 MB, however large the set.
PLACE_BITS = 25


def bit_filter(places: DataFrame) -> np.ndarray:
    """The filter with the bit at each ``place`` (0 to 2^25 - 1) set."""
    filled = places.groupBy(F.shiftright("place", 3).alias("byte")).agg(
        F.bit_or(F.expr("shiftleft(1, cast(place & 7 AS int))")).alias("bits")).toPandas()
    bits = np.zeros(1 << PLACE_BITS - 3, dtype=np.uint8)
    bits[filled["byte"].to_numpy(dtype=np.int64)] = filled["bits"].to_numpy(dtype=np.uint8)
    return bits


def passes(bits: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Which of the places are set."""
    places = places.astype(np.int64)
    return (bits[places >> 3] >> (places & 7).astype(np.uint8)) & 1 == 1
