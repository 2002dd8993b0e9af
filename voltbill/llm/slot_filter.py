"""A filter of fixed size that tells which keys may belong to a table.

It spares other keys a shuffle before a join.  Keys share slots, so as tables grow it
lets more through; that costs work but never changes what the join after it returns.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SLOT_BITS = 27
_PART_BITS = 15  # bits of one row of Spark's bitmap aggregates


def filled_slots(keys: DataFrame) -> np.ndarray:
    """One bit for each slot that a key falls into; 16 MB.  ``keys`` has one column of 64-bit hashes."""
    slot = F.shiftrightunsigned(keys.columns[0], 64 - _SLOT_BITS)
    parts = keys.groupBy(F.shiftright(slot, _PART_BITS).alias("part")).agg(
        F.bitmap_construct_agg(slot.bitwiseAND(F.lit((1 << _PART_BITS) - 1))).alias("bits")
    )
    filled = np.zeros(1 << (_SLOT_BITS - 3), np.uint8)
    size = 1 << (_PART_BITS - 3)
    for row in parts.toLocalIterator():
        filled[row["part"] * size : (row["part"] + 1) * size] = np.frombuffer(row["bits"], np.uint8)
    return filled


def may_hold(filled: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each of the 64-bit ``keys`` may be in the table."""
    slots = keys.view(np.uint64) >> np.uint64(64 - _SLOT_BITS)
    return (filled[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
