"""Repeatable random draws keyed by row values.

``rand(seed)`` depends on how rows fall into partitions, so a rerun on a
different cluster layout would draw differently.  A hash of (seed, purpose,
key columns) gives the same draw for the same row wherever it is processed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MASK = (1 << 52) - 1


def uniform(seed: int, *parts) -> Column:
    """A draw in [0, 1) from 52 bits of xxhash64 over the seed and the parts."""
    cols = [F.lit(seed)] + [p if isinstance(p, Column) else F.lit(p) for p in parts]
    return F.xxhash64(*cols).bitwiseAND(F.lit(_MASK)).cast("double") / float(1 << 52)
