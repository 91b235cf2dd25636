"""Join helpers that broadcast a side only when its size is bounded and checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count a side may have to be broadcast. Sides below it are a few
# megabytes at most (a handful of narrow columns).
BROADCAST_MAX_ROWS = 2_000_000


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner",
               known_rows: int | None = None, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join, broadcasting ``small`` only when ``known_rows`` proves it fits.

    ``known_rows`` is an upper bound computed by the caller (for instance the
    number of days between two dates). Without one, or above ``max_rows``, the
    join is left to the planner, which shuffles both sides on the key.
    """
    if known_rows is not None and known_rows <= max_rows:
        small = F.broadcast(small)
    return big.join(small, on, how)
