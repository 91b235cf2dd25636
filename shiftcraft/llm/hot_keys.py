"""Joins in which a few keys hold a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_ROWS = 1_000          # rows of one key from which on its partner is sent to all tasks
MOST_HOT_KEYS = 100_000


def join_counted(rows: DataFrame, partners: DataFrame, on: list[str], count: str, total: int) -> DataFrame:
    """Inner join with ``partners``, unique in ``on``, whose column ``count`` tells how many rows each will meet.

    Keys with many rows would each land in one task, so their partners are broadcast instead. Among
    ``total`` rows no more than ``MOST_HOT_KEYS`` keys can have that many.
    """
    limit = max(HOT_ROWS, total // MOST_HOT_KEYS)
    hot = F.broadcast(partners.filter(F.col(count) > limit))
    return (rows.join(hot, on).unionByName(
        rows.join(hot.select(*on), on, "left_anti").join(partners.filter(F.col(count) <= limit), on)))
