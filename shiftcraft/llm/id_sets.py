"""Picking rows by id without moving them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftcraft.session import materialize

MOST_WORDS = 2_000_000   # sent to every task, some 50 MB


def with_ids(rows: DataFrame, ids: DataFrame, key: str, most: int = MOST_WORDS) -> DataFrame:
    """The ``rows`` whose ``key``, a long, is among the values of ``ids``, a table of that one column.

    A plain join would shuffle the rows, and whole texts take far more room than their ids. So ids become single
    bits, 64 neighbours to a word, and all tasks get the words. Only more than ``most`` words are joined plainly.
    """
    word, bit = F.shiftright(key, 6), F.col(key).bitwiseAND(63).cast("int")
    words = materialize(ids.select(word.alias("_word"), F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("_bit"))
                        .filter("_word is not null").groupBy("_word").agg(F.bit_or("_bit").alias("_bits")))
    if words.count() > most:
        return rows.join(ids, key, "left_semi")
    return rows.withColumn("_word", word).join(F.broadcast(words), "_word").filter(F.getbit("_bits", bit) == 1).select(*rows.columns)
