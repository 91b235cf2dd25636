"""Rows picked by id: exact for any long, and whole texts stay where they are."""

import pytest

from shiftcraft.llm.id_sets import with_ids
from shiftcraft.llm.near_duplicates import without_near_duplicates

IDS = [None, -(2 ** 63), -65, -64, -1, 0, 1, 62, 63, 64, 127, 1 << 33, (1 << 33) + 63, 2 ** 63 - 1]


def plan(rows):
    return rows._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("most", [2_000_000, 0])
def test_every_id_is_told_from_its_neighbours(spark, most):
    rows = spark.createDataFrame([(i, str(i)) for i in IDS + [1, 64]], "id long, text string")
    wanted = IDS[::2] + [1, 1]
    found = with_ids(rows, spark.createDataFrame([(i,) for i in wanted], "id long"), "id", most)
    assert found.columns == ["id", "text"]
    assert sorted(r.id for r in found.collect()) == sorted(i for i in IDS + [1, 64] if i is not None and i in wanted)


def test_texts_are_not_shuffled_to_drop_copies(spark):
    # Texts made up for the test.
    texts = [" ".join(f"w{k}x{j}" for j in range(30)) for k in range(20)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts + texts[:5])], "doc_id long, text string")
    kept = without_near_duplicates(docs)
    assert "hashpartitioning" not in plan(kept)
    assert sorted(r.doc_id for r in kept.collect()) == list(range(20))
