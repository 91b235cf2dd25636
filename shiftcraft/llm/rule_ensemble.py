"""Quality classifier: a sparse ensemble of rules over text statistics.

Shallow trees are grown on labelled documents. Every path from a root to a node is a rule, a
conjunction of bounds on statistics. A logistic model with an L1 penalty weighs the rules and
leaves most out (Friedman and Popescu, 2008). What is left is compiled into one Spark column
expression, so scoring needs no model at run time.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftcraft.llm.line_frequency import repeated_words
from shiftcraft.llm.words import Words, text_blocks

cloudpickle.register_pickle_by_value(sys.modules[__name__])

STATISTICS = ["words", "word_length", "distinct_share", "repeated_share", "symbol_share", "upper_share", "digit_share",
              "shout_share", "stop_share", "line_words", "repeated_line_share", "longest_word"]
SAMPLE = 20_000   # labelled documents that the model is fitted on at most
TREES, DEPTH = 24, 3
PENALTY = 0.001
Rule = tuple[tuple[str, str, float], ...]


def statistics_of(texts: list[str | None]) -> np.ndarray:
    """One row of ``STATISTICS`` per text; all zero without words."""
    groups = [list(b"#*$%&|<>"), list(range(65, 91)), list(range(48, 58)), list(b"!"), list(b".?")]
    rows = []
    for _, block in text_blocks(texts):
        words = Words(block)
        for i, raw in enumerate(block):
            at = words.of(i)
            hashes, n = words.hashes[at], at.stop - at.start
            if not n:
                rows.append([0.0] * len(STATISTICS))
                continue
            sizes = words.ends[at] - words.starts[at]
            seen, chars = np.bincount(np.frombuffer(raw, np.uint8), minlength=256), int(sizes.sum())
            symbols, upper, digits, shouts, stops = (seen[g].sum() for g in groups)
            lines = [line for line in raw.split(b"\n") if line.strip()]
            rows.append([n, chars / n, len(np.unique(hashes)) / n, repeated_words(hashes) / n, symbols / chars, upper / chars,
                         digits / chars, shouts / n, stops / n, n / len(lines), 1 - len(set(lines)) / len(lines), int(sizes.max())])
    return np.array(rows, dtype=np.float64).reshape(-1, len(STATISTICS))


def with_statistics(docs: DataFrame, text: str = "text", name: str = "statistics") -> DataFrame:
    """Add the statistics as a struct; null and empty texts have zeros."""
    def run(texts: pa.Array) -> pa.Array:
        table = statistics_of(texts.to_pylist())
        return pa.StructArray.from_arrays([pa.array(c) for c in table.T], names=STATISTICS)
    kind = "struct<" + ",".join(f"{s}:double" for s in STATISTICS) + ">"
    return docs.withColumn(name, F.arrow_udf(run, kind)(F.col(text).cast("string")))


def paths(node, above: Rule = ()) -> list[Rule]:
    """The rule of every node below ``node`` in a fitted tree."""
    found = []
    if "InternalNode" in node.getClass().getSimpleName():
        split = node.split()
        name, bound = STATISTICS[split.featureIndex()], float(split.threshold())
        for sign, child in (("<=", node.leftChild()), (">", node.rightChild())):
            rule = (*above, (name, sign, bound))
            found += [rule, *paths(child, rule)]
    return found


def condition(rule: Rule, statistics: str) -> Column:
    """A rule as a column: 1.0 where all its bounds hold."""
    holds = F.lit(True)
    for name, sign, bound in rule:
        value = F.col(f"{statistics}.{name}")
        holds = holds & (value <= bound if sign == "<=" else value > bound)
    return holds.cast("double")


def fit_rules(labelled: DataFrame, label: str, order: str, statistics: str = "statistics", sample: int = SAMPLE) -> tuple[float, dict[Rule, float]]:
    """Intercept and weights of the rules that stay.

    At most ``sample`` labelled rows are used, those with the smallest hash of ``order``. With
    one class only, there are no rules and the intercept states that class; without labels it
    is 0.
    """
    rows = labelled.filter(F.col(label).isin(0, 1)).orderBy(F.xxhash64(order), order).limit(sample)
    rows = rows.select(F.col(label).cast("double").alias("label"), statistics).persist()
    try:
        counts = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
        if len(counts) < 2:
            return (0.0 if not counts else 4.0 if 1.0 in counts else -4.0), {}
        features = array_to_vector(F.array(*[F.col(f"{statistics}.{s}") for s in STATISTICS]))
        forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=7, featureSubsetStrategy="onethird",
                                        minInstancesPerNode=5).fit(rows.select("label", features.alias("features")))
        rules = list(dict.fromkeys(r for tree in forest.trees for r in paths(tree._java_obj.rootNode())))
        design = array_to_vector(F.array(*[condition(r, statistics) for r in rules]))
        model = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, maxIter=100).fit(rows.select("label", design.alias("features")))
        return float(model.intercept), {r: float(w) for r, w in zip(rules, model.coefficients.toArray()) if w != 0}
    finally:
        rows.unpersist()


def compiled(intercept: float, weights: dict[Rule, float], statistics: str = "statistics") -> Column:
    """The ensemble as one column expression with values from 0 to 1."""
    total = F.lit(intercept)
    for rule, weight in weights.items():
        total = total + F.lit(weight) * condition(rule, statistics)
    return 1 / (1 + F.exp(-total))
