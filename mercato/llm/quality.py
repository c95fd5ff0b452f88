"""Quality scores: gradient-boosted trees over document statistics.

Spark trains the trees on binned statistics of a labelled sample. For scoring,
all trees are laid out in flat arrays, so numpy walks every document down every
tree at once, one level per step.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.session import materialize

MAX_EXAMPLES = 20_000
TREES, DEPTH, BINS, STEP = 20, 4, 64, 0.25

CHARACTER_CLASSES = {
    "lower": b"abcdefghijklmnopqrstuvwxyz",
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "space": b" \t\n\r\x0b\x0c",
    "sentence": b".,;:?'\"()-",
    "exclamation": b"!",
    "symbol": b"#$%&*+/<=>@[\\]^_`{|}~",
    "other": bytes(range(128, 256)),
}
STATISTICS = [*(f"{c}_share" for c in CHARACTER_CLASSES), "log_words", "log_bytes",
              "bytes_per_word", "distinct_words", "top_word_share", "words_per_line",
              "distinct_lines", "longest_word"]


def statistics(text: str) -> list[float]:
    """STATISTICS of one whole text, all 0 for an empty one."""
    data = text.encode("utf-8", "replace")
    if not data:
        return [0.0] * len(STATISTICS)
    by_byte = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    shares = [by_byte[list(c)].sum() / len(data) for c in _CLASSES]
    words, lines = text.split(), text.split("\n")
    n = max(len(words), 1)
    counts = Counter(words)
    return [*shares, np.log1p(len(words)), np.log1p(len(data)), len(data) / n, len(counts) / n,
            max(counts.values(), default=0) / n, n / len(lines), len(set(lines)) / len(lines),
            float(max(map(len, counts), default=0))]


_CLASSES = [np.frombuffer(c, np.uint8) for c in CHARACTER_CLASSES.values()]


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def document_statistics(texts: pd.Series) -> pd.Series:
    """STATISTICS of each text; null counts as empty."""
    return pd.Series([statistics(t or "") for t in texts], dtype=object)


@dataclass
class FlatTrees:
    """Nodes of all trees in common arrays; a leaf leads to itself."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    base: float

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        if not len(self.roots):
            return np.full(len(x), self.base)
        node = np.tile(self.roots, (len(x), 1))
        rows = np.arange(len(x))[:, None]
        for _ in range(DEPTH):
            node = np.where(x[rows, self.feature[node]] <= self.threshold[node],
                            self.left[node], self.right[node])
        return 1 / (1 + np.exp(-2 * self.value[node].sum(axis=1)))


def _flatten(model) -> FlatTrees:
    roots, nodes = [], []  # nodes: feature, threshold, left, right, value

    def add(node, weight: float) -> int:
        at = len(nodes)
        nodes.append([0, 0.0, at, at, weight * node.prediction()])
        if node.subtreeDepth():
            split = node.split()
            nodes[at][:2] = split.featureIndex(), split.threshold()
            nodes[at][2] = add(node.leftChild(), weight)
            nodes[at][3] = add(node.rightChild(), weight)
        return at

    for tree, weight in zip(model.trees, model.treeWeights):
        roots.append(add(tree._call_java("rootNode"), weight))
    columns = list(zip(*nodes))
    kinds = (np.int64, np.float64, np.int64, np.int64, np.float64)
    return FlatTrees(np.array(roots), *(np.array(c, k) for c, k in zip(columns, kinds)), 0.5)


def fit(examples: DataFrame) -> FlatTrees:
    """Train on labelled examples (doc_id, label, text).

    Without examples of both labels every document scores the smoothed share of label 1.
    """
    rows = materialize(examples.select(F.col("label").cast("double").alias("label"),
                                       document_statistics("text").alias("statistics")),
                       "quality-statistics")
    n = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if not (n.get(0.0) and n.get(1.0)):
        nothing = np.zeros(0, np.int64)
        return FlatTrees(*[nothing] * 6, base=(n.get(1.0, 0) + 1) / (sum(n.values()) + 2))
    trainer = GBTClassifier(featuresCol="features", labelCol="label", maxIter=TREES, maxDepth=DEPTH,
                            maxBins=BINS, stepSize=STEP, seed=1)
    return _flatten(trainer.fit(rows.select("label", array_to_vector("statistics").alias("features"))
                                .coalesce(8)))


def score_quality(documents: DataFrame, trees: FlatTrees, out: str = "quality_score") -> DataFrame:
    """Add column ``out``: how likely each whole text has label 1, from 0 to 1.

    Null and empty texts are scored from all-zero statistics. Other columns stay
    as they are; one named like ``out`` is replaced.
    """

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            x = np.array([statistics(t or "") for t in texts]).reshape(-1, len(STATISTICS))
            yield pd.Series(trees.scores(x))

    return documents.withColumn(out, score(F.col("text")))
