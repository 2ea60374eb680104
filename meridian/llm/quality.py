"""Document quality: gradient-boosted trees over statistics of the whole text.

The statistics (character classes, repetition of words, word pairs and lines,
word lengths) are computed in the tasks that hold the text.  The trees are
trained with binned features on a bounded sample of labelled rows and kept as
flat arrays, so a batch of documents walks all trees level by level in NumPy.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

# Byte classes whose share of the text is a feature.
_CLASSES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b" ", b"\n", b"\t\r\x0b\x0c", b".,;:",
            b"!?", b"'\"()[]{}", b"#$%&*+=@^_~", b"<>|/\\`", b"-"]
_CLASS_OF = np.full(256, len(_CLASSES), np.int64)
for _i, _chars in enumerate(_CLASSES):
    _CLASS_OF[list(_chars)] = _i
FEATURES = len(_CLASSES) + 1 + 13


def text_statistics(text: str | None) -> np.ndarray:
    """The feature vector of one whole text; null counts as empty, and an empty text gives zeros."""
    out = np.zeros(FEATURES)
    if not text:
        return out
    raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    by_byte = np.bincount(raw, minlength=256)
    share = by_byte / len(raw)
    k = len(_CLASSES) + 1
    out[:k] = np.bincount(_CLASS_OF, share, minlength=k)
    seen = share[share > 0]
    words, lines = text.split(), text.split("\n")
    n = max(1, len(words))
    counts = Counter(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    pairs = len(set(zip(words, words[1:])))
    line_counts = Counter(lines)
    out[k:] = (
        np.log1p(len(text)),
        np.log1p(len(words)),
        len(counts) / n,
        max(counts.values(), default=0) / n,
        pairs / max(1, len(words) - 1),
        np.log1p(len(words)) - np.log1p(pairs),
        lengths.mean() if len(words) else 0,
        lengths.std() if len(words) else 0,
        lengths.max(initial=0),
        len(lines) / n,
        1 - len(line_counts) / len(lines),
        max(c * len(s) for s, c in line_counts.items()) / len(text),
        -(seen * np.log2(seen)).sum(),
    )
    return out


@dataclass
class BoostedTrees:
    """Complete binary trees as flat arrays: node ``i`` has the children ``2i + 1`` and ``2i + 2``."""

    feature: np.ndarray  # (trees, inner nodes)
    threshold: np.ndarray  # (trees, inner nodes); larger values go right
    leaf: np.ndarray  # (trees, leaves)
    base: float

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Chance of label 1 for each row of ``x``."""
        total = np.full(len(x), self.base)
        rows, inner = np.arange(len(x)), self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(x), np.int64)
            for _ in range(int(np.log2(inner + 1))):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - inner]
        return 1 / (1 + np.exp(-total))


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, bins: int = 64, rate: float = 0.15,
              ridge: float = 2.0, least: float = 1.0) -> BoostedTrees:
    """Boost logistic-loss trees on features cut at quantiles into at most ``bins`` bins.

    Splits maximise the gain of the second-order loss from per-bin sums of
    gradients; a side with less than ``least`` curvature is not split off.
    Labels of one class only give trees that return that class's smoothed share.
    """
    n, width = x.shape
    edges = [np.unique(np.quantile(x[:, j], np.linspace(0, 1, bins + 1)[1:-1])) if n else np.zeros(0) for j in range(width)]
    binned = np.stack([np.searchsorted(e, x[:, j], side="left") for j, e in enumerate(edges)], axis=1)
    base = float(np.log((y.sum() + 1) / (n - y.sum() + 1)))
    inner, leaves = 2**depth - 1, 2**depth
    feature = np.zeros((trees, inner), np.int64)
    threshold = np.full((trees, inner), np.inf)
    leaf = np.zeros((trees, leaves))
    score, offset = np.full(n, base), np.arange(width) * bins
    for t in range(trees):
        p = 1 / (1 + np.exp(-score))
        gradient, curvature = y - p, p * (1 - p)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            count, first = 2**level, 2**level - 1
            flat = ((node - first)[:, None] * width * bins + offset + binned).ravel()
            g, h = (np.bincount(flat, np.repeat(v, width), count * width * bins).reshape(count, width, bins).cumsum(2)
                    for v in (gradient, curvature))
            g_all, h_all = g[:, :1, -1:], h[:, :1, -1:]
            gain = g**2 / (h + ridge) + (g_all - g) ** 2 / (h_all - h + ridge) - g_all**2 / (h_all + ridge)
            gain[(h < least) | (h_all - h < least)] = 0
            best = gain.reshape(count, -1).argmax(1)
            for i, at in enumerate(best):
                j, b = divmod(int(at), bins)
                if gain[i, j, b] > 1e-9 and b < len(edges[j]):
                    feature[t, first + i], threshold[t, first + i] = j, edges[j][b]
            node = 2 * node + 1 + (x[np.arange(n), feature[t, node]] > threshold[t, node])
        at = node - inner
        leaf[t] = rate * np.bincount(at, gradient, leaves) / (np.bincount(at, curvature, leaves) + ridge)
        score += leaf[t][at]
    return BoostedTrees(feature, threshold, leaf, base)


@F.pandas_udf(ArrayType(DoubleType()))
def _statistics(texts: pd.Series) -> pd.Series:
    return texts.map(text_statistics)


def train_quality(labelled: DataFrame, max_rows: int = 20_000) -> BoostedTrees:
    """Fit the trees on the columns ``text`` and ``label`` of at most ``max_rows`` rows.

    Only the statistics of the sampled rows reach the driver.  Rows without a
    label are ignored; no rows at all give a model that scores 0.5.
    """
    rows = (labelled.filter("label is not null").select("text", F.col("label").cast("double").alias("label"))
            .limit(max_rows).select(_statistics("text").alias("x"), "label").toPandas())
    x = np.stack(rows["x"]) if len(rows) else np.zeros((0, FEATURES))
    order = np.lexsort((rows["label"], *x.T)) if len(rows) else []
    return fit_trees(x[order], rows["label"].to_numpy(float)[order])


def quality_score(text: Column | str, model: BoostedTrees) -> Column:
    """Column with the chance (0 to 1) that each whole text has label 1; null and empty texts are scored too."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.probability(np.stack(texts.map(text_statistics)))) if len(texts) else pd.Series([], dtype=float)

    return score.asNondeterministic()(text)
