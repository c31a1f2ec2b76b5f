"""Text quality by a generalised additive model with pairwise terms, boosted in cycles over its features."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, field
from itertools import combinations
from math import log1p
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from gridmetrics.llm.labelled import held_out, training_rows
from gridmetrics.llm.tables import read

#: Labelled documents used for fitting at most; only their features reach the driver.
MAX_TRAINING_ROWS = 40_000
BINS, PAIR_BINS, PAIRS, ROUNDS, PAIR_ROUNDS, RATE, SHRINK = 32, 8, 6, 150, 60, 0.1, 5.0
PREDICTED_FROM = 0.3

FEATURES = ("characters", "words", "word_length", "longest_word", "upper_case", "digits", "marks", "symbols", "not_ascii",
            "repeated_neighbours", "distinct_words", "commonest_word", "line_words", "distinct_lines")
#: Kind of each byte: 0 lower case, 1 upper case, 2 digit, 3 white space, 4 mark of prose, 5 other symbol, 6 not ASCII.
BYTE_KIND = np.array([6 if b > 127 else 3 if b < 33 else 0 if 97 <= b <= 122 else 1 if 65 <= b <= 90 else
                      2 if 48 <= b <= 57 else 4 if chr(b) in ".,;:'\"()-?" else 5 for b in range(256)], np.uint8)


def text_features(text: str | None) -> tuple[float, ...]:
    """FEATURES of one whole text; a null text is an empty one."""
    text = text or ""
    words, lines = text.split(), text.split("\n")
    n, w = max(1, len(text)), max(1, len(words))
    kinds = np.bincount(BYTE_KIND[np.frombuffer(text.encode("utf-8", "replace"), np.uint8)], minlength=7)
    letters, counts = max(1, kinds[0] + kinds[1]), Counter(words)
    return (log1p(len(text)), log1p(len(words)), len(text) / w, max(map(len, counts), default=0), kinds[1] / letters,
            kinds[2] / n, kinds[4] / w, kinds[5] / w, kinds[6] / n, sum(map(eq, words, words[1:])) / w,
            len(counts) / w ** 0.8, max(counts.values(), default=0) / w, len(words) / len(lines), len(set(lines)) / len(lines))


def _leaf(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    return g / (h + SHRINK)


def _gain(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    return g * g / (h + SHRINK)


def line_tree(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    """The value of each bin under the best tree of three leaves over one feature's bins."""
    cg, ch = np.r_[0, np.cumsum(g)], np.r_[0, np.cumsum(h)]
    a, b = np.triu_indices(len(cg))
    best = np.argmax(_gain(cg[a], ch[a]) + _gain(cg[b] - cg[a], ch[b] - ch[a]) + _gain(cg[-1] - cg[b], ch[-1] - ch[b]))
    cuts = [0, a[best], b[best], len(g)]
    return np.repeat([_leaf(cg[r] - cg[l], ch[r] - ch[l]) for l, r in zip(cuts, cuts[1:])], np.diff(cuts))


def grid_tree(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and cell values of the best tree that cuts rows once, then each part's columns once."""
    best = (-1.0, np.zeros_like(g))
    for cut in range(1, len(g)):
        gain, value = 0.0, np.empty_like(g)
        for part in (slice(0, cut), slice(cut, None)):
            cg, ch = np.cumsum(g[part].sum(0)), np.cumsum(h[part].sum(0))
            gains = _gain(cg, ch) + _gain(cg[-1] - cg, ch[-1] - ch)
            at = int(np.argmax(gains))
            gain += gains[at]
            value[part] = np.where(np.arange(g.shape[1]) <= at, _leaf(cg[at], ch[at]), _leaf(cg[-1] - cg[at], ch[-1] - ch[at]))
        if gain > best[0]:
            best = (gain, value)
    return best


@dataclass
class AdditiveModel:
    """A table of values per feature over its bins, and per pair of features over a coarser grid."""

    edges: list[np.ndarray]
    offset: float
    tables: np.ndarray
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, x: np.ndarray) -> np.ndarray:
        """The bin of each value; columns are features."""
        return np.stack([np.searchsorted(e, c, "right") for e, c in zip(self.edges, x.T)], 1)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features: table values by bin, added up."""
        b = self.bins(x)
        total = self.offset + self.tables[np.arange(b.shape[1]), b].sum(1)
        coarse = b * PAIR_BINS // BINS
        for (i, j), grid in self.pairs.items():
            total += grid[coarse[:, i], coarse[:, j]]
        return 1 / (1 + np.exp(-total))


def train(x: np.ndarray, y: np.ndarray) -> AdditiveModel:
    """Boost one feature after the other in small steps, then the pairs that explain most of what is left."""
    edges = [np.unique(np.quantile(c, np.arange(1, BINS) / BINS)) for c in x.T]
    share = (y.sum() + 0.5) / (len(y) + 1)
    model = AdditiveModel(edges, float(np.log(share / (1 - share))), np.zeros((x.shape[1], BINS)))
    b, total = model.bins(x), np.full(len(y), model.offset)

    def slopes(cells: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return np.bincount(cells, y - p, n), np.bincount(cells, p * (1 - p), n)

    for _ in range(ROUNDS):
        for f in range(x.shape[1]):
            step = RATE * line_tree(*slopes(b[:, f], BINS))
            model.tables[f] += step
            total += step[b[:, f]]
    coarse, shape = b * PAIR_BINS // BINS, (PAIR_BINS, PAIR_BINS)
    cells = {(i, j): coarse[:, i] * PAIR_BINS + coarse[:, j] for i, j in combinations(range(x.shape[1]), 2)}
    fitted = lambda pair: grid_tree(*(s.reshape(shape) for s in slopes(cells[pair], PAIR_BINS ** 2)))
    chosen = sorted(cells, key=lambda pair: -fitted(pair)[0])[:PAIRS]
    model.pairs = {pair: np.zeros(shape) for pair in chosen}
    for _ in range(PAIR_ROUNDS):
        for pair in chosen:
            step = RATE * fitted(pair)[1]
            model.pairs[pair] += step
            total += step.ravel()[cells[pair]]
    return model


@F.pandas_udf(ArrayType(DoubleType()))
def features(texts: pd.Series) -> pd.Series:
    """FEATURES of each text."""
    return pd.Series([text_features(t) for t in texts])


def fit(docs: DataFrame, labels: DataFrame, most: int = MAX_TRAINING_ROWS) -> AdditiveModel:
    """Train on the features of at most `most` labelled documents; without any, every text scores 0.5."""
    rows = training_rows(docs.select("doc_id", "text"), labels, "quality", most).select("doc_id", features("text").alias("x"), "y").toPandas()
    if not len(rows):
        return AdditiveModel([np.zeros(0)] * len(FEATURES), 0.0, np.zeros((len(FEATURES), BINS)))
    rows = rows.sort_values("doc_id")
    return train(np.array(rows.x.tolist()), rows.y.to_numpy())


def score(docs: DataFrame, model: AdditiveModel, text_column: str = "text") -> DataFrame:
    """`docs` with a column `quality_score`: how likely the whole text is good.  Null text counts as empty."""
    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.array([text_features(t) for t in texts]).reshape(-1, len(FEATURES))))

    return docs.withColumn("quality_score", scored(F.col(text_column)))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    good = F.col("quality_score")
    return score(docs, fit(docs, read(spark, folder, "labels"))).select(
        "doc_id", held_out().alias("held_out"), good.alias("score"), (good >= PREDICTED_FROM).cast("int").alias("predicted"))
