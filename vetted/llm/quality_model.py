"""A quality classifier: an additive model of binned text features with pairwise terms.

Shallow trees are boosted one feature at a time, in cycles, so that each feature
ends up with a lookup table of score contributions; the strongest feature pairs
get two-dimensional tables in the same way.  Scoring bins a text's features and
adds table entries.  The tables are fitted on a bounded sample of labelled texts;
scoring reads every whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = ("log_words", "word_chars", "distinct_words", "same_as_previous", "capitals",
            "punctuation", "symbols", "digits", "controls", "distinct_lines", "words_per_line")
_CLASS = np.zeros(256, dtype=np.int64)  # by byte: 1 capital, 2 punctuation, 3 symbol, 4 digit, 5 control
_CLASS[[ord(c) for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"]] = 1
_CLASS[[ord(c) for c in ".,;:!?'\"()-"]] = 2
_CLASS[[ord(c) for c in "#*$%&|<>[]{}=+/\\^_`~@"]] = 3
_CLASS[[ord(c) for c in "0123456789"]] = 4
_CLASS[[b for b in range(32) if b not in (9, 10, 13)]] = 5


def text_features(texts: list[str | None]) -> np.ndarray:
    """One row of ``FEATURES`` per text; null counts as empty."""
    out = np.zeros((len(texts), len(FEATURES)))
    for i, text in enumerate(texts):
        text = text or ""
        words = text.split()
        n = max(1, len(words))
        raw = np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8)
        kinds = np.bincount(_CLASS[raw], minlength=6)
        lines = text.split("\n")
        same = sum(map(str.__eq__, words, words[1:]))
        # Distinct words fall with length: compare with the square root law of long texts.
        out[i] = (np.log1p(len(words)), len(text) / n, len(set(words)) / n ** 0.8, same / n,
                  sum(map(str.isupper, words)) / n, kinds[2] / n, kinds[3] / n, kinds[4] / n,
                  kinds[5] / n, len(set(lines)) / len(lines), np.log1p(n / len(lines)))
    return out


@dataclass
class AdditiveModel:
    """Lookup tables per feature and per feature pair; ``score`` is a probability."""

    intercept: float
    cuts: list[np.ndarray]
    tables: list[np.ndarray]
    coarse: list[np.ndarray]
    pairs: list[tuple[int, int]]
    pair_tables: list[np.ndarray]

    def score(self, features: np.ndarray) -> np.ndarray:
        total = np.full(len(features), self.intercept)
        for f, (cut, table) in enumerate(zip(self.cuts, self.tables, strict=True)):
            total += table[np.searchsorted(cut, features[:, f])]
        bins = [np.searchsorted(c, features[:, f]) for f, c in enumerate(self.coarse)]
        for (a, b), table in zip(self.pairs, self.pair_tables, strict=True):
            total += table[bins[a], bins[b]]
        return 1 / (1 + np.exp(-total))


def _cuts(values: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(values, np.linspace(0, 1, bins + 1)[1:-1])) if len(values) else values


def _shallow_tree(gradient: np.ndarray, weight: np.ndarray, leaves: int) -> np.ndarray:
    """Best contiguous groups of bins, split greedily; each bin gets its group's Newton step."""
    g, h = np.append(0, np.cumsum(gradient)), np.append(0, np.cumsum(weight))
    gain = lambda a, b: (g[b] - g[a]) ** 2 / (h[b] - h[a] + 1)
    edges = [0, len(gradient)]
    for _ in range(leaves - 1):
        options = [(gain(a, c) + gain(c, b) - gain(a, b), c)
                   for a, b in zip(edges, edges[1:]) for c in range(a + 1, b)]
        if not options or max(options)[0] <= 1e-9:
            break
        edges = sorted([*edges, max(options)[1]])
    step = np.empty(len(gradient))
    for a, b in zip(edges, edges[1:]):
        step[a:b] = (g[b] - g[a]) / (h[b] - h[a] + 1)
    return step


def fit_additive_model(features: np.ndarray, labels: np.ndarray, rounds: int = 150,
                       rate: float = 0.15, bins: int = 32, leaves: int = 3,
                       pairs: int = 5) -> AdditiveModel:
    """Cyclic boosting on the labelled rows.

    Without labels every score is 0.5; with one class only, the scores lean to it.
    """
    y = np.asarray(labels, dtype=float)
    width = features.shape[1]
    cuts = [_cuts(features[:, f], bins) for f in range(width)]
    coarse = [_cuts(features[:, f], 6) for f in range(width)]
    fine = [np.searchsorted(c, features[:, f]) for f, c in enumerate(cuts)]
    rough = [np.searchsorted(c, features[:, f]) for f, c in enumerate(coarse)]
    tables = [np.zeros(len(c) + 1) for c in cuts]
    share = (y.sum() + 1) / (len(y) + 2)
    intercept = float(np.log(share / (1 - share)))
    total = np.full(len(y), intercept)
    for _ in range(rounds if len(y) else 0):
        for f in range(width):
            p = 1 / (1 + np.exp(-total))
            size = len(tables[f])
            step = rate * _shallow_tree(np.bincount(fine[f], y - p, size),
                                        np.bincount(fine[f], p * (1 - p), size), leaves)
            tables[f] += step
            total += step[fine[f]]

    def cells(a: int, b: int) -> tuple[np.ndarray, tuple[int, int]]:
        shape = (len(coarse[a]) + 1, len(coarse[b]) + 1)
        return rough[a] * shape[1] + rough[b], shape

    def newton(cell: np.ndarray, size: int) -> tuple[np.ndarray, float]:
        p = 1 / (1 + np.exp(-total))
        g, h = np.bincount(cell, y - p, size), np.bincount(cell, p * (1 - p), size) + 1
        return g / h, float((g * g / h).sum())

    found = sorted(combinations(range(width), 2), reverse=True, key=lambda ab: newton(
        cells(*ab)[0], int(np.prod(cells(*ab)[1])))[1])[:pairs] if len(y) else []
    pair_tables = [np.zeros(cells(a, b)[1]) for a, b in found]
    for _ in range(rounds // 5):
        for (a, b), table in zip(found, pair_tables, strict=True):
            cell, shape = cells(a, b)
            step = rate * newton(cell, table.size)[0]
            table += step.reshape(shape)
            total += step[cell]
    return AdditiveModel(intercept, cuts, tables, coarse, found, pair_tables)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> pd.DataFrame:
    """At most ``rows`` labelled texts, chosen by a hash of ``doc_id``: columns text and label."""
    chosen = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()) \
        .select("doc_id", F.col(label).cast("int").alias("label")).dropDuplicates(["doc_id"]) \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")


def train_quality_model(docs: DataFrame, labels: DataFrame, label: str = "quality",
                        rows: int = 20_000) -> AdditiveModel:
    """Fit on at most ``rows`` labelled documents; only their features reach the driver."""
    sample = labelled_sample(docs, labels, label, rows)

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = pd.DataFrame(text_features(batch["text"].tolist()), columns=FEATURES)
            out["label"] = batch["label"].to_numpy()
            yield out

    found = sample.mapInPandas(features, ", ".join(f"{f} double" for f in FEATURES) + ", label int") \
        .toPandas().sort_values([*FEATURES, "label"])
    return fit_additive_model(found[list(FEATURES)].to_numpy(), found["label"].to_numpy())


def quality_score(model: AdditiveModel, text: Column) -> Column:
    """Score from 0 to 1, higher for better texts; empty and null texts are scored as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(text_features(texts.tolist())))

    return score(text.cast("string"))
