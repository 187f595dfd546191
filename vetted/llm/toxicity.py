"""A toxicity classifier from terms that mark toxic texts.

Terms are a text's distinct words and their four-letter beginnings.  Each term that
is much more frequent in toxic than in other labelled texts is evidence, weighted
by its log-odds; an additive model turns a text's evidence into a probability.  A
labelled text's own counts are left out of its evidence, so the model is fitted on
evidence like that of unseen texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vetted.llm.quality_model import AdditiveModel, fit_additive_model, labelled_sample

_MARKS = ".,;:!?\"'()[]{}<>*#&%$|-_"
EVIDENCE = ("strongest", "second", "total", "found", "per_word")


def text_terms(text: str | None) -> set[str]:
    words = {w.strip(_MARKS) for w in set((text or "").lower().split())}
    return words | {w[:4] + "*" for w in words if len(w) > 4}


def _weight(toxic: float, other: float, all_toxic: int, all_other: int) -> float:
    return math.log((toxic + 0.1) / (all_toxic + 1)) - math.log((other + 0.5) / (all_other + 1))


def _evidence(weights: list[float], terms: int) -> tuple[float, ...]:
    top = sorted((w for w in weights if w > 1), reverse=True)
    return (*(top + [0, 0])[:2], sum(top), len(top), sum(top) / math.sqrt(terms + 1))


def train_toxicity_model(docs: DataFrame, labels: DataFrame, rows: int = 20_000,
                         terms: int = 5_000) -> tuple[dict[str, float], AdditiveModel]:
    """Term weights and the model over their evidence.

    Reads at most ``rows`` labelled texts and keeps the ``terms`` strongest terms;
    counts and evidence are computed by the executors.
    """
    sample = labelled_sample(docs, labels, "toxic", rows)
    size = {r.label: r.n for r in sample.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    toxic, other = size.get(1, 0), size.get(0, 0)

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [sorted(text_terms(t)) for t in batch["text"]]
            yield pd.DataFrame({"term": [t for f in found for t in f],
                                "label": np.repeat(batch["label"].to_numpy(), [len(f) for f in found])})

    odds = F.log((F.col("toxic") + 0.1) / (toxic + 1)) - F.log((F.col("other") + 0.5) / (other + 1))
    counts = sample.mapInPandas(each, "term string, label int").groupBy("term").agg(
        F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("other")) \
        .where(F.col("toxic") >= 2).withColumn("odds", odds).where("odds > 1.5") \
        .orderBy(F.desc(F.col("toxic") * F.col("odds")), "term").limit(terms).collect()
    known = {r.term: (r.toxic, r.other) for r in counts}

    def evidence(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for text, y in zip(batch["text"], batch["label"], strict=True):
                found = text_terms(text)
                weights = [_weight(known[t][0] - y, known[t][1] - 1 + y, toxic - y, other - 1 + y)
                           for t in found if t in known]
                out.append((*_evidence(weights, len(found)), y))
            yield pd.DataFrame(out, columns=[*EVIDENCE, "label"])

    fitted = sample.mapInPandas(evidence, ", ".join(f"{e} double" for e in EVIDENCE) + ", label int") \
        .toPandas().sort_values([*EVIDENCE, "label"])
    model = fit_additive_model(fitted[list(EVIDENCE)].to_numpy(), fitted["label"].to_numpy(), pairs=2)
    return {t: _weight(a, b, toxic, other) for t, (a, b) in known.items()}, model


def toxicity_score(weights: dict[str, float], model: AdditiveModel, text: Column) -> Column:
    """Score from 0 to 1, higher for texts more likely toxic; null counts as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        rows = []
        for text in texts:
            found = text_terms(text)
            rows.append(_evidence([weights[t] for t in found if t in weights], len(found)))
        return pd.Series(model.score(np.array(rows).reshape(-1, len(EVIDENCE))))

    return score(text.cast("string"))
