"""Toxicity scores from character n-grams scaled by naive Bayes log-count ratios.

A document is described by its lower-cased character n-grams: which ones occur,
and which ones make up so large a part of the text that chance cannot explain
them.  A few toxic words stand out in a long text by occurring at all; stems
that every long text holds now and then stand out by their density.

Each feature's value is the log ratio of its smoothed frequency in toxic and in
clean documents; a logistic regression on those values gives the score.  Only
features that differ significantly between the classes are kept, so that the
many harmless n-grams of a long text do not add up.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from adlens.llm.ngrams import char_ngrams, text_bytes

BITS = 20
ORDERS = (5, 7)
# Occurrences per 1,000 bytes from which on an n-gram (if repeated) counts as dense.
DENSITIES = (1, 2, 4)
# Features kept: the least log ratio, and the least distance from the count expected by
# chance, in standard deviations.
LEAST_RATIO, LEAST_DEVIATION = 1.0, 5.0
FEATURES = (len(DENSITIES) + 1) << BITS
# Letters, digits and bytes of other characters; all else separates words.
SEPARATED = np.array([b if b > 127 or chr(b).isalnum() else 32 for b in range(256)], np.uint8)


def _features(text: str | None, telling: np.ndarray | None = None) -> np.ndarray:
    """Distinct features of a text, of the ``telling`` n-gram buckets only if they are given."""
    data = SEPARATED[text_bytes(f" {text or ''} ".lower())]
    grams = np.concatenate([char_ngrams(data, n, BITS) for n in ORDERS]).astype(np.int32)
    if telling is not None:
        grams = grams[telling[grams]]
    grams, times = np.unique(grams, return_counts=True)
    density = np.where(times > 1, 1_000 * times / len(data), 0)
    return np.concatenate([grams] + [grams[density >= least] + (level << BITS)
                                     for level, least in enumerate(DENSITIES, 1)])


@dataclass(frozen=True)
class ToxicityModel:
    """The kept features with their weights (log-count ratio times learned factor)."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pd.Series) -> pd.Series:
        """Probability that each text is toxic; an empty or NULL text gets the bias alone."""
        telling, weight_of = np.zeros(1 << BITS, dtype=bool), np.zeros(FEATURES)
        telling[self.features & ((1 << BITS) - 1)] = True
        weight_of[self.features] = self.weights
        margins = np.array([weight_of[_features(t, telling)].sum() for t in texts])
        return pd.Series(1.0 / (1.0 + np.exp(-np.clip(margins + self.bias, -500, 500))))

    def score(self, text: Column) -> Column:
        """The score as a column expression over a text column."""
        def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for texts in batches:
                yield self.scores(texts)
        run.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
        return F.pandas_udf(run, "double")(text)


def train(texts: list[str | None], labels: np.ndarray, smoothing: float = 1.0,
          penalty: float = 1e-3, steps: int = 300) -> ToxicityModel:
    """Fit the model to texts and their 0/1 labels by accelerated gradient descent.

    With one class only, every score leans to that class.
    """
    rows = [_features(t) for t in texts]
    labels = np.asarray(labels, dtype=np.float64)
    ids = np.concatenate(rows) if rows else np.empty(0, dtype=np.int32)
    owner = np.repeat(np.arange(len(rows)), [len(r) for r in rows])

    n_toxic, n_clean = labels.sum() + 1e-9, (1 - labels).sum() + 1e-9
    share = n_toxic / (n_toxic + n_clean)
    toxic = np.bincount(ids, weights=labels[owner], minlength=FEATURES)
    either = np.bincount(ids, minlength=FEATURES)
    # Smoothing adds documents of both classes in proportion, so a rare feature says little.
    ratio = (np.log((toxic + smoothing * share) / n_toxic)
             - np.log((either - toxic + smoothing * (1 - share)) / n_clean))
    deviation = np.abs(toxic - either * share) / np.sqrt(either * share * (1 - share) + 1e-9)
    ratio[(np.abs(ratio) < LEAST_RATIO) | (deviation < LEAST_DEVIATION)] = 0.0
    telling = ratio[ids] != 0
    ids, owner = ids[telling], owner[telling]

    # Step length from a bound on the curvature: the longest feature vector.
    norms = np.bincount(owner, weights=ratio[ids] ** 2, minlength=len(rows))
    rate = 4.0 / (1.0 + np.quantile(norms, 0.9)) if len(rows) else 0.0
    kept = np.flatnonzero(ratio)
    place = np.searchsorted(kept, ids)
    ratio, size = ratio[kept], len(kept)
    factor, moved, bias, bias_moved = np.zeros(size), np.zeros(size), 0.0, 0.0
    for step in range(steps if len(rows) else 0):
        push = step / (step + 3.0)
        ahead, bias_ahead = factor + push * moved, bias + push * bias_moved
        margins = bias_ahead + np.bincount(owner, weights=(ratio * ahead)[place],
                                           minlength=len(rows))
        errors = (1.0 / (1.0 + np.exp(-np.clip(margins, -500, 500))) - labels) / len(rows)
        slope = ratio * np.bincount(place, weights=errors[owner], minlength=size)
        new = ahead - rate * (slope + penalty * ahead)
        new_bias = bias_ahead - rate * errors.sum()
        moved, bias_moved, factor, bias = new - factor, new_bias - bias, new, new_bias
    return ToxicityModel(kept, ratio * factor, float(bias))
