"""Quality scores from supervised subword embeddings.

Every word and every character n-gram has a learned vector, found by its
hash.  A document is the average of its vectors, and a softmax layer turns
the average into class probabilities.  Vectors and layer are trained
together by stochastic gradient descent in numpy.  A word that repeats the
one before it also counts as a shared "repeat" feature, which no hash of the
word itself could generalise.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from adlens.llm.ngrams import char_ngrams, text_bytes, words

BITS = 17
ORDERS = (2, 3, 4)
DIMENSIONS = 8
# The bucket shared by all words that repeat the word before them.
REPEAT = 0


def _features(text: str | None) -> np.ndarray:
    """Buckets of the words (lower half) and character n-grams (upper half) of a text."""
    data = text_bytes(text)
    half = 1 << (BITS - 1)
    own = words(data, BITS - 1)
    repeats = np.full(np.count_nonzero(own[1:] == own[:-1]), REPEAT)
    return np.concatenate([own, repeats]
                          + [half + char_ngrams(data, n, BITS - 1) for n in ORDERS])


@dataclass(frozen=True)
class QualityModel:
    """``vectors`` has a row per bucket; ``layer`` maps an average vector to two classes."""

    vectors: np.ndarray
    layer: np.ndarray
    bias: np.ndarray

    def scores(self, texts: pd.Series) -> pd.Series:
        """Probability of class 1 for each text; an empty or NULL text gets the bias alone."""
        # The layer is linear, so it is applied to every vector once instead of
        # to every document's average.
        margin_of = self.vectors @ (self.layer[:, 1] - self.layer[:, 0])
        offset = float(self.bias[1] - self.bias[0])
        margins = np.array([margin_of[ids].mean(dtype=np.float64) if len(ids) else 0.0
                            for ids in map(_features, texts)], dtype=np.float64)
        return pd.Series(1.0 / (1.0 + np.exp(-np.clip(margins + offset, -500, 500))))

    def score(self, text: Column) -> Column:
        """The score as a column expression over a text column."""
        def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for texts in batches:
                yield self.scores(texts)
        run.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
        return F.pandas_udf(run, "double")(text)


def train(texts: list[str | None], labels: np.ndarray, epochs: int = 4, rate: float = 0.1,
          seed: int = 7) -> QualityModel:
    """Fit vectors and layer to texts and their 0/1 labels.

    Both classes weigh the same however rare one is, up to a factor of 5.
    """
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1, 1, (1 << BITS, DIMENSIONS)).astype(np.float32) / DIMENSIONS
    layer = np.zeros((DIMENSIONS, 2), dtype=np.float32)
    bias = np.zeros(2, dtype=np.float32)
    labels = np.asarray(labels, dtype=np.int64)
    counts = np.maximum(np.bincount(labels, minlength=2), 1)
    weight = np.clip(counts.max() / counts, 1, 5)
    # Each text once as distinct buckets with their shares of the average.
    rows = []
    for text in texts:
        ids, times = np.unique(_features(text), return_counts=True)
        rows.append((ids.astype(np.int32), (times / max(times.sum(), 1)).astype(np.float32)))
    total = max(1, epochs * len(rows))
    for step, row in enumerate(i for _ in range(epochs) for i in rng.permutation(len(rows))):
        ids, shares = rows[row]
        own = vectors[ids]
        average = shares @ own
        logits = average @ layer + bias
        chances = np.exp(logits - logits.max())
        chances /= chances.sum()
        chances[labels[row]] -= 1
        pull = (rate * (1 - step / total) * weight[labels[row]] * chances).astype(np.float32)
        # Each step is divided by its curvature, so large vectors cannot overshoot.
        reach = len(ids) * float(shares @ shares) * float((layer ** 2).sum())
        vectors[ids] = own - np.outer(shares * (len(ids) / (1 + reach)), layer @ pull)
        layer -= np.outer(average, pull / (1 + average @ average))
        bias -= 0.1 * pull
    return QualityModel(vectors, layer, bias)
