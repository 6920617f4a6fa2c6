"""The toxicity model on planted signals.  All texts and labels are made up for the tests."""

import numpy as np
import pandas as pd
import pytest

from adlens.llm import toxicity
from tests.llm.test_corpus import prose


def words(seed, n):
    return prose(seed, n).split()


def mark(text, kind):
    """``text`` with one bad word, or with many words of one stem that clean texts hold rarely."""
    at = len(text) // 2
    if kind == "word":
        return text[:at] + ["zorgfoul"] + text[at:]
    return [w if i % 9 else "kalomi" + w for i, w in enumerate(text)]


@pytest.mark.parametrize("kind", ["word", "stem"])
def test_toxic_texts_of_any_length_are_found(kind):
    labels = np.arange(900) % 8 == 0
    texts = [words(i, 30 + i % 200) for i in range(900)]
    # The stem also occurs now and then in clean texts.
    texts = [t[:5] + ["kalomi" + t[0]] + t[5:] if i % 3 == 0 else t for i, t in enumerate(texts)]
    model = toxicity.train([" ".join(mark(t, kind) if bad else t)
                            for t, bad in zip(texts, labels)], labels.astype(int))
    for length in (60, 600, 30_000):
        clean = [words(5_000 + i, length) for i in range(4)]
        scores = model.scores(pd.Series([" ".join(t) for t in clean]
                                        + [" ".join(mark(t, kind)) for t in clean]))
        assert (scores[:4] < 0.5).all() and (scores[4:] >= 0.5).all(), (length, scores)


def test_one_class_and_no_signal_give_no_alarm():
    texts = [prose(i, 50) for i in range(60)]
    assert (toxicity.train(texts, np.zeros(60)).scores(pd.Series(texts + [None, ""])) < 0.5).all()
