"""Text quality: logistic regression on hashed word n-grams, trained with follow-the-regularised-leader updates."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shapecast.llm.models import bounded_sample, score_texts
from shapecast.llm.texts import NOT_SPACE, Texts, prefix_sums, runs_within, span_hashes, text_slices, words_of


def features(texts: Texts, bits: int, longest: int = 2) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed word n-grams up to ``longest`` words: text, feature and value of each; a text's values sum to 1 in square.

    Feature 0 is the same for every text, so that an empty text has one as well.
    """
    words = words_of(texts, NOT_SPACE)
    owner, found = [np.arange(len(texts))], [np.zeros(len(texts), np.uint64)]
    sums = prefix_sums(words.hashes)
    for n in range(1, longest + 1):
        starts = runs_within(words.bounds, n)
        found.append(span_hashes(sums, starts, starts + n) >> np.uint64(64 - bits))
        owner.append(np.searchsorted(words.bounds, starts, "right") - 1)
    keys, counts = np.unique((np.concatenate(owner).astype(np.uint64) << np.uint64(bits)) | np.concatenate(found), return_counts=True)
    owner, index = (keys >> np.uint64(bits)).astype(np.int64), (keys & np.uint64((1 << bits) - 1)).astype(np.int64)
    value = np.log1p(counts)
    value /= np.sqrt(np.bincount(owner, value**2, len(texts)))[owner]
    return owner, index, value


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


@dataclass
class QualityModel:
    weights: np.ndarray
    bits: int

    @classmethod
    def fit(cls, samples: list[tuple[bytes, int]], bits: int = 18, passes: int = 4, rate: float = 0.5, l1: float = 0.0005, l2: float = 0.01) -> QualityModel:
        """One update per text: ``z`` holds summed gradients less the pull to earlier weights, ``n`` squared gradients."""
        z, n = np.zeros(1 << bits), np.zeros(1 << bits)
        order = np.random.default_rng(7).permutation(len(samples))
        rows = []
        column = pa.array([samples[i][0] for i in order], pa.large_binary())
        for texts in text_slices(column):
            owner, index, value = features(texts, bits)
            cuts = np.searchsorted(owner, np.arange(len(texts) + 1))
            rows += [(index[a:b], value[a:b], int(samples[order[texts.first + i]][1])) for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True))]

        def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
            return np.where(np.abs(z) <= l1, 0.0, -(z - np.sign(z) * l1) / ((1 + np.sqrt(n)) / rate + l2))

        for _ in range(passes):
            for index, value, label in rows:
                w = weights(z[index], n[index])
                g = (sigmoid(np.dot(w, value)) - label) * value
                z[index] += g - (np.sqrt(n[index] + g * g) - np.sqrt(n[index])) / rate * w
                n[index] += g * g
        return cls(weights(z, n).astype(np.float32), bits)

    def score(self, texts: Texts) -> dict[str, np.ndarray]:
        owner, index, value = features(texts, self.bits)
        return {"score": sigmoid(np.bincount(owner, self.weights[index] * value, len(texts)))}


def score_quality(docs: DataFrame, labelled: DataFrame, most: int = 4000) -> DataFrame:
    """Add ``score``, the probability of label 1, to ``docs`` in place of its text.

    ``labelled`` has ``text`` and ``quality`` (0 or 1); about ``most`` rows of each label
    are learned from. Null and empty texts get the score of a text without words;
    without any labelled row every score is 0.5.
    """
    model = QualityModel.fit(bounded_sample(labelled, "quality", most))
    return score_texts(docs, model.score, "score double")
