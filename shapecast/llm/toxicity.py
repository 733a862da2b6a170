"""Toxicity by compression distance.

Two zstandard dictionaries are built from labelled text: one of the wording that
sets toxic texts apart, one of ordinary wording. Every word of a text is a window;
it is compressed with each dictionary, and the share of bytes that the toxic one
saves over the ordinary one is the window's distance. A text is toxic when its most
toxic window passes a threshold calibrated on labelled texts.

A frame of one word is nearly all overhead, so a window spells its word in several
alphabets: a word that a dictionary knows is then one long match, and an unknown one
several times its length in literals.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from shapecast.llm.models import bounded_sample, score_texts
from shapecast.llm.texts import ALPHANUMERIC, Texts, byte_class, text_slices, words_of

LETTERS = ALPHANUMERIC & ~byte_class(b"0123456789")
_ALPHABETS = [bytes((c + shift) % 256 for c in range(256)) for shift in (0, 61, 122, 183)]
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_WORDS_ONLY = bytes(_LOWER[c] if LETTERS[_LOWER[c]] else 32 for c in range(256))
_MOST_KNOWN = 300_000


def window(word: bytes) -> bytes:
    spaced = b" " + word + b" "
    return b"".join(spaced.translate(a) for a in _ALPHABETS)


def _compressor(words: list[bytes]) -> zstandard.ZstdCompressor:
    """Compressor with a dictionary of the words' windows; later words are cheaper to refer to."""
    content = b"".join(map(window, words)) or window(b"")
    known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    params = zstandard.ZstdCompressionParameters(
        window_log=17, hash_log=15, chain_log=15, search_log=5, min_match=4, target_length=64,
        strategy=zstandard.STRATEGY_GREEDY, write_content_size=False, write_checksum=False, write_dict_id=False,
    )
    known.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=known, compression_params=params)


@dataclass
class ToxicityModel:
    """The words of both dictionaries and the calibrated threshold; compressors are built where the model is used."""

    toxic: list[bytes]
    ordinary: list[bytes]
    threshold: float = 0.7
    steepness: float = 12.0
    _tools: tuple | None = field(default=None, repr=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_tools": None}

    @classmethod
    def fit(cls, samples: list[tuple[bytes, int]], ratio: float = 8.0, ordinary_words: int = 1500) -> ToxicityModel:
        """``ratio``: how much more often a word must occur in toxic texts than in ordinary ones to tell them apart."""
        toxic, ordinary, texts = Counter(), Counter(), Counter()
        for text, label in samples:
            (toxic if label else ordinary).update(set(text.translate(_WORDS_ONLY).split()))
            texts[bool(label)] += 1
        if not texts[True] or not texts[False]:
            return cls([], [])
        least = max(3, 0.015 * texts[True])
        telling = [w for w, n in toxic.items() if n >= least and n / texts[True] >= ratio * (ordinary[w] + 0.5) / texts[False]]
        common = sorted(ordinary, key=lambda w: (ordinary[w], w))[-ordinary_words:]
        model = cls(sorted(telling, key=lambda w: (toxic[w], w)), common)
        labels = np.array([bool(y) for _, y in samples])
        peaks = np.concatenate([model.peaks(t) for t in text_slices(pa.array([t for t, _ in samples], pa.large_binary()))])
        steps = np.arange(0.3, 0.9, 0.01)
        gains = np.array([(peaks[labels] >= s).mean() - 2 * (peaks[~labels] >= s).mean() for s in steps])
        model.threshold = float(steps[gains >= gains.max() - 1e-9].mean())
        return model

    def peaks(self, texts: Texts) -> np.ndarray:
        """The distance of each text's most toxic window; -1 without a word."""
        if self._tools is None:
            self._tools = (_compressor(self.toxic), _compressor(self.ordinary), {})
        toxic, ordinary, known = self._tools
        words = words_of(texts, LETTERS | byte_class(bytes(range(65, 91))), lower=True)
        keys, first, at = np.unique(words.hashes, return_index=True, return_inverse=True)
        raw = texts.data.tobytes().translate(_LOWER)
        found = np.zeros(len(keys))
        if len(known) > _MOST_KNOWN:
            known.clear()
        for i, (key, a, b) in enumerate(zip(keys.tolist(), words.starts[first].tolist(), words.ends[first].tolist(), strict=True)):
            distance = known.get(key)
            if distance is None:
                text = window(raw[a:b])
                distance = known[key] = (len(ordinary.compress(text)) - len(toxic.compress(text))) / len(text)
            found[i] = distance
        out = np.full(len(texts), -1.0)
        filled = np.flatnonzero(np.diff(words.bounds))
        if len(filled):
            out[filled] = np.maximum.reduceat(found[at], words.bounds[filled])
        return out

    def score(self, texts: Texts) -> dict[str, np.ndarray]:
        return {"score": 1 / (1 + np.exp(-self.steepness * (self.peaks(texts) - self.threshold)))}


def score_toxicity(docs: DataFrame, labelled: DataFrame, most: int = 2500) -> DataFrame:
    """Add ``score`` (0 to 1; 0.5 at the calibrated threshold) to ``docs`` in place of its text.

    ``labelled`` has ``text`` and ``toxic`` (0 or 1); about ``most`` rows of each label are
    learned from. Null texts and texts without a word score near 0, as does every text
    when a label is missing.
    """
    model = ToxicityModel.fit(bounded_sample(labelled, "toxic", most))
    return score_texts(docs, model.score, "score double")
