"""Language identification with bit-sliced Bloom filters over byte n-grams.

Each slot of the filter holds one bit per language, in as many 64-bit words as the
languages need. Looking an n-gram up ANDs the
slots of its hashes, which yields every language that contains it in one step. A
text's n-grams are counted per language, the hits expected from false positives
are taken off, and the language with the largest corrected share wins.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shapecast.llm.models import bounded_sample, score_texts
from shapecast.llm.texts import ALPHANUMERIC, BYTE_VALUES, LOWER, Texts, mix, text_slices

UNKNOWN = "und"
_MAYBE_LETTER = re.compile(r"[^\W\d_]")


def has_letter(text: str) -> bool:
    """Whether a text has a letter; numerals such as ½ are none."""
    return any(m.group().isalpha() for m in _MAYBE_LETTER.finditer(text))


def ngrams(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the byte n-grams of each lower-cased text, and the text of each.

    Bytes outside words count as one space; n-grams of spaces only are left out.
    """
    data = LOWER[texts.data]
    data = np.where(ALPHANUMERIC[data] & ~((data >= 48) & (data <= 57)), data, 32).astype(np.uint8)
    length = len(data) - size + 1
    if length <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    packed = np.zeros(length, np.uint64)
    for i in range(size):
        packed = (packed << np.uint64(8)) | data[i : i + length]
    owner = np.repeat(np.arange(len(texts)), np.diff(texts.bounds))
    blank = int.from_bytes(b" " * size, "big")
    kept = (owner[:length] == owner[size - 1 :]) & (packed != np.uint64(blank))
    return mix(packed[kept] + BYTE_VALUES[size]), owner[:length][kept]


@dataclass
class LanguageFilter:
    """``slots[w, s]`` holds a bit for each of the languages from 64 w on that has an n-gram hashing to slot s."""

    languages: list[str]
    slots: np.ndarray
    hashes: int
    size: int

    @classmethod
    def fit(cls, samples: list[tuple[bytes, str]], size: int = 4, slots: int = 1 << 19, hashes: int = 2, share: float = 0.25) -> LanguageFilter:
        """Store an n-gram for a language if its frequency there reaches ``share`` of its highest in any language.

        The filter's memory is ``slots`` words of 64 bits for every 64 languages, whatever the sample.
        """
        by = defaultdict(list)
        for text, language in samples:
            by[language].append(text)
        languages = sorted(by)
        out = cls(languages, np.zeros((-(-len(languages) // 64), slots), np.uint64), hashes, size)
        counts = []
        for language in languages:
            grams = [ngrams(t, size)[0] for t in text_slices(pa.array(by[language], pa.large_binary()))]
            seen, n = np.unique(np.concatenate(grams), return_counts=True)
            common = n > max(1, n.sum() * 2e-6)
            counts.append((seen[common], n[common] / max(1, n.sum())))
        every = np.unique(np.concatenate([k for k, _ in counts])) if counts else np.zeros(0, np.uint64)
        highest = np.zeros(len(every))
        for seen, rate in counts:
            at = np.searchsorted(every, seen)
            highest[at] = np.maximum(highest[at], rate)
        for i, (seen, rate) in enumerate(counts):
            stored = seen[rate >= share * highest[np.searchsorted(every, seen)]]
            for k in range(hashes):
                np.bitwise_or.at(out.slots[i // 64], out._slot(stored, k), np.uint64(1 << i % 64))
        return out

    def _slot(self, grams: np.ndarray, k: int) -> np.ndarray:
        return ((grams >> np.uint64(20 * k)) & np.uint64(self.slots.shape[1] - 1)).astype(np.int64)

    def predict(self, texts: Texts) -> dict[str, list]:
        grams, owner = ngrams(texts, self.size)
        at = [self._slot(grams, k) for k in range(self.hashes)]
        total = np.bincount(owner, minlength=len(texts))
        rates = np.zeros((len(self.languages), len(texts)))
        for word, slots in enumerate(self.slots):
            masks = slots[at[0]]
            for other in at[1:]:
                masks &= slots[other]
            for bit in range(min(64, len(self.languages) - 64 * word)):
                bits = (slots >> np.uint64(bit)) & np.uint64(1)
                false = float(bits.mean()) ** self.hashes
                hits = np.bincount(owner, ((masks >> np.uint64(bit)) & np.uint64(1)).astype(float), len(texts))
                rates[64 * word + bit] = np.clip((hits / np.maximum(total, 1) - false) / max(1 - false, 1e-9), 0, 1)
        raw = texts.data.tobytes()
        names, scores = [], []
        for i in range(len(texts)):
            text = raw[texts.bounds[i] : texts.bounds[i + 1]].decode("utf-8", "replace")
            if not self.languages or not has_letter(text):
                names.append(UNKNOWN)
                scores.append(0.0)
            else:
                best = int(rates[:, i].argmax())
                names.append(self.languages[best])
                scores.append(float(rates[best, i]))
        return {"lang_pred": names, "score": scores}


def identify_languages(docs: DataFrame, labelled: DataFrame, most: int = 1500) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to ``docs`` in place of its text.

    ``labelled`` has ``text`` and ``lang``; about ``most`` rows of each language are
    learned from. A text that is null or has no letter, and every text if nothing
    could be learned, gets ``und`` and 0. Ties go to the first language by name.
    """
    model = LanguageFilter.fit(bounded_sample(labelled, "lang", most))
    return score_texts(docs, model.predict, "lang_pred string, score double")


def keep_known_languages(docs: DataFrame, labelled: DataFrame, least: float = 0.2) -> DataFrame:
    """The documents whose language is recognised with a score of at least ``least``, unchanged."""
    columns = [F.col(f"`{c}`") for c in docs.columns]
    scored = identify_languages(docs.select(F.struct(*columns).alias("row"), F.col("text")), labelled)
    known = scored.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= least))
    return known.select(*[F.col("row").getField(c).alias(c) for c in docs.columns])
