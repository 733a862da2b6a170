"""Public tokenizers over many texts, with the work on repeated pieces of text done once.

A piece is a stretch that the tokenizer encodes alike wherever it stands, such as a word with
the space before it. Tokenizers travel to the tasks as the content of their file, so only the
driver reads the path.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np

from shapecast.llm.texts import BYTE_VALUES, Texts, prefix_sums, span_hashes

_KINDS = np.zeros(256, np.uint8)
LETTER, DIGIT, MARK, QUOTE, SPACE, BREAK = range(1, 7)
for _kind, _members in (
    (MARK, bytes(range(33, 127))),
    (LETTER, b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    (DIGIT, b"0123456789"),
    (QUOTE, b"'"),
    (SPACE, b" "),
    (BREAK, b"\t\n\x0b\x0c\r"),
):
    _KINDS[list(_members)] = _kind

# Neighbouring kinds of bytes between which a byte-level tokenizer always splits. Bytes of kind 0 (beyond
# ASCII, and control characters) may be of any class, so next to them only a space before a word splits.
_SPLITS = np.zeros((7, 7), bool)
_SPLITS[LETTER, [DIGIT, MARK, QUOTE]] = True
_SPLITS[DIGIT, [LETTER, MARK, QUOTE]] = True
_SPLITS[MARK, [LETTER, DIGIT]] = True
_SPLITS[LETTER : QUOTE + 1, SPACE:] = True


def piece_hashes(texts: Texts, starts: np.ndarray) -> np.ndarray:
    """Hashes, never 0, of the pieces that begin at ``starts`` and reach to the next one."""
    return np.maximum(span_hashes(prefix_sums(BYTE_VALUES[texts.data]), starts, np.append(starts[1:], len(texts.data))), np.uint64(1))


def pieces_at(texts: Texts, starts: np.ndarray, chosen: np.ndarray) -> list[bytes]:
    """The pieces with the numbers ``chosen``."""
    raw, ends = texts.data.tobytes(), np.append(starts[1:], len(texts.data))
    return [raw[a:b] for a, b in zip(starts[chosen].tolist(), ends[chosen].tolist(), strict=True)]


def _decoded(pieces: list[bytes]) -> list[str]:
    """Pieces as text; bytes that are no UTF-8 become replacement characters."""
    return [p.decode("utf-8", "replace") for p in pieces]


def _starts(texts: Texts, splits: np.ndarray) -> np.ndarray:
    bounds = texts.bounds[:-1]
    splits[bounds[bounds < len(splits)]] = True
    return np.flatnonzero(splits)


class ByteTokenizer:
    """A byte-level BPE tokenizer in the JSON format of the tokenizers library.

    With ``plain``, the strings of special tokens inside texts are ordinary text; else they are those tokens.
    """

    def __init__(self, content: str, plain: bool = False):
        from tokenizers import Tokenizer

        rules = json.loads(content)
        self.library = Tokenizer.from_str(content)
        self.library.encode_special_tokens = plain
        self.specials = [] if plain else [t["content"].encode() for t in rules["added_tokens"]]
        splitter = rules["pre_tokenizer"] or {}
        self.splits = rules["normalizer"] is None and splitter.get("type") == "ByteLevel" and splitter["use_regex"] and not splitter["add_prefix_space"]

    def starts(self, texts: Texts) -> np.ndarray:
        """Where pieces begin; whole texts are pieces if the file's own rules for splitting are others."""
        if not self.splits:
            return _starts(texts, np.zeros(len(texts.data), bool))
        kinds = _KINDS[texts.data]
        splits = np.zeros(len(kinds), bool)
        splits[1:] = _SPLITS[kinds[:-1], kinds[1:]]
        splits[:-1] |= (kinds[:-1] == SPACE) & (kinds[1:] >= LETTER) & (kinds[1:] <= QUOTE)
        return _starts(texts, splits)

    def encode(self, pieces: list[bytes]) -> list[list[int]]:
        return [e.ids for e in self.library.encode_batch(_decoded(pieces), add_special_tokens=False)]

    def token_bytes(self) -> list[bytes]:
        """The bytes of each token, in order of ids; tokens are written with one printable character for each byte."""
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        tokens = [self.library.id_to_token(i) for i in range(self.library.get_vocab_size())]
        return [bytes(byte_of[c] for c in t) for t in tokens]


class PieceTokenizer:
    """A sentencepiece model that puts a space before each text; texts are given with that space."""

    def __init__(self, content: bytes):
        from sentencepiece import SentencePieceProcessor

        self.library = SentencePieceProcessor(model_proto=content)
        tokens = [self.library.id_to_piece(i) for i in range(self.library.get_piece_size())]
        self.splits = not any("▁" in t.lstrip("▁") for t in tokens)
        letter, spaced = self.library.encode(["a", "a "])
        self.space = spaced[len(letter) :]

    def starts(self, texts: Texts) -> np.ndarray:
        """Pieces begin with their spaces, unless the model has tokens that reach over a space."""
        splits = np.zeros(len(texts.data), bool)
        if self.splits:
            space = texts.data == 32
            splits[1:] = space[1:] & ~space[:-1]
        return _starts(texts, splits)

    def encode(self, pieces: list[bytes]) -> list[list[int]]:
        found = self.library.encode([p[1:] for p in _decoded(pieces)], num_threads=1)
        return [ids if p != b" " else self.space for ids, p in zip(found, pieces, strict=True)]

    def token_bytes(self) -> list[bytes]:
        """The bytes of each token, in order of ids."""
        ids = range(self.library.get_piece_size())
        return [bytes([int(t[3:5], 16)]) if self.library.is_byte(i) else t.replace("▁", " ").encode() for i, t in ((i, self.library.id_to_piece(i)) for i in ids)]


@lru_cache(maxsize=4)
def byte_tokenizer(content: str, plain: bool) -> ByteTokenizer:
    """One tokenizer for each worker process and file."""
    return ByteTokenizer(content, plain)


@lru_cache(maxsize=4)
def piece_tokenizer(content: bytes) -> PieceTokenizer:
    return PieceTokenizer(content)


def read_file(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()
