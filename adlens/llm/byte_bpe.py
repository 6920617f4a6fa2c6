"""Byte-level BPE encoding and decoding with a sentencepiece model.

The model is written out directly from a vocabulary of byte strings and their
ranks.  Sentencepiece works on characters, so each byte becomes one character
of its own, and a piece scores its negative rank: the pair that merges first
is then the one of the lowest rank.  No text is normalised.  Texts are split
by a pattern first, and no merge crosses a split.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import cached_property
from itertools import accumulate, chain

import numpy as np
import pandas as pd
import regex
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

# Contractions, then letters, digits and other signs with a leading space, then white space.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
                 r"""|\s+(?!\S)|\s+""")
# Byte b is written as character 256 + b: none of these is white space or changes its form.
FIRST_CHARACTER = 256
# Encoded pre-tokens that a worker remembers, and the longest it remembers, in characters.
REMEMBERED, LONGEST_REMEMBERED = 300_000, 64


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks of a vocabulary file: one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank)
                for token, rank in (line.split() for line in lines if line.strip())}


def _as_characters(data: bytes) -> str:
    return (np.frombuffer(data, dtype=np.uint8).astype("<u2") + FIRST_CHARACTER
            ).tobytes().decode("utf-16-le")


def _cut(whole: str | bytes, lengths: list[int]) -> list:
    """``whole`` cut into pieces of these lengths."""
    return [whole[end - n:end] for n, end in zip(lengths, accumulate(lengths))]


def _varint(number: int) -> bytes:
    out = bytearray()
    while number > 127:
        out.append(number & 127 | 128)
        number >>= 7
    return bytes(out) + bytes([number])


def _field(number: int, value: int | float | bytes) -> bytes:
    """One protocol-buffer field: integers as varints, floats in 4 bytes, bytes with a length."""
    if isinstance(value, float):
        return _varint(number << 3 | 5) + np.float32(value).tobytes()
    if isinstance(value, bytes):
        return _varint(number << 3 | 2) + _varint(len(value)) + value
    return _varint(number << 3) + _varint(value)


def serialise_model(tokens: list[bytes]) -> bytes:
    """A sentencepiece BPE model of ``tokens`` in the order of their ranks.

    Piece ``i`` is token ``i``; an unknown piece, which no text reaches,
    follows the last one.
    """
    normal, unknown, bpe = 1, 2, 2  # codes of piece types and of the model type
    pieces = [_field(1, _as_characters(t).encode()) + _field(2, float(-i)) + _field(3, normal)
              for i, t in enumerate(tokens)]
    pieces.append(_field(1, b"<unk>") + _field(2, 0.0) + _field(3, unknown))
    trainer = _field(3, bpe) + _field(40, len(tokens))
    # No characters map, no added space, no white space removed or escaped.
    normalizer = _field(1, b"identity") + b"".join(_field(n, 0) for n in (3, 4, 5))
    return (b"".join(_field(1, p) for p in pieces) + _field(2, trainer) + _field(3, normalizer))


class ByteBpe:
    """Encoder and decoder for a vocabulary of byte strings and ranks, which are the ids.

    Every text can be encoded, so all 256 single bytes must have a rank.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> None:
        if not all(bytes([b]) in ranks for b in range(256)):
            raise ValueError("the vocabulary lacks single bytes")
        self.ranks, self.pattern = ranks, pattern

    def __getstate__(self) -> dict:
        # A loaded model cannot be pickled.  Its serialised form can: writing that takes much
        # longer than loading it, so it is written once and not in every task.
        return {"ranks": self.ranks, "pattern": self.pattern, "_model": self._model}

    @cached_property
    def _tokens(self) -> list[bytes]:
        return sorted(self.ranks, key=self.ranks.get)

    @cached_property
    def _ids(self) -> np.ndarray:
        return np.array([self.ranks[t] for t in self._tokens], dtype="<u4")

    @cached_property
    def _model(self) -> bytes:
        return serialise_model(self._tokens)

    @cached_property
    def _processor(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self._model)

    @cached_property
    def _thread(self) -> sentencepiece.ThreadPool:
        # One for all texts; otherwise every call would start and end a thread of its own.
        return sentencepiece.ThreadPool(1)

    @cached_property
    def _split(self) -> regex.Pattern:
        return regex.compile(self.pattern)

    @cached_property
    def _known(self) -> dict[str, bytes]:
        return {}

    @cached_property
    def _bytes_of(self) -> np.ndarray:
        out = np.full(int(self._ids.max()) + 1, None, dtype=object)
        out[self._ids] = self._tokens
        return out

    def _encode_new(self, parts: list[str]) -> dict[str, bytes]:
        """Ids of pre-tokens, as little-endian 32-bit integers."""
        data = {p: p.encode() for p in parts}
        out = {p: self.ranks[d].to_bytes(4, "little") for p, d in data.items() if d in self.ranks}
        merged = [p for p in parts if p not in out]
        # All at once, then cut: a call for each pre-token would cost more than its merges.
        signs = _as_characters(b"".join(data[p] for p in merged))
        found = self._processor.encode(_cut(signs, [len(data[p]) for p in merged]),
                                       out_type=int, num_threads=1, thread_pool=self._thread)
        ids = self._ids[np.fromiter(chain.from_iterable(found), dtype=np.int64)].tobytes()
        return out | dict(zip(merged, _cut(ids, [4 * len(f) for f in found])))

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of the whole ``text``; none for ``None``."""
        parts, known = self._split.findall(text or ""), self._known
        new = set(parts).difference(known)
        if len(known) + len(new) > REMEMBERED:
            known.clear()
            new = set(parts)
        if new:
            known.update(self._encode_new(list(new)))
        ids = b"".join(map(known.__getitem__, parts))
        for part in new:
            if len(part) > LONGEST_REMEMBERED:
                del known[part]
        return np.frombuffer(ids, dtype="<u4")

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that ``ids`` stand for."""
        return b"".join(self._bytes_of[np.asarray(ids, dtype=np.int64)].tolist())

    def encoded(self, text: Column) -> Column:
        """The ids of a text column as an array column; empty for NULL."""
        def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for texts in batches:
                yield pd.Series([self.encode(t).astype(np.int32) for t in texts], dtype=object)
        return _iterating(run, "array<int>")(text)

    def decoded(self, ids: Column) -> Column:
        """The bytes of a column of ids; empty for NULL."""
        def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for rows in batches:
                yield pd.Series([self.decode([] if r is None else r) for r in rows], dtype=object)
        return _iterating(run, "binary")(ids)


def _iterating(run, returns: str):
    run.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(run, returns)
