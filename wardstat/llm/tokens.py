"""Byte-level BPE by dynamic programming over prefixes.

In a BPE encoding every prefix of the bytes has exactly one valid last token, and a token
sequence is the encoding of its bytes exactly when each neighbouring pair is valid, that
is, when the pair's bytes encode to that very pair. So one token per prefix is enough to
store: appending bytes extends the table, and after an edit only the entries behind it
are computed anew.
"""

from __future__ import annotations

import base64
import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

#: Splits a text into pieces that are encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Encoded words and judged token pairs that a task remembers; beyond it the memory starts anew.
REMEMBERED = 400_000

#: A space next to other white space. Elsewhere a space always begins a piece.
_SPACE_RUN = regex.compile(r" \s|\s |^ | $")


@dataclass
class Vocabulary:
    """Byte sequences and their ranks; a rank is also the token's id."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN
    tokens: dict[int, bytes] = field(init=False)
    longest: int = field(init=False)

    def __post_init__(self):
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.longest = max(map(len, self.ranks))
        self.pairs: dict[tuple[int, int], bool] = {}

    def __getstate__(self):
        return self.ranks, self.pattern

    def __setstate__(self, state):
        self.ranks, self.pattern = state
        self.__post_init__()

    def is_valid_pair(self, left: int, right: int) -> bool:
        """Whether the bytes of two tokens encode to these two tokens."""
        if len(self.pairs) >= REMEMBERED:
            self.pairs.clear()
        known = self.pairs[left, right] = self._keeps_border(self.tokens[left], self.tokens[right])
        return known

    def _keeps_border(self, left: bytes, right: bytes) -> bool:
        """Merge the joined bytes, lowest rank first, until a merge crosses the border or none is left."""
        parts = [bytes([b]) for b in left + right]
        border = len(left)
        while True:
            best, at = None, 0
            for i in range(len(parts) - 1):
                rank = self.ranks.get(parts[i] + parts[i + 1])
                if rank is not None and (best is None or rank < best):
                    best, at = rank, i
            if best is None:
                return len(parts) == 2
            if at == border - 1:
                return False
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            border -= at < border


def load_vocabulary(path: str, pattern: str = SPLIT_PATTERN) -> Vocabulary:
    """Read a rank file: a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return Vocabulary({base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}, pattern)


class PrefixEncoding:
    """The encoding of one piece, with the last token of each of its prefixes."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary = vocabulary
        self.data = b""
        self.last: list[int] = []
        self.append(data)

    def append(self, data: bytes) -> None:
        """Extend the piece; earlier prefixes keep their tokens."""
        vocabulary, last = self.vocabulary, self.last
        ranks, judged, longest = vocabulary.ranks.get, vocabulary.pairs.get, vocabulary.longest
        start, self.data = len(self.data), self.data + data
        whole = self.data
        for end in range(start + 1, len(whole) + 1):
            for begin in range(end - 1, max(0, end - longest) - 1, -1):  # just one token is valid; most are short
                token = ranks(whole[begin:end])
                if token is None:
                    continue
                if begin:
                    valid = judged((last[begin - 1], token))
                    if not (vocabulary.is_valid_pair(last[begin - 1], token) if valid is None else valid):
                        continue
                last.append(token)
                break
            else:
                raise ValueError("the vocabulary lacks a single byte")

    def replace(self, start: int, stop: int, data: bytes) -> None:
        """Replace ``data[start:stop]``; only prefixes that reach past ``start`` are encoded again."""
        rest = data + self.data[stop:]
        self.data = self.data[:start]
        del self.last[start:]
        self.append(rest)

    def ids(self) -> list[int]:
        """Walk back from the last token of the whole piece."""
        tokens, last, out, end = self.vocabulary.tokens, self.last, [], len(self.data)
        while end:
            out.append(last[end - 1])
            end -= len(tokens[out[-1]])
        return out[::-1]


class Encoder:
    """Encodes and decodes whole texts, and remembers the words that it has seen."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self._split = regex.compile(vocabulary.pattern).findall
        self._words: dict[str, bytes] = {}

    def _stretches(self, text: str) -> list[str]:
        """Cut a text where a piece begins: before single spaces, or else at every piece."""
        if self.vocabulary.pattern != SPLIT_PATTERN or _SPACE_RUN.search(text):
            return self._split(text)
        first, *others = text.split(" ")
        return [first, *[" " + word for word in others]]

    def _pieces(self, word: str) -> list[str]:
        """Split one word; most are letters, with one mark behind them at most."""
        core = word[1:] if word[:1] == " " else word
        if core.isalpha():
            return [word]
        if core[:-1].isalpha() and core[-1] in ".,;:!?":
            return [word[:-1], word[-1]]
        return self._split(word)

    def _learn(self, words: list[str]) -> None:
        """Encode new words. In sorted order each shares a prefix with the one before, whose entries stay."""
        split = self._pieces if self.vocabulary.pattern == SPLIT_PATTERN else self._split
        pieces = {word: split(word) for word in words}
        encoded: dict[str, bytes] = {}
        table, before = PrefixEncoding(self.vocabulary), b""
        for piece in sorted(set(chain.from_iterable(pieces.values()))):
            if (known := self._words.get(piece)) is not None:
                encoded[piece] = known
                continue
            data = piece.encode()
            shared = 0
            for shared, (a, b) in enumerate(zip(before, data)):
                if a != b:
                    break
            else:
                shared = min(len(before), len(data))
            table.replace(shared, len(before), data[shared:])
            ids, before = table.ids(), data
            encoded[piece] = struct.pack(f"<{len(ids)}I", *ids)
        for word, parts in pieces.items():
            self._words[word] = encoded[parts[0]] if len(parts) == 1 else b"".join([encoded[part] for part in parts])

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers."""
        stretches = [self._stretches(text) for text in texts]
        if len(self._words) >= REMEMBERED:
            self._words.clear()
        self._learn([*set(chain.from_iterable(stretches)).difference(self._words)])
        return [b"".join(map(self._words.__getitem__, words)) for words in stretches]

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.vocabulary.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


_encoders: dict[int, Encoder] = {}


def _encoder(shared) -> Encoder:
    """One encoder per worker and vocabulary, so that its remembered pieces serve later tasks."""
    if shared.value and id(shared.value) not in _encoders:
        _encoders.clear()
        _encoders[id(shared.value)] = Encoder(shared.value)
    return _encoders[id(shared.value)]


#: Characters of text that are encoded at once, if a single text isn't longer.
GROUP_CHARS = 1_000_000


def _groups(batch: pa.RecordBatch) -> Iterator[tuple[list, list[str]]]:
    """The rows of a batch in groups of bounded size, so that results stay small as well."""
    ids, texts, size = [], [], 0
    for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
        text = text.as_py() or ""
        ids.append(doc)
        texts.append(text)
        size += len(text) + 64
        if size >= GROUP_CHARS:
            yield ids, texts
            ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def encode_documents(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode every row's whole ``text`` without special tokens.

    Returns ``doc_id`` (any value, also NULL or repeated), ``n_tokens`` and ``ids``, the
    token ids as little-endian unsigned 32-bit integers. A NULL text is an empty one and
    has no tokens. The vocabulary is shared with the executors: a few megabytes,
    whatever the number of documents.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared)
        for batch in batches:
            for docs, texts in _groups(batch):
                ids = encoder.encode(texts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(docs, pa.int64()), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())],
                    ["doc_id", "n_tokens", "ids"],
                )

    source = documents.selectExpr("CAST(doc_id AS bigint) AS doc_id", "text")
    return source.mapInArrow(encode, "doc_id bigint, n_tokens bigint, ids binary")


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Turn ``ids`` back into ``bytes``; keeps ``doc_id``, ``n_tokens`` and ``ids``. NULL ids give no bytes."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared)
        for batch in batches:
            texts = [encoder.decode(ids.as_py() or b"") for ids in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], ["doc_id", "n_tokens", "ids", "bytes"])

    return encoded.select("doc_id", "n_tokens", "ids").mapInArrow(decode, "doc_id bigint, n_tokens bigint, ids binary, bytes binary")


def vocabulary_path(name: str = "byte_bpe_50k.tiktoken", folder: str | None = None) -> str:
    """A rank file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
