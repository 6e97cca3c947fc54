"""Files of token ids in the fewest bits that the vocabulary needs.

A file holds the ids of many documents as one sequence, cut into blocks of equal count. Within a
block every id takes the same number of bits, so numpy unpacks it at once. The offsets of the
blocks and the ends of the documents stand at the end of the file: any stretch of ids can be
read without what lies before it.

    blocks | document ids | document ends | block offsets | footer

Document ids are signed, ends and offsets unsigned 64-bit integers, all little-endian; packed
ids have their highest bit first.
"""

from __future__ import annotations

import json
import re
import struct
import uuid
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F
from tokenizers import Tokenizer

from wardstat.llm.storage import stored
from wardstat.session import shared_root

#: Ids in a block; a multiple of 8, so that blocks end at whole bytes.
BLOCK_IDS = 1 << 16
#: Bits of an id, documents, ids and blocks of the file, and the format's name.
_FOOTER = struct.Struct("<IQQQ8s")
_MAGIC = b"tokbits1"
#: Stands for a NULL document id.
NO_ID = -(1 << 63)

#: Ids that are read or characters that are encoded at once, if one document isn't longer.
GROUP = 2_000_000

#: Stretches of text whose ids a worker remembers, twice this many at most.
REMEMBERED = 300_000


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """Ids below ``2**bits``, one after the other; the last byte is filled up with zeros."""
    whole = ids.astype(">u4").view(np.uint8).reshape(-1, 4)
    if bits % 8 == 0:
        return whole[:, 4 - bits // 8 :].tobytes()
    return np.packbits(np.unpackbits(whole, axis=1)[:, 32 - bits :]).tobytes()


def unpack_ids(data: bytes, bits: int, count: int) -> np.ndarray:
    """The first ``count`` ids of packed bytes."""
    packed, whole = np.frombuffer(data, np.uint8), np.zeros((count, 4), np.uint8)
    if bits % 8 == 0:
        whole[:, 4 - bits // 8 :] = packed[: count * bits // 8].reshape(count, -1)
    else:
        flags = np.zeros((count, 32), np.uint8)
        flags[:, 32 - bits :] = np.unpackbits(packed, count=count * bits).reshape(count, bits)
        whole = np.packbits(flags, axis=1)
    return whole.view(">u4").ravel().astype("<u4")


class TokenFileWriter:
    """Writes documents to an open binary stream; only the index and an unfinished block stay in memory."""

    def __init__(self, out, bits: int):
        self.out, self.bits = out, bits
        self.docs: list[np.ndarray] = []
        self.ends: list[np.ndarray] = []
        self.offsets, self.written, self.ids = [0], 0, 0
        self.rest = np.empty(0, np.uint32)

    def add(self, docs: np.ndarray, counts: np.ndarray, ids: np.ndarray) -> None:
        """Append documents: their ids as a column, and all their token ids as one sequence."""
        self.docs.append(docs)
        self.ends.append(self.ids + np.cumsum(counts))
        self.ids += len(ids)
        ids = np.concatenate([self.rest, ids])
        full = len(ids) - len(ids) % BLOCK_IDS
        for start in range(0, full, BLOCK_IDS):
            self._block(ids[start : start + BLOCK_IDS])
        self.rest = ids[full:]

    def _block(self, ids: np.ndarray) -> None:
        data = pack_ids(ids, self.bits)
        self.out.write(data)
        self.written += len(data)
        self.offsets.append(self.written)

    def close(self) -> None:
        if len(self.rest):
            self._block(self.rest)
        for column, kind in ((self.docs, "<i8"), (self.ends, "<u8"), ([np.array(self.offsets)], "<u8")):
            self.out.write(np.concatenate([np.empty(0, kind), *column]).astype(kind).tobytes())
        self.out.write(_FOOTER.pack(self.bits, sum(map(len, self.docs)), self.ids, len(self.offsets) - 1, _MAGIC))


class TokenFile:
    """Random access to a file of token ids.

    ``docs`` has the ids of its documents, and document ``k`` has the token ids from ``bounds[k]`` to ``bounds[k + 1]``.
    """

    def __init__(self, source):
        self.source = source
        size = source.size()
        self.bits, docs, self.n_ids, blocks, magic = _FOOTER.unpack(source.read_at(_FOOTER.size, size - _FOOTER.size))
        if magic != _MAGIC:
            raise ValueError("not a file of token ids")
        index = source.read_at(8 * (2 * docs + blocks + 1), size - _FOOTER.size - 8 * (2 * docs + blocks + 1))
        self.docs = np.frombuffer(index, "<i8", docs)
        self.bounds = np.r_[0, np.frombuffer(index, "<u8", docs, 8 * docs).astype(np.int64)]
        self.offsets = np.frombuffer(index, "<u8", blocks + 1, 16 * docs).astype(np.int64)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The token ids from ``start`` to before ``stop``; reads only the blocks that hold them."""
        start, stop = max(0, start), min(stop, self.n_ids)
        if start >= stop:
            return np.empty(0, "<u4")
        first, last = start // BLOCK_IDS, (stop - 1) // BLOCK_IDS + 1
        data = self.source.read_at(int(self.offsets[last] - self.offsets[first]), int(self.offsets[first]))
        count = min(last * BLOCK_IDS, self.n_ids) - first * BLOCK_IDS
        return unpack_ids(data, self.bits, count)[start - first * BLOCK_IDS : stop - first * BLOCK_IDS]

    def document(self, k: int) -> np.ndarray:
        return self.ids(int(self.bounds[k]), int(self.bounds[k + 1]))


class LibraryEncoder(dict):
    """Encodes texts with a tokenizer of the ``tokenizers`` library, without special tokens.

    Most words of a corpus repeat. Where the tokenizer splits at spaces before it merges bytes, a text
    is cut there too, and the library sees only the stretches that the worker doesn't remember. Of a new
    stretch, the letters it begins with and the marks behind them are looked up by themselves.
    """

    #: A space before anything but white space always begins a new piece.
    _CUT = re.compile(r" (?=[^\s\x1c-\x1f])")
    #: Any other space. Texts without one are cut at every space.
    _RUN = re.compile(r" (?![^\s\x1c-\x1f])")
    #: Latin letters. A character of ASCII behind them is no letter, so a new piece begins there.
    _LETTERS = re.compile("[A-Za-zÀ-ÖØ-öø-ɏ]*")

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        parts = json.loads(definition)
        splitter = parts["pre_tokenizer"] or {}
        self.splits = parts["normalizer"] is None and splitter.get("type") == "ByteLevel" and splitter["use_regex"] and not splitter["add_prefix_space"]
        self._pieces = self.tokenizer.pre_tokenizer and self.tokenizer.pre_tokenizer.pre_tokenize_str
        self._merged = lru_cache(REMEMBERED // 3)(self._merge)
        self._rest = lru_cache(REMEMBERED // 3)(self._stretch)
        # Byte-level vocabularies write each byte as a character of its own; letters of ASCII stand for themselves.
        self._symbols = {code: self._pieces(chr(code))[0][0] for code in range(0xC0, 0x250)} if self.splits else {}
        self._older: dict[str, bytes] = {}

    def _merge(self, piece: str) -> bytes:
        ids = [token.id for token in self.tokenizer.model.tokenize(piece)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _stretch(self, text: str) -> bytes:
        return b"".join([self._merged(piece) for piece, _ in self._pieces(text)])

    def __missing__(self, word: str) -> bytes:
        """The ids of a space and the stretch behind it."""
        if len(self) >= REMEMBERED:
            self._older = dict(self)
            self.clear()
        ids = self._older.get(word)
        if ids is None:
            end = self._LETTERS.match(word).end()
            if end == len(word):
                ids = self._merge("Ġ" + word.translate(self._symbols))  # "Ġ" is a space
            elif end and word[end].isascii():
                ids = self[word[:end]] + self._rest(word[end:])
            else:
                ids = self._stretch(" " + word)
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        if not self.splits:
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        first, *words = self._CUT.split(text) if self._RUN.search(text) else text.split(" ")
        return b"".join([self._stretch(first), *map(self.__getitem__, words)])


_encoders: dict[str, LibraryEncoder] = {}


def _encoder(definition: str) -> LibraryEncoder:
    """One encoder per worker, so that later tasks have what it remembers."""
    if definition not in _encoders:
        _encoders.clear()
        _encoders[definition] = LibraryEncoder(definition)
    return _encoders[definition]


def _groups(docs: Iterable, texts: pa.Array) -> Iterator[tuple[list, list[str]]]:
    ids, group, size = [], [], 0
    for doc, text in zip(docs, texts):
        text = text.as_py() or ""
        ids.append(NO_ID if doc is None else doc)
        group.append(text)
        size += len(text) + 64
        if size >= GROUP:
            yield ids, group
            ids, group, size = [], [], 0
    if ids:
        yield ids, group


def write_token_files(documents: DataFrame, tokenizer: str, folder: str | None = None, end_id: int = 0) -> DataFrame:
    """Encode every row's whole ``text`` and write the ids to files in ascending order of ``doc_id``.

    ``tokenizer`` is the definition of a tokenizer as JSON text. ``end_id`` is appended to each
    document. NULL texts are empty; rows without doc_id come first, and rows that share one are
    documents of their own. Files go to ``folder``, by default a new one on the shared storage.

    Returns ``part`` (the files' order), ``path``, ``n_docs`` and ``n_tokens`` of each file. Only listed
    files count: a task that is run again writes a file of its own, and what a lost task has left isn't listed.
    """
    spark = documents.sparkSession
    folder = (folder or f"{shared_root(spark)}/token-files-{uuid.uuid4().hex}").rstrip("/")
    definition = spark.sparkContext.broadcast(tokenizer)
    bits = max(Tokenizer.from_str(tokenizer).get_vocab_size(with_added_tokens=True) - 1, end_id, 1).bit_length()
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    documents = documents.selectExpr("CAST(doc_id AS bigint) AS doc_id", "text")
    ordered = documents.repartitionByRange(partitions, "doc_id").sortWithinPartitions("doc_id", "text")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end, part = _encoder(definition.value), struct.pack("<I", end_id), TaskContext.get().partitionId()
        files, place = fs.FileSystem.from_uri(folder)
        files.create_dir(place)
        name = f"part-{part:06d}-{uuid.uuid4().hex[:12]}.tokens"
        with files.open_output_stream(f"{place}/{name}") as out:
            writer = TokenFileWriter(out, bits)
            for batch in batches:
                for docs, texts in _groups(batch.column("doc_id").to_pylist(), batch.column("text")):
                    ids = [encoder.encode(text) + end for text in texts]
                    counts = np.array([len(x) // 4 for x in ids])
                    writer.add(np.array(docs), counts, np.frombuffer(b"".join(ids), "<u4"))
            writer.close()
        rows = [[part], [f"{folder}/{name}"], [sum(map(len, writer.docs))], [writer.ids]]
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in rows], ["part", "path", "n_docs", "n_tokens"])

    return stored(ordered.mapInArrow(write, "part bigint, path string, n_docs bigint, n_tokens bigint"), "token-files")


def read_token_files(files: DataFrame) -> DataFrame:
    """The documents in files that :func:`write_token_files` lists.

    Returns ``doc_id``, ``start`` (the ids of all documents before it), ``n_tokens`` and ``ids``, the
    token ids as little-endian unsigned 32-bit integers. The driver gets one row for each file.
    """
    spark = files.sparkSession
    rows, start = [], 0
    for row in files.where("n_docs > 0").orderBy("part").collect():
        rows.append((row.path, start))
        start += row.n_tokens
    columns = "doc_id bigint, start bigint, n_tokens bigint, ids binary"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, before in ((row["path"], row["start"]) for batch in batches for row in batch.to_pylist()):
            source, place = fs.FileSystem.from_uri(path)
            with source.open_input_file(place) as opened:
                file, first = TokenFile(opened), 0
                while first < len(file.docs):
                    last = max(first + 1, int(np.searchsorted(file.bounds, file.bounds[first] + GROUP, "right")) - 1)
                    bounds = file.bounds[first : last + 1]
                    data = pa.py_buffer(file.ids(int(bounds[0]), int(bounds[-1])))
                    offsets = pa.py_buffer((4 * (bounds - bounds[0])).astype("<i8"))
                    ids = pa.Array.from_buffers(pa.large_binary(), last - first, [None, offsets, data]).cast(pa.binary())
                    docs = file.docs[first:last]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(docs, mask=docs == NO_ID), pa.array(before + bounds[:-1]), pa.array(np.diff(bounds)), ids],
                        ["doc_id", "start", "n_tokens", "ids"])
                    first = last

    listed = spark.createDataFrame(rows, "path string, start bigint").repartition(max(1, len(rows)))
    return listed.mapInArrow(read, columns)
