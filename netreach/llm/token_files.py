"""Tokenised documents in binary files with compact document boundaries.

A file holds the ids of its documents one after another, then the documents'
boundaries and their own ids as Elias-Fano sequences. Such a sequence needs about
two bits a value beside the low bits of its mean gap, and still gives any single
value without decoding those before it.

Layout, all numbers little-endian: token ids (uint16 or uint32); document ids;
boundaries; the footer (see FOOTER).
"""

from __future__ import annotations

import re
import struct
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from netreach.llm.plain_words import PlainWords
from netreach.llm.storage import create, new_file, new_folder, open_file
from netreach.llm.text import blocks, distinct, split_words
from netreach.session import save_table

# Mark, bytes a token id, documents, documents without an id, the least document
# id, and where the document ids and the boundaries start.
FOOTER = "<8sIQQqQQ"
MARK = b"TOKENS01"

DOCS_IN_FILE = 1_000_000
# So many characters of texts are encoded together; a longer text is encoded in blocks.
CHARS_TOGETHER = 2_000_000
READ_TOKENS = 4_000_000


class EliasFano:
    """A rising sequence of whole numbers from 0, ties allowed, in near-minimal space.

    The low bits of each value are packed side by side. The high bits are written
    in unary: the i-th set bit, counted from 0, stands at position high + i. The
    position of every ``STEP``-th set bit is noted, so a single value is found by
    looking at few bytes.
    """

    STEP = 256
    HEAD = "<QIQQ"

    def __init__(self, n: int, low_bits: int, low: np.ndarray, high: np.ndarray, hints: np.ndarray):
        self.n, self.low_bits, self.low, self.high, self.hints = n, low_bits, low, high, hints

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.uint64)
        n = len(values)
        low_bits = max(int(values[-1]) // n, 1).bit_length() - 1 if n else 0
        shifts = np.arange(low_bits, dtype=np.uint64)
        low = np.packbits((values[:, None] >> shifts & np.uint64(1)).astype(np.uint8).ravel(), bitorder="little")
        ones = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
        bits = np.zeros(ones[-1] + 1 if n else 0, np.uint8)
        bits[ones] = 1
        return cls(n, low_bits, low, np.packbits(bits, bitorder="little"), ones[::cls.STEP].astype(np.uint32))

    def __getitem__(self, i: int) -> int:
        start, nth = int(self.hints[i // self.STEP]), i % self.STEP
        # A value's set bit lies within as many bytes as its high bits and number span.
        at = start // 8
        while True:
            bits = np.unpackbits(self.high[at:at + 64], bitorder="little")
            bits[:max(start - at * 8, 0)] = 0
            ones = np.flatnonzero(bits)
            if nth < len(ones):
                one = at * 8 + int(ones[nth])
                break
            nth -= len(ones)
            at += 64
        first, end = i * self.low_bits, (i + 1) * self.low_bits
        packed = int.from_bytes(self.low[first // 8:-(-end // 8)].tobytes(), "little")
        return one - i << self.low_bits | packed >> first % 8 & (1 << self.low_bits) - 1

    def values(self) -> np.ndarray:
        """All values."""
        ones = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[:self.n] - np.arange(self.n)
        low = np.unpackbits(self.low, count=self.n * self.low_bits, bitorder="little").reshape(self.n, self.low_bits)
        weights = np.uint64(1) << np.arange(self.low_bits, dtype=np.uint64)
        return (ones.astype(np.uint64) << np.uint64(self.low_bits)) + (low * weights).sum(1, dtype=np.uint64)

    def to_bytes(self) -> bytes:
        return b"".join([struct.pack(self.HEAD, self.n, self.low_bits, len(self.low), len(self.high)),
                         self.low.tobytes(), self.high.tobytes(), self.hints.tobytes()])

    @classmethod
    def from_bytes(cls, data: bytes) -> EliasFano:
        n, low_bits, low, high = struct.unpack_from(cls.HEAD, data)
        head = struct.calcsize(cls.HEAD)
        part = np.frombuffer(data, np.uint8, offset=head)
        return cls(n, low_bits, part[:low], part[low:low + high],
                   np.frombuffer(data, np.uint32, -(-n // cls.STEP), head + low + high))


class Encoder(dict):
    """Token ids of texts by the tokenizers library, each distinct piece encoded once.

    The library's word-level tokenizers never join characters across white space,
    so a text's ids are those of its pieces: words, or words with the space before
    them for tokenizers that keep white space. This dict maps pieces to the bytes
    of their ids; it is emptied when it holds ``most`` of them.
    """

    SPACED = re.compile(r"\s*\S+|\s+")
    # Stands between words that are encoded in one call; words that hold it are not.
    MARK = "\x01"
    WORDS_A_CALL = 200

    def __init__(self, path: str, dtype: str = "<u2", most: int = 600_000):
        super().__init__()
        self.tokenizer, self.dtype, self.most = Tokenizer.from_file(path), np.dtype(dtype), most
        self.drops_space = not self._ids(" \n") and self._ids("a b") == self._ids("a") + self._ids("b")
        self.mark = self._ids(self.MARK)
        self.model, self.plain = self.tokenizer.model, PlainWords(self.tokenizer)

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def encode_all(self, texts: list[str | None]) -> list[bytes]:
        """The ids' bytes of several short texts, whose equal pieces are looked up once."""
        found, which, ends = distinct(split_words(texts) if self.drops_space else pa.array(
            [self.SPACED.findall(text or "") for text in texts], pa.list_(pa.string())))
        new = [piece for piece in found if piece not in self]
        if len(self) + len(new) > self.most:
            self.clear()
            new = found
        self._learn(new)
        # The bodies lie one after another, so that those of a text are one piece of memory.
        _, places, body = pa.array(list(map(self.__getitem__, found)), pa.large_binary()).take(which).buffers()
        if not body:
            return [b""] * len(texts)
        places, body = np.frombuffer(places, np.int64)[ends].tolist(), memoryview(body)
        return [bytes(body[start:end]) for start, end in zip(places, places[1:])]

    def encode(self, text: str | None) -> Iterator[bytes]:
        """The ids' bytes, a block of the text at a time."""
        for block in blocks(text):
            yield from self.encode_all([block])

    def _learn(self, pieces: list[str]) -> None:
        """Encode new pieces. Letters go straight to the library's model, other pieces through all its rules."""
        others, tails = [], {"": b""}
        for piece in pieces:
            cut = self.plain.cut(piece)
            if not cut:
                others.append(piece)
                continue
            stem, tail = cut
            ids = self.get(stem)
            if ids is None:
                ids = self[stem] = np.array([token.id for token in self.model.tokenize(stem.translate(self.plain.spelling))],
                                            self.dtype).tobytes()
            if tail not in tails:
                tails[tail] = np.array(self._ids(tail), self.dtype).tobytes()
            self[piece] = ids + tails[tail]
        together = [p for p in others if self.MARK not in p] if self.drops_space and len(self.mark) == 1 else []
        self._learn_words(together)
        for piece in set(others).difference(together):
            self[piece] = np.array(self._ids(piece), self.dtype).tobytes()

    def _learn_words(self, new: list[str]) -> None:
        """Encode some hundred words in a call, and cut the ids where the mark between words stands."""
        for start in range(0, len(new), self.WORDS_A_CALL):
            some = new[start:start + self.WORDS_A_CALL]
            coded, = self.tokenizer.encode_batch_fast([f" {self.MARK} ".join(some)], add_special_tokens=False)
            ids = np.array(coded.ids, self.dtype)
            marks, width, body = np.flatnonzero(ids == self.mark[0]), self.dtype.itemsize, ids.tobytes()
            for word, first, end in zip(some, [0, *((marks + 1) * width).tolist()], [*(marks * width).tolist(), len(body)]):
                self[word] = body[first:end]


_encoders: dict[tuple[str, str], Encoder] = {}


def encoder(path: str, dtype: str) -> Encoder:
    """The encoder of this Python process, which tasks that follow each other share."""
    if (path, dtype) not in _encoders:
        _encoders[path, dtype] = Encoder(path, dtype)
    return _encoders[path, dtype]


class _File:
    """One file being written; only the documents' ids and boundaries are held."""

    def __init__(self, folder: str, dtype: np.dtype):
        self.uri, self.dtype, self.ids, self.ends = new_file(folder, ".tokens"), dtype, [], []
        self.out, self.tokens = create(self.uri), 0

    def add(self, id: int | None, parts: Iterator[bytes]) -> None:
        for part in parts:
            self.out.write(part)
            self.tokens += len(part) // self.dtype.itemsize
        self.ids.append(id)
        self.ends.append(self.tokens)

    def close(self) -> None:
        known = np.array([i for i in self.ids if i is not None], np.int64)
        base = int(known[0]) if len(known) else 0
        ids = EliasFano.of((known - base).view(np.uint64)).to_bytes()
        at = self.tokens * self.dtype.itemsize
        self.out.write(ids + EliasFano.of(np.array(self.ends, np.uint64)).to_bytes() + struct.pack(
            FOOTER, MARK, self.dtype.itemsize, len(self.ids), len(self.ids) - len(known), base, at, at + len(ids)))
        self.out.close()


class TokenFile:
    """A written file. ``span`` and ``ids`` read one document, ``documents`` all in order."""

    def __init__(self, uri: str):
        self.file = open_file(uri)
        size, footer = self.file.size(), struct.calcsize(FOOTER)
        mark, width, self.n, nulls, self.base, ids, ends = struct.unpack(
            FOOTER, self.file.read_at(footer, size - footer))
        if mark != MARK:
            raise ValueError(f"not a token file: {uri}")
        self.dtype, self.known = np.dtype(f"<u{width}"), self.n - nulls
        self.doc_ids = EliasFano.from_bytes(self.file.read_at(ends - ids, ids))
        self.ends = EliasFano.from_bytes(self.file.read_at(size - footer - ends, ends))

    def span(self, i: int) -> tuple[int, int]:
        """Where the tokens of document ``i`` of this file start and end."""
        return self.ends[i - 1] if i else 0, self.ends[i]

    def ids(self, start: int, end: int) -> np.ndarray:
        width = self.dtype.itemsize
        return np.frombuffer(self.file.read_at((end - start) * width, start * width), self.dtype)

    def documents(self) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """(document id, start in this file, token ids), read some millions of tokens at a time."""
        ends = self.ends.values().astype(np.int64)
        starts = np.r_[0, ends[:-1]] if self.n else ends
        doc_ids = [*(self.doc_ids.values().view(np.int64) + self.base).tolist(), *[None] * (self.n - self.known)]
        first = 0
        while first < self.n:
            last = max(int(np.searchsorted(ends, starts[first] + READ_TOKENS, "right")), first + 1)
            tokens = self.ids(int(starts[first]), int(ends[last - 1]))
            for i in range(first, last):
                yield doc_ids[i], int(starts[i]), tokens[starts[i] - starts[first]:ends[i] - starts[first]]
            first = last


def _together(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int | None], list[str | None]]]:
    """Ids and texts in order, some at a time; a long text comes alone."""
    for batch in batches:
        ids, texts, size = [], [], 0
        for id, text in zip(batch["id"].to_pylist(), batch["text"]):
            text = text.as_py()
            if texts and size + len(text or "") > CHARS_TOGETHER:
                yield ids, texts
                ids, texts, size = [], [], 0
            ids.append(id)
            texts.append(text)
            size += len(text or "")
        if texts:
            yield ids, texts


def write_tokens(docs: DataFrame, tokenizer: str, end_id: int, id: str = "doc_id", text: str = "text",
                 dtype: str = "<u2") -> DataFrame:
    """Encode all texts and write their ids to files in ascending order of document ids.

    Every document ends with ``end_id``; null and empty texts have that id alone.
    Documents without an id come last; rows with equal ids are ordered by a hash of
    their texts. ``dtype`` must hold all ids of the tokenizer, whose file each
    executor reads at the path ``tokenizer``.

    Returns the list of files, saved in the shared store: path, docs, tokens and
    start, the number of token ids in all files before. An empty table has no
    files.
    """
    spark = docs.sparkSession
    folder = new_folder(spark, "tokens")
    end = np.array([end_id], dtype).tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, out = TaskContext.get().partitionId(), 0, None

        def done() -> pa.RecordBatch:
            out.close()
            return pa.RecordBatch.from_pylist([{"part": part, "number": number, "path": out.uri, "docs": len(out.ids),
                                                "tokens": out.tokens}])

        coder = encoder(tokenizer, dtype)
        for ids, texts in _together(batches):
            coded = ([body] for body in coder.encode_all(texts)) if len(texts) > 1 else [coder.encode(texts[0])]
            for doc_id, body in zip(ids, coded):
                out = out or _File(folder, np.dtype(dtype))
                out.add(doc_id, chain(body, [end]))
                if len(out.ids) >= DOCS_IN_FILE:
                    yield done()
                    out, number = None, number + 1
        if out:
            yield done()

    order = [F.col("id").asc_nulls_last(), F.xxhash64("text")]
    written = save_table(
        docs.select(F.col(f"`{id}`").cast("long").alias("id"), F.col(f"`{text}`").alias("text"))
        .repartitionByRange(*order).sortWithinPartitions(*order)
        .mapInArrow(write, "part long, number long, path string, docs long, tokens long"), "token-files")
    # One row a file, so that one task may number them.
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    return written.select("path", "docs", "tokens", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))


def read_tokens(files: DataFrame, of_document: Callable[[np.ndarray], dict], schema: str) -> DataFrame:
    """What ``of_document`` makes of each document's token ids, read back from ``files``.

    Returns doc_id, start (token ids of all documents before), n_tokens and the
    columns of ``schema``, which ``of_document`` returns by name.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                rows = []
                for doc_id, start, tokens in TokenFile(row["path"]).documents():
                    rows.append({"doc_id": doc_id, "start": row["start"] + start, "n_tokens": len(tokens),
                                 **of_document(tokens)})
                    if len(rows) == 10_000:
                        yield pa.RecordBatch.from_pylist(rows, of_rows)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, of_rows)

    columns = f"doc_id long, start long, n_tokens long, {schema}"
    of_rows = to_arrow_schema(StructType.fromDDL(columns))
    return files.select("path", "start").repartition(max(files.count(), 1)).mapInArrow(read, columns)
