"""Token ids in compact binary blocks.

A block holds the ids of consecutive documents, one after the other, and the
documents' end positions as an Elias-Fano sequence: the low bits of each
position are packed side by side, the high bits are stored in unary, and the
places of every 64th one bit let a reader find any boundary without decoding
the ones before it.  Blocks are rows of a Parquet table that Spark writes, so
they land on any file system of the cluster and survive lost tasks.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_path

_MAGIC = b"IDS1"
_HEADER = struct.Struct("<4sBBxxQQQ")  # magic, bytes per id, low bits, documents, ids, bytes of the unary part
_EVERY = 64
_BLOCK = pa.schema({"part": pa.int32(), "before": pa.int64(), "n_ids": pa.int64(), "doc_ids": pa.list_(pa.int64()), "block": pa.binary()})
_BLANKS = re.compile(r" \s")


def encode_boundaries(ends: np.ndarray) -> tuple[int, bytes, bytes, bytes]:
    """Elias-Fano form of non-decreasing positions: low-bit width, packed low bits, unary high bits, select samples."""
    count, top = len(ends), int(ends[-1]) if len(ends) else 0
    width = max(0, (top // max(1, count)).bit_length() - 1)
    low = (ends[:, None] >> np.arange(width)) & 1
    ones = (ends >> width) + np.arange(count)
    unary = np.zeros(int(ones[-1]) + 1 if count else 0, np.uint8)
    unary[ones] = 1
    return (width, np.packbits(low.astype(np.uint8).ravel(), bitorder="little").tobytes(),
            np.packbits(unary, bitorder="little").tobytes(), ones[::_EVERY].astype("<u8").tobytes())


class Boundaries:
    """Reads single boundaries from the Elias-Fano form."""

    def __init__(self, count: int, width: int, low: memoryview, unary: memoryview, samples: memoryview):
        self.count, self.width = count, width
        self.low, self.unary = np.frombuffer(low, np.uint8), np.frombuffer(unary, np.uint8)
        self.samples = np.frombuffer(samples, "<u8")

    def end(self, i: int) -> int:
        """End position of document ``i``: jump to the sampled one bit before it, then count on."""
        place = int(self.samples[i // _EVERY])
        left, byte = i % _EVERY, place // 8
        bits = int(self.unary[byte]) >> (place % 8) << (place % 8)
        while left >= bits.bit_count():
            left -= bits.bit_count()
            byte += 1
            bits = int(self.unary[byte])
        for _ in range(left):
            bits &= bits - 1
        high = 8 * byte + (bits & -bits).bit_length() - 1 - i
        first = i * self.width
        raw = int.from_bytes(self.low[first // 8 : (first + self.width + 7) // 8].tobytes(), "little")
        return high << self.width | (raw >> first % 8) & ((1 << self.width) - 1)

    def all(self) -> np.ndarray:
        """Every end position at once."""
        ones = np.flatnonzero(np.unpackbits(self.unary, bitorder="little"))[: self.count]
        low = np.unpackbits(self.low, bitorder="little", count=self.count * self.width).reshape(self.count, self.width)
        return (ones - np.arange(self.count) << self.width) + low.astype(np.int64) @ (1 << np.arange(self.width, dtype=np.int64))


def write_block(ids: np.ndarray, ends: np.ndarray) -> bytes:
    """One block: header, packed low bits, unary bits, select samples, then the ids."""
    width, low, unary, samples = encode_boundaries(ends)
    return b"".join((_HEADER.pack(_MAGIC, ids.dtype.itemsize, width, len(ends), len(ids), len(unary)), low, unary, samples, ids.tobytes()))


def read_block(block: bytes) -> tuple[np.ndarray, Boundaries]:
    """The ids of a block and its document boundaries, as views of the block's bytes."""
    magic, size, width, count, total, unary = _HEADER.unpack_from(block)
    if magic != _MAGIC:
        raise ValueError("not a token block")
    view, cuts = memoryview(block), np.cumsum([_HEADER.size, (count * width + 7) // 8, unary, -(-count // _EVERY) * 8])
    parts = [view[a:b] for a, b in zip(cuts, cuts[1:])]
    return np.frombuffer(view[cuts[-1] :], f"<u{size}", total), Boundaries(count, width, *parts)


class WordEncoder:
    """Encodes texts with a byte-level BPE tokenizer, each distinct word once.

    The tokenizer never merges across the blank before a word, so a text is the
    sequence of its words' ids.  Texts with a blank next to other white space,
    which is split by what follows it, are encoded as a whole.
    """

    _WORDS = 1_000_000

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        size = self.tokenizer.get_vocab_size()
        self.dtype = np.dtype("<u2" if size <= 1 << 16 else "<u4")
        # Byte-level vocabularies write a blank as this letter.
        self.opens = np.array([(self.tokenizer.id_to_token(i) or "").startswith("\u0120") for i in range(size)])
        self.reset()

    def reset(self) -> None:
        """Forget all words but the blank at the end of a text."""
        self.number: dict[str, int] = {}
        self.ids, self.ends = np.zeros(1 << 20, self.dtype), np.zeros(1 << 18, np.int64)
        self.used = 0
        self.learn_each([" "])

    def encode_whole(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, self.dtype)

    def learn(self, words: list[str]) -> None:
        """Keep the ids of new words, each with the blank before it: one call encodes all, and ids that open with a blank part them."""
        ids = self.encode_whole("".join(words))
        starts = np.flatnonzero(self.opens[ids])
        if len(starts) == len(words) and starts[0] == 0:
            self.keep(words, ids, np.append(starts[1:], len(ids)))
        else:
            self.learn_each(words)

    def learn_each(self, words: list[str]) -> None:
        for word in words:
            ids = self.encode_whole(word)
            self.keep([word], ids, np.array([len(ids)]))

    def keep(self, words: list[str], ids: np.ndarray, ends: np.ndarray) -> None:
        known, used = len(self.number), self.used + len(ids)
        if used > len(self.ids):
            self.ids = np.concatenate((self.ids, np.zeros(max(len(self.ids), len(ids)), self.dtype)))
        if known + len(words) >= len(self.ends):
            self.ends = np.concatenate((self.ends, np.zeros(max(len(self.ends), len(words)), np.int64)))
        self.ids[self.used : used] = ids
        self.ends[known + 1 : known + 1 + len(words)] = self.used + ends
        self.number.update(zip(words, range(known, known + len(words))))
        self.used = used

    def encode(self, text: str | None) -> np.ndarray:
        if not text:
            return np.zeros(0, self.dtype)
        words = text.replace(" ", "\0 ").split("\0") if "\0" not in text else []
        if not words or _BLANKS.search(text):
            return self.encode_whole(text)
        if len(self.number) > self._WORDS:
            self.reset()
        if words[0] not in self.number:
            self.learn_each(words[:1])
        if new := [w for w in dict.fromkeys(words) if w not in self.number]:
            self.learn(new)
        at = np.fromiter(map(self.number.__getitem__, words), np.int64, len(words))
        start, size = self.ends[at], self.ends[at + 1] - self.ends[at]
        return self.ids[np.repeat(start - (size.cumsum() - size), size) + np.arange(size.sum())]


_ENCODERS: dict[str, WordEncoder] = {}


def _encoder(path: str) -> WordEncoder:
    """One encoder for each Python worker, kept between its tasks."""
    if path not in _ENCODERS:
        _ENCODERS[path] = WordEncoder(path)
    return _ENCODERS[path]


def write_tokens(docs: DataFrame, tokenizer: str, path: str, end_id: int = 0, block_ids: int = 1_000_000) -> None:
    """Write the ids of every whole text, in ascending ``doc_id`` order, as a table of blocks below ``path``.

    ``end_id`` closes each document; null texts are empty.  Rows are
    range-partitioned by ``doc_id`` and the text's hash, so one repeated id can
    spread over tasks; a null ``doc_id`` comes first.  A block holds whole
    documents and is closed once it has ``block_ids`` ids.  The file at
    ``tokenizer`` must exist on every executor.
    """
    parts = max(docs.sparkSession.sparkContext.defaultParallelism, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    order = ["doc_id", "tie"]

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = _encoder(tokenizer), TaskContext.get().partitionId()
        ids, docs_in, size, before = [], [], 0, 0

        def block() -> pa.RecordBatch:
            data = write_block(np.concatenate(ids), np.cumsum([len(x) for x in ids]))
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip((part, before, size, docs_in, data), _BLOCK.types)], schema=_BLOCK)

        close = np.array([end_id], encoder.dtype)
        for batch in batches:
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids.append(np.concatenate((encoder.encode(text), close)))
                docs_in.append(doc)
                size += len(ids[-1])
                if size >= block_ids:
                    yield block()
                    ids, docs_in, before, size = [], [], before + size, 0
        if ids:
            yield block()

    (docs.select("doc_id", "text", F.xxhash64("text").alias("tie")).repartitionByRange(parts, *order).sortWithinPartitions(*order)
     .select("doc_id", "text")
     .mapInArrow(blocks, "part int, before long, n_ids long, doc_ids array<long>, block binary").write.parquet(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """One row per stored document: ``doc_id``, ``start`` (ids before it), ``n_tokens`` and ``ids_crc32``.

    The checksum covers the document's ids as little-endian unsigned 32-bit
    numbers.  Starts add up the sizes of earlier parts, one number for each
    task that wrote blocks.
    """
    blocks = spark.read.parquet(path)
    sizes = blocks.groupBy("part").agg(F.sum("n_ids").alias("n")).orderBy("part").collect()
    first, total = {}, 0
    for part, n in sizes:
        first[part], total = total, total + n

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, before, doc_ids, block in zip(*(column.to_pylist() for column in batch.columns)):
                ids, boundaries = read_block(block)
                ends = boundaries.all()
                starts = np.concatenate(([0], ends[:-1]))
                wide = ids.astype("<u4")
                sums = [zlib.crc32(wide[a:b]) for a, b in zip(starts, ends)]
                columns = (doc_ids, starts + before + first[part], ends - starts, sums)
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return blocks.select("part", "before", "doc_ids", "block").mapInArrow(rows, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenize(docs: DataFrame, tokenizer: str, path: str | None = None) -> DataFrame:
    """Write the token blocks of ``docs`` (below the shared folder when no ``path`` is given) and list the documents read back."""
    path = path or work_path(docs.sparkSession, "tokens")
    write_tokens(docs, tokenizer, path)
    return read_tokens(docs.sparkSession, path)
