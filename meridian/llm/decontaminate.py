"""Benchmark decontamination with spaced seeds.

A seed hashes the words at the set positions of a fixed mask and skips the
others, so a passage is still found after single words were replaced.  Seeds of
the benchmark are matched with those of every document, and around each match
the two word sequences are compared place by place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text import by_size, plain_words

# Any 13 words of which up to two were replaced keep a place where one of the masks fits, as do 10 to 12 words with one replaced.
MASKS = ("11101011", "11001111")
PASSAGE, REPLACED = 13, 2
SHORTEST = 5  # words of an item that can be told from chance
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F,
                     0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3, 0x1D8E4E27C47D124F], np.uint64)
_SLOT_BITS = 22


class _WordHashes(dict):
    def __missing__(self, word: str) -> int:
        if len(self) > 500_000:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


_HASHES = _WordHashes()


def word_hashes(words: list[str]) -> np.ndarray:
    return np.fromiter(map(_HASHES.__getitem__, words), np.uint64, len(words))


def masks_for(words: int) -> tuple[str, ...]:
    """The masks that find an item of so many words; short ones are looked up whole, and without each word that may be replaced."""
    if words >= 10:
        return MASKS
    whole = "1" * words
    skipping = [whole[:i] + "0" + whole[i + 1 :] for i in range(words) if REPLACED * words // PASSAGE]
    return (whole, *skipping) if words >= SHORTEST else ()


def seeds(words: np.ndarray, mask: str) -> np.ndarray:
    """The hash of the masked words from every start position."""
    count = max(0, len(words) - len(mask) + 1)
    total = np.full(count, int("1" + mask, 2), np.uint64)
    for factor, at in zip(_FACTORS, (i for i, bit in enumerate(mask) if bit == "1")):
        total += words[at : at + count] * factor
        total ^= total >> np.uint64(31)
    return total * _FACTORS[0]


class BenchmarkIndex:
    """Seeds of benchmark items, sorted for lookup, with the items' word hashes."""

    def __init__(self, items: list[tuple[int, str]]):
        self.ids = [item for item, _ in items]
        self.words = [word_hashes(plain_words(text)) for _, text in items]
        self.masks = sorted({mask for w in self.words for mask in masks_for(len(w))})
        parts = [(seed, np.full(len(seed), i), np.arange(len(seed))) for i, w in enumerate(self.words) for seed in (seeds(w, m) for m in masks_for(len(w)))]
        empty = (np.zeros(0, np.uint64), np.zeros(0, int), np.zeros(0, int))
        seed, item, at = (np.concatenate(x) for x in zip(empty, *parts))
        order = np.argsort(seed, kind="stable")
        self.seed, self.item, self.at = seed[order], item[order], at[order]
        self.slots = np.zeros(1 << _SLOT_BITS, bool)
        self.slots[self.seed >> np.uint64(64 - _SLOT_BITS)] = True

    def overlaps(self, words: np.ndarray, bounds: np.ndarray) -> list[tuple[int, int, int, int]]:
        """(document, item, first word, equal words) of each verified passage; ``bounds`` cut ``words`` into documents."""
        found = set()
        for seed in (seeds(words, mask) for mask in self.masks):
            at = np.flatnonzero(self.slots[seed >> np.uint64(64 - _SLOT_BITS)])
            low, high = (np.searchsorted(self.seed, seed[at], side) for side in ("left", "right"))
            many = high - low
            at = np.repeat(at, many)
            hit = np.arange(len(at)) - np.repeat(many.cumsum() - many, many) + np.repeat(low, many)
            doc = np.searchsorted(bounds, at, "right") - 1
            found.update(zip(doc.tolist(), self.item[hit].tolist(), (at - self.at[hit]).tolist()))
        out = []
        for doc, item, shift in sorted(found):
            target = self.words[item]
            first, last = max(bounds[doc], shift), min(bounds[doc + 1], shift + len(target))
            equal = words[first:last] == target[first - shift : last - shift]
            width = min(PASSAGE, len(target))
            if last - first >= width:
                total = np.concatenate(([0], equal.cumsum()))
                if (total[width:] - total[:-width]).max() >= width - REPLACED * width // PASSAGE:
                    out.append((doc, item, int(first - bounds[doc]), int(equal.sum())))
        return out

    def search(self, texts: list[str | None]) -> list[tuple[int, int, int, int]]:
        """Verified passages of whole texts: (position in ``texts``, item, first word, equal words)."""
        words = [plain_words(t) for t in texts]
        bounds = np.concatenate(([0], np.cumsum([len(w) for w in words], dtype=int)))
        return self.overlaps(np.concatenate([word_hashes(w) for w in words]), bounds) if words else []


def benchmark_slices(benchmark: DataFrame, chars: int = 20_000_000) -> Iterator[BenchmarkIndex]:
    """Indexes over slices of the benchmark of about ``chars`` characters, so that each fits every task."""
    total = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    count = total // chars + 1
    for i in range(count):
        rows = benchmark.filter(F.col("text").isNotNull() & (F.pmod(F.xxhash64("text"), F.lit(count)) == i)).select("item_id", "text")
        yield BenchmarkIndex([tuple(r) for r in rows.distinct().orderBy("item_id", "text").collect()])


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that repeat a passage of a benchmark item, one row per document row and item.

    A passage is ``PASSAGE`` consecutive words (the whole item when it is
    shorter) of which at most ``REPLACED`` differ.  Case and punctuation are
    ignored.  An item of fewer than ``PASSAGE`` words may have one replaced, one
    of fewer than seven none.  Items of fewer than ``SHORTEST`` words are too
    short to tell from chance and match nothing; null texts match nothing.

    Returns ``doc_id``, ``item_id``, ``first_word`` (where the overlap starts in
    the document), ``equal_words`` and ``item_words``.
    """
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, item_id {benchmark.schema['item_id'].dataType.simpleString()}, " \
             "first_word long, equal_words long, item_words long"
    spark, out = docs.sparkSession, None
    for index in benchmark_slices(benchmark):
        shared = spark.sparkContext.broadcast(index)

        def scan(batches: Iterator, shared=shared) -> Iterator:
            index = shared.value
            for batch in batches:
                start, ids, texts = 0, batch["doc_id"], batch["text"]
                for group in by_size(texts):
                    best = {}
                    for doc, item, first, equal in index.search(group):
                        best[doc, item] = max(best.get((doc, item), (0, 0)), (equal, -first))
                    if best:
                        yield pd.DataFrame({
                            "doc_id": [ids.iloc[start + d] for d, _ in best], "item_id": [index.ids[i] for _, i in best],
                            "first_word": [-f for _, f in best.values()], "equal_words": [e for e, _ in best.values()],
                            "item_words": [len(index.words[i]) for _, i in best]})
                    start += len(group)

        part = docs.select("doc_id", "text").mapInPandas(scan, schema)
        out = part if out is None else out.unionByName(part)
    return out


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Rows of ``docs``, with all columns, that repeat no passage of the benchmark."""
    for index in benchmark_slices(benchmark):
        docs = docs.filter(~_repeats(docs.sparkSession.sparkContext.broadcast(index), F.col("text")))
    return docs


def _repeats(shared, text: Column) -> Column:
    @F.pandas_udf("boolean")
    def repeats(texts: pd.Series) -> pd.Series:
        out, start = np.zeros(len(texts), bool), 0
        for group in by_size(texts):
            out[[start + hit[0] for hit in shared.value.search(group)]] = True
            start += len(group)
        return pd.Series(out)

    return repeats(text)
