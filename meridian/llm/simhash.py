"""SimHash near-duplicates: 64-bit fingerprints, pigeonhole blocks and connected groups.

Two fingerprints that differ in at most ``d`` bits agree on at least two of
``d + 2`` blocks, so every pair of blocks gives a join key and no close pair is
missed.  Equal fingerprints are one node from the start; keys shared by many
nodes are dealt out as pairs of chunks, and each chunk pair returns a spanning
forest of its links instead of all of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import shared_dir
from .components import connected_components
from .joins import small_side

_PIECE = 65_536  # shingles whose bits are unpacked at once


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """SimHash of a whole text as an unsigned 64-bit number.

    A to Z are lower-cased and words are runs of non-blank characters.  Each run
    of ``shingle`` words (the whole text when it is shorter) votes with the bits
    of its XXH64 (seed 42); a bit is set if over half the votes set it.  Texts
    without words, and null, give 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle, len(words))
    spans = list(zip(starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist()))
    votes = np.zeros(64, np.int64)
    for i in range(0, len(spans), _PIECE):
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in spans[i : i + _PIECE]], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(spans), bitorder="little").view("<u8")[0])


def fingerprints(text: Column | str, shingle: int = 4) -> Column:
    """Column with the fingerprint of each text, as a signed long with the same bits."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))

    return of.asNondeterministic()(text)


def forest(marks: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions (a, b) of links that connect all marks within ``distance`` bits of each other, directly or by steps."""
    left = np.arange(len(marks))
    a, b = [], []
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            near = np.bitwise_count(marks[left] ^ marks[at]) <= distance
            if near.any():
                found = left[near]
                a.append(np.full(len(found), at))
                b.append(found)
                queue.extend(found.tolist())
                left = left[~near]
    return (np.concatenate(a), np.concatenate(b)) if a else (np.zeros(0, int), np.zeros(0, int))


def _links_of(distance: int):
    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows come sorted by cell; a cell that a batch cuts waits for the next batch."""
        rest = None
        for batch in batches:
            cell = np.stack([batch["key"], batch["i"], batch["j"]], axis=1)
            now = (cell, batch["mark"].to_numpy().view(np.uint64), batch["node"].to_numpy())
            if rest is not None:
                now = tuple(np.concatenate(x) for x in zip(rest, now))
            starts = np.flatnonzero(np.concatenate(([True], (now[0][1:] != now[0][:-1]).any(1))))
            rest = tuple(x[starts[-1] :] for x in now)
            yield from _within_cells(now[1][: starts[-1]], now[2][: starts[-1]], starts[:-1], distance)
        if rest is not None:
            yield from _within_cells(rest[1], rest[2], np.zeros(1, int), distance)

    return links


def _within_cells(marks: np.ndarray, nodes: np.ndarray, starts: np.ndarray, distance: int) -> Iterator[pd.DataFrame]:
    sizes = np.diff(np.append(starts, len(marks)))
    two = starts[sizes == 2]
    two = two[np.bitwise_count(marks[two] ^ marks[two + 1]) <= distance]
    a, b = [nodes[two]], [nodes[two + 1]]
    for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
        x, y = forest(marks[start : start + size], distance)
        a.append(nodes[start + x])
        b.append(nodes[start + y])
    a, b = np.concatenate(a), np.concatenate(b)
    if len(a):
        yield pd.DataFrame({"a": np.minimum(a, b), "b": np.maximum(a, b)})


def block_keys(mark: Column, distance: int) -> Column:
    """Array of join keys: one for each pair of the ``distance + 2`` blocks, tagged with the pair's number."""
    count = distance + 2
    cuts = [64 * i // count for i in range(count + 1)]
    blocks = [F.shiftrightunsigned(mark, a).bitwiseAND(F.lit((1 << (b - a)) - 1)) for a, b in zip(cuts, cuts[1:])]
    pairs = list(combinations(range(count), 2))
    return F.array(*[F.xxhash64(F.lit(k), blocks[i], blocks[j]) for k, (i, j) in enumerate(pairs)])


def near_links(nodes: DataFrame, distance: int, chunk: int = 4096) -> DataFrame:
    """Links (a, b) that connect all ``nodes`` (node, mark) within ``distance`` bits.

    A key with over ``chunk`` nodes is split into chunks, and every pair of
    chunks becomes a cell of its own, so no task holds more than two chunks of a key.
    """
    keyed = nodes.select("node", "mark", F.explode(block_keys(F.col("mark"), distance)).alias("key"))
    crowded = keyed.groupBy("key").count().filter(F.col("count") > chunk).select(
        "key", F.ceil(F.col("count") / chunk).cast("int").alias("chunks"))
    own = F.pmod(F.xxhash64("mark", F.lit(7)), F.coalesce("chunks", F.lit(1))).cast("int")
    cells = (keyed.join(crowded, "key", "left").withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.coalesce("chunks", F.lit(1)) - 1)))
             .select("key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "mark", "node"))
    return (cells.repartition("key", "i", "j").sortWithinPartitions("key", "i", "j", "mark")
            .mapInPandas(_links_of(distance), "a long, b long"))


def near_duplicates(docs: DataFrame, distance: int = 4, shingle: int = 4) -> DataFrame:
    """Group documents whose fingerprints link at ``distance`` or fewer differing bits, directly or by steps.

    Returns one row per row of ``docs``: ``doc_id``, ``fingerprint`` (16 hex
    digits) and ``component_id``, the smallest ``doc_id`` of the group.  Null and
    empty texts have fingerprint zero and link like any other.  Rows without a
    ``doc_id`` are fingerprinted but join no group (``component_id`` null).
    Other columns are ignored.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    marks = docs.select("doc_id", fingerprints("text", shingle).alias("mark")).checkpoint()
    nodes = marks.filter("doc_id is not null").groupBy("mark").agg(F.min("doc_id").alias("node")).checkpoint()
    roots = connected_components(near_links(nodes, distance))
    groups = nodes.join(roots, "node", "left").select("mark", F.coalesce("root", "node").alias("group"))
    return marks.join(groups, "mark", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("mark"), 16, "0")).alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("group")).alias("component_id"))


def keep_one_of_each_group(docs: DataFrame, distance: int = 4, shingle: int = 4) -> DataFrame:
    """Rows of ``docs``, with all columns, less all but one of each group of near duplicates.

    Only the texts decide what is a group: rows that share a ``doc_id`` but not
    their text all stay, and copies without one go.  The row with the smallest
    ``doc_id`` stays, null last.
    """
    shared_dir(docs.sparkSession)
    values = [x for c in docs.columns for x in (F.col(c).isNull(), F.col(c))]
    # Two hashes tell rows apart where one of 64 bits would mix some up in a large table.
    keys = {"_row": F.xxhash64(*values), "_row2": F.xxhash64(F.lit(1), *values)}
    marks = docs.withColumns(keys).select(
        F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", *keys).alias("best"), fingerprints("text", shingle).alias("mark")).checkpoint()
    nodes = marks.groupBy("mark").agg(F.min("best").alias("best")).checkpoint()
    roots = connected_components(near_links(nodes.select(F.col("mark").alias("node"), "mark"), distance))
    kept = (nodes.join(roots.withColumnRenamed("node", "mark"), "mark", "left").groupBy(F.coalesce("root", "mark"))
            .agg(F.min("best").alias("best")).select("best._row", "best._row2", F.lit(True).alias("kept")))
    # Equal rows have one key; of those that stay, all but one go.
    surplus = (marks.groupBy("best._row", "best._row2").count().join(kept, list(keys), "left")
               .filter("kept is null or count > 1").select(*keys, "kept").checkpoint())
    keyed, repeated = docs.withColumns(keys), surplus.filter("kept").select(*keys)
    single = keyed.join(small_side(surplus.select(*keys)), list(keys), "left_anti").select(*docs.columns)
    if repeated.isEmpty():
        return single
    once = (keyed.join(small_side(repeated), list(keys), "left_semi").groupBy(*keys)
            .agg(F.min(F.struct(*docs.columns)).alias("row")).select("row.*"))
    return single.unionByName(once)
