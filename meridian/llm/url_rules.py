"""URL filtering against a sorted digest array.

Every rule (a host with its subdomains, and a path prefix) is stored once: its
64-bit XXH64 digest in a sorted array and its full text beside it.  The array is
one file that Spark ships to every executor, where tasks map it into memory and
share its pages.  A URL is looked up under each of its parent domains with a
binary search, and the stored text confirms a hit, so equal digests of
different rules cannot mix verdicts up.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_path

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def pack_rules(rules: Iterable[tuple[str, str, str]]) -> bytes:
    """Digest file of rules (verdict ``allow`` or ``block``, host, path prefix); of repeated rules the last one counts.

    Layout, all little-endian: number of rules; sorted digests; end of each
    rule's text; verdicts (1: block); the texts.
    """
    verdicts = {f"{host}{path}".encode(): verdict == "block" for verdict, host, path in rules}
    order = sorted(verdicts, key=lambda rule: (xxhash.xxh64_intdigest(rule), rule))
    digests = np.array([xxhash.xxh64_intdigest(rule) for rule in order], "<u8")
    ends = np.cumsum([len(rule) for rule in order], dtype="<u8")
    return b"".join((np.array([len(order)], "<u8").tobytes(), digests.tobytes(), ends.tobytes(), bytes(verdicts[r] for r in order), *order))


class RuleFile:
    """A memory-mapped digest file."""

    def __init__(self, path: str):
        raw = np.memmap(path, np.uint8, "r")
        n = int(raw[:8].view("<u8")[0])
        self.digests, self.ends = raw[8 : 8 + 8 * n].view("<u8"), raw[8 + 8 * n : 8 + 16 * n].view("<u8")
        self.blocks, self.texts = raw[8 + 16 * n : 8 + 17 * n], raw[8 + 17 * n :]

    def probe(self, keys: list[bytes]) -> np.ndarray:
        """Position of each key's rule, or -1."""
        found = np.full(len(keys), -1)
        wanted = np.array([xxhash.xxh64_intdigest(k) for k in keys], np.uint64)
        at = np.searchsorted(self.digests, wanted)
        hits = np.flatnonzero(at < len(self.digests))
        for i in hits[self.digests[at[hits]] == wanted[hits]]:
            k = at[i]
            while k < len(self.digests) and self.digests[k] == wanted[i]:
                if self.text(k) == keys[i]:
                    found[i] = k
                    break
                k += 1
        return found

    def text(self, k: int) -> bytes:
        return self.texts[int(self.ends[k - 1]) if k else 0 : int(self.ends[k])].tobytes()


def share_rules(spark: SparkSession, data: bytes) -> str:
    """Write the digest file to the shared folder and have every executor fetch it; returns the file's name there."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{work_path(spark, 'url_rules')}-{uuid.uuid4().hex}.bin")
    stream = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path)
    stream.write(data)
    stream.close()
    spark.sparkContext.addFile(path.toString())
    return path.getName()


def url_host(url: Column) -> Column:
    """From after the first ``://`` to the next ``/``, ``?`` or ``#``, with A to Z lower-cased; empty without ``://``."""
    return F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """From the end of the host to the next ``?`` or ``#``."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str, str]], otherwise: str = "allow") -> DataFrame:
    """Give each page's URL the verdict of the longest rule that fits.

    A rule (verdict, host, path prefix) fits its host and all subdomains when
    the URL's path starts with the rule's.  The longest rule text wins; URLs
    that no rule fits, among them null and malformed ones, get ``otherwise``.
    Returns the columns of ``pages`` with ``host``, ``path``, ``rule`` (host and
    path, or null) and ``verdict``, replacing columns of these names.
    """
    rules = list(rules)
    spark, cuts = pages.sparkSession, sorted({len(path) for _, _, path in rules})
    name = share_rules(spark, pack_rules(rules))

    @F.pandas_udf("struct<rule string, verdict string>")
    def judge(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        stored = RuleFile(SparkFiles.get(name))
        for hosts, paths in batches:
            # Many URLs share a host and a path start, so each distinct pair is looked up once.
            heads = list(zip(hosts, (p[: cuts[-1]] if cuts else "" for p in paths)))
            keys, owner = [], []
            for head in dict.fromkeys(heads):
                labels = head[0].split(".")
                for i in range(len(labels)):
                    domain = ".".join(labels[i:])
                    own = [domain + head[1][:cut] for cut in cuts if cut <= len(head[1])]
                    keys += own
                    owner += [head] * len(own)
            best: dict[tuple[str, str], tuple[int, int]] = {}
            raw = [k.encode("utf-8", "replace") for k in keys]
            for i, k in enumerate(stored.probe(raw)):
                if k >= 0:
                    best[owner[i]] = max(best.get(owner[i], (-1, -1)), (len(keys[i]), int(k)))
            told = {h: (stored.text(k).decode(), "block" if stored.blocks[k] else "allow") for h, (_, k) in best.items()}
            yield pd.DataFrame([told.get(h, (None, otherwise)) for h in heads], columns=["rule", "verdict"])

    url = F.coalesce("url", F.lit(""))
    return (pages.withColumns({"host": url_host(url), "path": url_path(url)}).withColumn("_judged", judge("host", "path"))
            .withColumns({"rule": F.col("_judged.rule"), "verdict": F.col("_judged.verdict")}).drop("_judged"))
