"""Tables as small JSON files that a static web page can look keys up in."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .geoparquet import open_store

_KEYS = 1000  # in one file, about


def _put(uri: str, text: str) -> None:
    """Write a file under a passing name first, so that readers and repeated tasks never meet half of one."""
    store, path = open_store(uri)
    store.create_dir(path.rsplit("/", 1)[0], recursive=True)
    passing = f"{path}.{uuid.uuid4().hex}"
    with store.open_output_stream(passing) as out:
        out.write(text.encode())
    store.move(passing, path)


def write_lookup(table: DataFrame, path: str, key: str, order: str) -> int:
    """Write the rows of ``table`` below ``path`` by the text column ``key``; returns the number of files.

    A page reads ``index.json`` once for the number of files.  The rows of a key,
    in ``order``, are in ``<n>.json``, where ``n`` is the CRC-32 of the key's
    UTF-8 bytes modulo that number.  Every file holds about as many keys, however
    large the table is; files without keys hold an empty object.
    """
    rest = [c for c in table.columns if c != key]
    rows = table.groupBy(key).agg(F.array_sort(F.collect_list(F.struct(order, *[c for c in rest if c != order]))).alias("rows"))
    files = rows.count() // _KEYS + 1
    # A row for each file, so that none is missing.
    numbers = table.sparkSession.range(files).select(F.col("id").alias("file"))
    # ["key"] without its brackets, a colon, and the rows.
    entry = F.concat(F.regexp_replace(F.to_json(F.array(key)), r"^\[|\]$", ""), F.lit(":"), F.to_json("rows", {"ignoreNullFields": "false"}))
    filed = rows.select(F.pmod(F.crc32(F.col(key).cast("binary")), F.lit(files)).alias("file"), entry.alias("entry"))
    texts = (filed.groupBy("file").agg(F.array_join(F.array_sort(F.collect_list("entry")), ",").alias("text"))
             .join(numbers, "file", "right").select("file", F.concat(F.lit("{"), F.coalesce("text", F.lit("")), F.lit("}")).alias("text")))

    def put(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for number, text in zip(batch["file"], batch["text"]):
                _put(f"{path}/{number}.json", text)
            yield batch[["file"]]

    written = texts.mapInPandas(put, "file long").count()
    _put(f"{path}/index.json", json.dumps({"files": written}))
    return written
