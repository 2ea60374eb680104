"""Web pages as WARC archives, and back.

Pages are sorted by id into ranges that depend on the table alone, so that
writing the same pages again gives the same files, byte for byte, on any
cluster.  Each task streams one range into files and starts a new one when the
compressed size reaches a limit.  A page with the payload of an earlier one is
stored as a revisit of it.  All headers and digests are made from the payloads.

Tasks write below temporary names that no two attempts share.  Files of
finished tasks get their final names, and the manifest, written last, lists
them; an archive without a manifest was never finished.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_path
from .joins import small_side

_MANIFEST, _TEMPORARY = "_manifest", "_temporary"
_FILES = "name string, written string, records long, bytes long, sha256 string"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PRINTED = "".join(map(chr, range(33, 127)))


def _store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path and the path on it, for any store that Arrow can reach."""
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _name(*parts: object) -> str:
    """A record id that depends only on what the record holds."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(map(str, parts)))}>"


def _record(kind: str, name: str, date: str, fields: dict[str, object], block: bytes) -> bytes:
    """A record as a gzip member of its own; fields without a value are left out."""
    fields = {"WARC-Type": kind, "WARC-Record-ID": name, "WARC-Date": date, **fields,
              "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}", "Content-Length": len(block)}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    return pack.compress(b"".join((b"WARC/1.1\r\n", head.encode(), b"\r\n", block, b"\r\n\r\n"))) + pack.flush()


def page_record(page_id: int | None, url: str | None, payload: bytes | None, size: int, digest: str, first: dict | None, date: str) -> bytes:
    """The response record of a page, or a revisit record if another page, its ``first`` copy, has the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    name = _name(page_id, digest, url)
    fields = {"WARC-Target-URI": quote(url, safe=_PRINTED) if url else name[1:-1], "WARC-Payload-Digest": f"sha256:{digest}",
              "Content-Type": "application/http; msgtype=response", "Page-ID": page_id}
    if first is None:
        return _record("response", name, date, fields, http + payload)
    fields |= {"WARC-Profile": _PROFILE, "WARC-Refers-To": _name(first["page_id"], digest, first["url"]), "Refers-To-Page-ID": first["page_id"]}
    return _record("revisit", name, date, fields, http)


class _Rolling:
    """Writes the records of one range to numbered files of about ``limit`` bytes."""

    def __init__(self, folder: str, part: int, date: str, limit: int):
        self.folder, self.part, self.date, self.limit = f"{folder}/{uuid.uuid4().hex}", part, date, limit
        self.done, self.out = [], None

    def add(self, record: bytes) -> None:
        if self.out is None:
            self.name = f"pages-{self.part:06d}-{len(self.done):04d}.warc.gz"
            store, path = _store(self.folder)
            store.create_dir(path)
            self.out, self.sum, self.size, self.records = store.open_output_stream(f"{path}/{self.name}", compression=None), hashlib.sha256(), 0, 0
            self.write(_record("warcinfo", _name(self.name), self.date, {"WARC-Filename": self.name, "Content-Type": "application/warc-fields"}, b"format: WARC File Format 1.1\r\n"))
        self.write(record)
        self.records += 1
        if self.size >= self.limit:
            self.close()

    def write(self, data: bytes) -> None:
        self.out.write(data)
        self.sum.update(data)
        self.size += len(data)

    def close(self) -> list[tuple]:
        if self.out is not None:
            self.out.close()
            self.done.append((self.name, f"{self.folder}/{self.name}", self.records, self.size, self.sum.hexdigest()))
            self.out = None
        return self.done


def _range_of(slim: DataFrame, part_bytes: int) -> tuple[int, object]:
    """Number of ranges, and a column function from a page's place and digest to its range.

    Ranges are cut at about 50 rows each, picked by a hash of their content.
    """
    rows, size = slim.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    # Small tables are still spread over a few hundred tasks.
    parts = 1 + int(size // min(part_bytes, max(size // 200, 16 << 20)))
    every = max(1, rows // (50 * parts))
    picked = slim.filter(F.pmod(F.xxhash64("place", "digest"), F.lit(every)) == 0).select("place", "digest").toPandas()
    keys = _keys(picked["place"], picked["digest"])
    keys.sort()
    cuts = keys[np.arange(1, parts) * len(keys) // parts] if len(keys) else keys

    @F.pandas_udf("int")
    def part(place: pd.Series, digest: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, _keys(place, digest), side="right"))

    return parts, part


def _keys(place: pd.Series, digest: pd.Series) -> np.ndarray:
    keys = np.empty(len(place), [("place", "i8"), ("digest", "S64")])
    keys["place"], keys["digest"] = place.to_numpy(), digest.to_numpy().astype("S64")
    return keys


def write_warc(pages: DataFrame, path: str, least_bytes: int = 100, file_bytes: int = 512 << 20, part_bytes: int = 4 << 30,
               date: str = "1970-01-01T00:00:00Z") -> None:
    """Write every page as a WARC record to the new folder ``path``, which the cluster shares.

    The payload is ``html`` in UTF-8, empty for null.  Of the pages with equal
    payloads of at least ``least_bytes`` bytes, the one with the smallest
    ``page_id`` keeps it and the others revisit it; rows that repeat that id keep
    it as well, and so does a null id if no row has another.  Files end at
    ``file_bytes``, or sooner where a range of up to about ``part_bytes`` of
    payload ends.  Characters that a header can't hold are percent-encoded in
    the address; a page without one is named by its record id.
    """
    store, folder = _store(path)
    if store.get_file_info(folder).type != fs.FileType.NotFound:
        raise FileExistsError(f"{path} exists already")
    spark, temporary = pages.sparkSession, f"{path}/{_TEMPORARY}"
    html = F.coalesce("html", F.lit(""))
    # A null id sorts before all others.
    order = F.coalesce("page_id", F.lit(-(2**63)))
    pages = pages.select("page_id", "url", html.alias("html"), F.sha2(html, 256).alias("digest"), F.octet_length(html).cast("long").alias("size"), order.alias("place"))
    pages.drop("html").write.parquet(f"{temporary}/digests")
    slim = spark.read.parquet(f"{temporary}/digests")
    first = (slim.filter(F.col("size") >= least_bytes).groupBy("digest")
             .agg(F.min(F.when(F.col("page_id").isNotNull(), F.struct("page_id", "url"))).alias("first"), F.count("*").alias("copies"))
             .filter("copies > 1").drop("copies"))
    parts, part = _range_of(slim, part_bytes)

    again = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first.page_id"))
    rows = (pages.join(small_side(first), "digest", "left")
            .select(part("place", "digest").alias("part"), "page_id", "url", F.when(~again, F.encode("html", "UTF-8")).alias("payload"), "size",
                    "digest", F.when(again, F.col("first")).alias("first"), "place"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, out = [], None
        for batch in batches:
            for at, *page in zip(*(column.to_pylist() for column in batch.columns)):
                if out is None or at != out.part:
                    files += out.close() if out else []
                    out = _Rolling(temporary, at, date, file_bytes)
                out.add(page_record(*page, date))
        files += out.close() if out else []
        yield pa.RecordBatch.from_pylist([dict(zip(("name", "written", "records", "bytes", "sha256"), f)) for f in files], pa.schema(
            [("name", pa.string()), ("written", pa.string()), ("records", pa.int64()), ("bytes", pa.int64()), ("sha256", pa.string())]))

    def publish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, written in zip(batch["name"].to_pylist(), batch["written"].to_pylist()):
                store, source = _store(written)
                # A repeated task finds the file under its final name.
                if store.get_file_info(source).type == fs.FileType.File:
                    store.move(source, f"{_store(path)[1]}/{name}")
            yield batch

    (rows.repartitionById(parts, "part").sortWithinPartitions("part", "place", "digest", "url").drop("place")
     .mapInArrow(write, _FILES).write.parquet(f"{temporary}/files"))
    written = spark.read.parquet(f"{temporary}/files")
    written.mapInArrow(publish, _FILES).drop("written").write.parquet(f"{path}/{_MANIFEST}")
    store.delete_dir(_store(temporary)[1])


def _members(source: pa.NativeFile) -> Iterator[bytes]:
    """The gzip members of a file, one record each."""
    unpack, pieces, rest = zlib.decompressobj(31), [], b""
    while chunk := rest or source.read(1 << 15):
        pieces.append(unpack.decompress(chunk))
        rest = unpack.unused_data
        if unpack.eof:
            yield b"".join(pieces)
            unpack, pieces = zlib.decompressobj(31), []
    if pieces:
        raise ValueError("the archive ends within a record")


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def parse_record(record: bytes) -> tuple | None:
    """Page id, address, payload, its full size and digest, record type and revisited page; None for records that hold no page."""
    head, rest = record.split(b"\r\n\r\n", 1)
    fields = _fields(head)
    if "WARC-Payload-Digest" not in fields:
        return None
    block = rest[: int(fields["Content-Length"])]
    if f"sha256:{hashlib.sha256(block).hexdigest()}" != fields["WARC-Block-Digest"]:
        raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")
    http, payload = block.split(b"\r\n\r\n", 1)
    revisit = fields["WARC-Type"] == "revisit"
    number = lambda name: int(fields[name]) if name in fields else None
    url = fields["WARC-Target-URI"]
    return (number("Page-ID"), None if f"<{url}>" == fields["WARC-Record-ID"] else url, None if revisit else payload,
            int(_fields(http)["Content-Length"]), fields["WARC-Payload-Digest"].removeprefix("sha256:"), fields["WARC-Type"], number("Refers-To-Page-ID"))


def read_warc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The pages of an archive that ``write_warc`` wrote, read from its files with all digests checked.

    Returns ``page_id``, ``url``, ``payload`` (null for revisits, and for all
    pages unless ``payloads``), ``payload_bytes`` and ``payload_digest`` (of the
    full payload, also for revisits), ``record_type`` and ``refers_to``.
    """
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload", pa.binary()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_of = lambda rows: pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), schema.types)], schema=schema)
        for batch in batches:
            for name in batch["name"].to_pylist():
                store, folder = _store(path)
                rows, size = [], 0
                with store.open_input_file(f"{folder}/{name}") as source:
                    for row in filter(None, map(parse_record, _members(source))):
                        rows.append(row if payloads else (*row[:2], None, *row[3:]))
                        size += 500 + (row[3] if payloads else 0)
                        if size > 8 << 20:
                            yield batch_of(rows)
                            rows, size = [], 0
                if rows:
                    yield batch_of(rows)

    files = spark.read.parquet(f"{path}/{_MANIFEST}").select("name")
    return files.repartition(max(1, files.count())).mapInArrow(
        read, "page_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archive(pages: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``pages`` (below the shared folder when no ``path`` is given) and list what the archive holds, without payloads."""
    path = path or work_path(pages.sparkSession, "warc")
    write_warc(pages, path)
    return read_warc(pages.sparkSession, path, payloads=False)
