"""Round trips of small made-up pages through WARC files."""

from __future__ import annotations

import gzip
import hashlib
import os

import pytest

from meridian.llm import warc
from meridian.llm.queries import archive_pages

LONG, SCHEMA = "<p>é\r\n\r\nWARC/1.1\r\n</p>" * 10, "page_id long, url string, html string, digest string"
PAGES = [(5, "http://a.example/x y\r\nPage-ID: 9", LONG), (3, "http://b.example/é", LONG), (9, None, LONG), (None, "", LONG), (1, "http://c.example/", "short"),
         (2, "http://c.example/", "short"), (7, None, None), (8, "http://d.example/", ""), (-4, "http://e.example/", "x" * 99), (4, "http://e.example/", "x" * 99),
         (10, "u", "y" * 100), (11, "u", "y" * 100), (11, "u", "y" * 100)]


def table(spark, rows):
    return spark.createDataFrame([(*row, "clash") for row in rows], SCHEMA)


def expected(rows) -> list[tuple]:
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in rows]
    first = {}
    for page_id, payload in payloads:
        if len(payload) >= 100 and page_id is not None:
            first[payload] = min(page_id, first.get(payload, page_id))
    revisit = lambda page_id, payload: payload in first and page_id != first[payload]
    return sorted(((i, len(p), hashlib.sha256(p).hexdigest(), "revisit" if revisit(i, p) else "response", first[p] if revisit(i, p) else None)
                   for i, p in payloads), key=str)


def test_job_lists_what_the_files_hold(spark, tmp_path):
    table(spark, PAGES).repartition(4).write.parquet(f"{tmp_path}/pages.parquet")
    assert sorted(map(tuple, archive_pages(spark, str(tmp_path)).collect()), key=str) == expected(PAGES)


def test_payloads_come_back(spark, tmp_path):
    warc.write_warc(table(spark, PAGES), f"{tmp_path}/out")
    found = {r.page_id: r for r in warc.read_warc(spark, f"{tmp_path}/out").collect()}
    assert found[3].payload.decode() == LONG and found[5].payload is None and found[7].payload == b""
    assert (found[3].url, found[5].url, found[9].url) == ("http://b.example/%C3%A9", "http://a.example/x%20y%0D%0APage-ID:%209", None)
    with pytest.raises(FileExistsError):
        warc.write_warc(table(spark, PAGES), f"{tmp_path}/out")


def test_same_pages_give_the_same_files(spark, tmp_path):
    rows = [(i * i, f"http://h.example/{i}", f"<p>{i}</p>" * (i % 50)) for i in range(2000)]
    contents = []
    for name, pages in (("a", table(spark, rows).repartition(7)), ("b", table(spark, rows[::-1]).repartition(3))):
        warc.write_warc(pages, f"{tmp_path}/{name}", file_bytes=20_000, part_bytes=100_000)
        files = sorted(f for f in os.listdir(f"{tmp_path}/{name}") if f.endswith(".warc.gz"))
        contents.append({f: open(f"{tmp_path}/{name}/{f}", "rb").read() for f in files})
        assert not os.path.exists(f"{tmp_path}/{name}/_temporary")
        assert sorted(r.page_id for r in warc.read_warc(spark, f"{tmp_path}/{name}", payloads=False).collect()) == [i * i for i in range(2000)]
    assert contents[0] == contents[1] and len({f[:12] for f in contents[0]}) > 5 and any(f.endswith("-0001.warc.gz") for f in contents[0])
    text = b"".join(gzip.decompress(contents[0][f]) for f in sorted(contents[0])).decode()
    ids = [int(line[9:]) for line in text.split("\r\n") if line.startswith("Page-ID: ")]
    assert ids == [i * i for i in range(2000)]


def test_damaged_records_are_found():
    record = gzip.decompress(warc.page_record(1, "u", b"text", 4, "d", None, "1970-01-01T00:00:00Z"))
    assert warc.parse_record(record)[:4] == (1, "u", b"text", 4)
    with pytest.raises(ValueError, match="damaged"):
        warc.parse_record(record.replace(b"text\r\n\r\n", b"tent\r\n\r\n"))


def test_no_pages(spark, tmp_path):
    assert warc.archive(table(spark, PAGES).limit(0), f"{tmp_path}/none").count() == 0
