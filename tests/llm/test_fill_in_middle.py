"""Fill-in-the-middle forms against a plain Python version, on small made-up texts."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from meridian.llm import fill_in_middle as fim
from meridian.llm.queries import rearrange_for_infilling

TEXTS = [None, "", "a", "ab<", "<P", "S>x<", "holds <M> itself", "é\U0001f600\r\n  é \x00 end", "word " * 50] * 30


def expected(doc_id: int, text: str | None) -> tuple:
    text, digest = text or "", hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    low, high = sorted(x % (len(text) + 1) for x in h[:2])
    prefix, middle, suffix = text[:low], text[low:high], text[high:]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(text), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(text), "spm", low, high - low, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(text), "psm", low, high - low, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_forms_and_round_trip(spark):
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS)] + [(0, "again", "clash"), (None, "no id", "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string")
    found = fim.fill_in_middle(docs).withColumn("restored", fim.restore(F.col("output"), F.col("form"))).collect()
    assert len(found) == len(rows)
    own = {r.doc_id: r for r in found if r.restored != "again"}
    for i, text in enumerate(TEXTS[1:], 1):
        assert tuple(own[i])[1:6] == expected(i, text) and own[i].restored == (text or "")
    assert own[None].restored == "no id" and {r.form for r in found} == {"plain", "psm", "spm"}


def test_job_returns_digests(spark, tmp_path):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    for row in rearrange_for_infilling(spark, str(tmp_path)).collect():
        *cuts, output = expected(row.doc_id, TEXTS[row.doc_id])
        digests = [hashlib.sha256(t.encode()).hexdigest() for t in (output, TEXTS[row.doc_id] or "")]
        assert list(row)[1:] == [*cuts, *digests]


def test_units_of_several_characters(spark):
    docs = spark.createDataFrame([(i, f"one two {i} ") for i in range(50)] + [(50, "one  two")], "doc_id long, text string")
    found = {r.doc_id: r for r in fim.fill_in_middle(docs, plain=0, unit=r"\w+ ").collect()}
    assert all(found[i].n == 3 and found[i].prefix_chars in (0, 4, 8, 9 + len(str(i))) for i in range(50))
    assert found[50].n is None and found[50].form == "plain"


@pytest.mark.parametrize("unit, size", [(fim.CODE_POINT, 1), ("é\n ?", 2)])
def test_long_texts_are_matched_in_blocks(unit, size):
    ends = fim.unit_ends("é\n" * 1_250_001, unit)
    assert len(ends) == 2_500_002 // size and ends[-1] == 2_500_002 and (ends[1:] - ends[:-1] == size).all()


def test_no_documents(spark):
    assert fim.fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0
