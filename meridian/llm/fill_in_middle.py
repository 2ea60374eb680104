"""Documents rearranged for training a model to fill in the middle.

A text is seen as a sequence of units (code points unless told otherwise).  One
match of ``(unit)*`` over the whole text captures every repetition, so the list
of its ends gives the number of units and the place of any cut at once.  Two
cuts, drawn from a hash of the document's id, part the text into prefix, middle
and suffix; markers tell a model which part follows.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MARKERS = ("<P>", "<S>", "<M>")  # prefix, suffix and middle follow
CODE_POINT = r"(?s:.)"
_BLOCK = 1_000_000  # a match needs about 110 bytes for each unit


@lru_cache
def _repeated(unit: str) -> regex.Pattern:
    return regex.compile(f"({unit})*")


def unit_ends(text: str, unit: str = CODE_POINT) -> np.ndarray | None:
    """Where each unit of ``text`` ends; None if units don't cover it to the end.

    Texts of over a million characters are matched in blocks of that size, each
    from the last unit on that the block before it may have cut.
    """
    pattern, found, start = _repeated(unit), [], 0
    while len(text) - start > _BLOCK:
        ends = pattern.match(text, start, start + _BLOCK).ends(1)[:-1]
        if not ends:
            return None
        found.append(np.array(ends))
        start = ends[-1]
    last = pattern.fullmatch(text, start)
    return last and np.concatenate([*found, np.array(last.ends(1), int)])


def _cuts(unit: str):
    @F.pandas_udf("n long, low long, high long")
    def cuts(texts: pd.Series, first: pd.Series, second: pd.Series) -> pd.DataFrame:
        rows = []
        for text, *draws in zip(texts, first, second):
            ends = unit_ends(text, unit)
            if ends is None:
                rows.append((None, None, None))
            else:
                low, high = sorted(draw % (len(ends) + 1) for draw in draws)
                rows.append((len(ends), *(int(ends[k - 1]) if k else 0 for k in (low, high))))
        return pd.DataFrame(rows, columns=["n", "low", "high"], dtype="Int64")

    return cuts


def fill_in_middle(docs: DataFrame, plain: int = 10, suffix_first: int = 20, unit: str = CODE_POINT,
                   markers: tuple[str, str, str] = MARKERS, seed: int = 1) -> DataFrame:
    """Rearrange the whole text of every document; a null text is empty.

    ``plain`` percent of the documents stay as they are, as do empty texts, texts
    that hold a marker and texts that ``unit`` doesn't cover to the end.  Of the
    others, ``suffix_first`` percent get the form ``spm`` (suffix, prefix, middle)
    and the rest ``psm`` (prefix, suffix, middle).  All choices depend on
    ``doc_id`` and ``seed`` alone, so reruns and repeated ids agree; rows with a
    null id share one choice.

    Returns ``doc_id``, ``n`` (units; null if they don't cover the text), ``form``,
    ``prefix_chars``, ``middle_chars`` (null if plain) and ``output``, one row per
    row of ``docs``.  Other columns are ignored.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 1 + 8 * k, 8), 16, 10).cast("long") for k in range(4)]
    cut = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.array(*draws).alias("draws"))
    cut = cut.withColumn("cuts", _cuts(unit)("text", F.col("draws")[0], F.col("draws")[1]))

    text, low, high = F.col("text"), F.col("cuts.low").cast("int"), F.col("cuts.high").cast("int")
    marked = F.lit(False)
    for marker in markers:
        marked |= F.contains(text, F.lit(marker))
    stays = (text == "") | marked | low.isNull() | (F.col("draws")[2] % 100 >= 100 - plain)
    form = F.when(stays, "plain").when(F.col("draws")[3] % 100 < suffix_first, "spm").otherwise("psm")

    before, after, between = (F.lit(m) for m in markers)
    prefix, middle = F.substring(text, F.lit(1), low), F.substring(text, low + 1, high - low)
    suffix = F.substring(text, high + 1, F.length(text))
    output = (F.when(F.col("form") == "plain", text)
              .when(F.col("form") == "psm", F.concat(before, prefix, after, suffix, between, middle))
              .otherwise(F.concat(after, suffix, before, prefix, between, middle)))
    kept = F.col("form") != "plain"
    return (cut.withColumn("form", form)
            .select("doc_id", F.col("cuts.n").alias("n"), "form", F.when(kept, low).cast("long").alias("prefix_chars"),
                    F.when(kept, high - low).cast("long").alias("middle_chars"), output.alias("output")))


def restore(output: Column, form: Column, markers: tuple[str, str, str] = MARKERS) -> Column:
    """The text that ``fill_in_middle`` turned into ``output``."""
    before, after, between = markers
    body, middle = F.substring_index(output, between, 1), F.substring_index(output, between, -1)
    skip = lambda part, marker: F.substring(part, F.lit(len(marker) + 1), F.length(part))
    prefix_first = F.concat(skip(F.substring_index(body, after, 1), before), middle, F.substring_index(body, after, -1))
    suffix_first = F.concat(F.substring_index(body, before, -1), middle, skip(F.substring_index(body, before, 1), after))
    return F.when(form == "psm", prefix_first).when(form == "spm", suffix_first).otherwise(output)
