"""Secret scanning with Spark column functions only.

Three patterns find credentials that look like ones (assignments, access keys,
long hexadecimal runs).  Other long tokens are tested for randomness: the
alphabet is inferred, and uniformity (chi-squared), runs of character classes
and serial correlation each give the chance that a random string looks that
way.  How many tokens of a length pass by accident is estimated from the different
tokens of the whole corpus, and the bar for that length is set so that false finds stay rare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import work_path

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
TOKEN = r"[A-Za-z0-9+/_-]{20,}"
KINDS = ("assign", "access", "hex", "random")
_STEPS = 50  # levels of chance in the corpus histogram


def spans(text: Column, pattern: str, kind: str, keep=None) -> Column:
    """Array of (start, kind, end, match) of the leftmost non-overlapping matches, in code points.

    The pieces between the matches give the positions: a match starts where all
    pieces and matches before it end.
    """
    found, between = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    rank = KINDS.index(kind)
    start = F.aggregate(
        F.zip_with(between, found, lambda gap, match: F.struct(gap.alias("gap"), match.alias("match"))),
        F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,rank:int,end:int,match:string>>").alias("all")),
        lambda done, x: F.struct(
            (done["at"] + F.length(x["gap"]) + F.coalesce(F.length(x["match"]), F.lit(0))).alias("at"),
            F.when(x["match"].isNull(), done["all"]).otherwise(F.concat(done["all"], F.array(F.struct(
                (done["at"] + F.length(x["gap"])).alias("start"), F.lit(rank).alias("rank"),
                (done["at"] + F.length(x["gap"]) + F.length(x["match"])).alias("end"), x["match"].alias("match"))))).alias("all")),
        lambda done: done["all"])
    # Most texts hold no match; only the others are split.
    out = F.when(text.rlike(pattern), start).otherwise(F.array().cast("array<struct<start:int,rank:int,end:int,match:string>>"))
    return F.filter(out, keep) if keep else out


def _normal_tail(z: Column) -> Column:
    """Chance of a standard normal value above ``z`` (logistic approximation)."""
    z = F.greatest(F.least(z, F.lit(8.0)), F.lit(-8.0))
    return 1 / (1 + F.exp(1.5976 * z + 0.07056 * z * z * z))



def randomness(token: Column) -> Column:
    """Chance (0 to 1) that a string drawn evenly from the token's alphabet is at least as irregular as the token.

    The alphabet is hexadecimal, base 32 or base 64, whichever is the smallest
    that holds all characters.  Words and names score near 0, keys anywhere
    between 0 and 1.  The smallest of the three tests counts, three times over.
    """
    n = F.length(token).cast("double")
    letters = F.when(token.rlike("^[0-9a-f]+$") | token.rlike("^[0-9A-F]+$"), 16.0).when(token.rlike("^[A-Z2-7]+$") | token.rlike("^[a-z2-7]+$"), 32.0).otherwise(64.0)
    characters = F.split(token, "")
    squares = F.aggregate(F.array_distinct(characters), F.lit(0.0), lambda total, c: total + F.pow(n - F.length(F.replace(token, c)), 2.0))
    chi, free = squares * letters / n - n, letters - 1
    # Wilson and Hilferty: the cube root of chi-squared over its degrees of freedom is nearly normal.
    uniform = _normal_tail((F.pow(F.greatest(chi, F.lit(1e-9)) / free, 1 / 3) - (1 - 2 / (9 * free))) / F.sqrt(2 / (9 * free)))
    # Character classes of a random string change often: runs of digits, of small and of capital letters.
    joins = F.length(F.regexp_replace(token, "(?<=[0-9])(?=[^0-9])|(?<=[a-z])(?=[^a-z])|(?<=[A-Z])(?=[^A-Z])", "~")) - n
    change = F.when(letters == 16, 0.469).when(letters == 32, 0.305).otherwise(0.645)
    runs = _normal_tail(((n - 1) * change - joins - 0.5) / F.sqrt((n - 1) * change * (1 - change)))
    codes = F.transform(characters, lambda c: F.ascii(c).cast("double"))
    mean = F.aggregate(codes, F.lit(0.0), lambda total, x: total + x) / n
    spread = F.aggregate(codes, F.lit(0.0), lambda total, x: total + (x - mean) * (x - mean))
    lagged = F.aggregate(F.zip_with(F.slice(codes, 1, F.length(token) - 1), F.slice(codes, 2, F.length(token) - 1), lambda a, b: (a - mean) * (b - mean)),
                         F.lit(0.0), lambda total, x: total + x)
    serial = 2 * _normal_tail(F.abs(F.coalesce(lagged / F.nullif(spread, F.lit(0.0)), F.lit(1.0)) + 1 / n) * F.sqrt(n))
    return F.least(F.lit(1.0), 3 * F.least(uniform, runs, serial))


def scan_secrets(docs: DataFrame, false_share: float = 0.05) -> DataFrame:
    """Find secrets in every whole text.

    Returns ``doc_id`` and ``found``, an array of (start, rank, end, match) sorted
    by start and kind; ``rank`` is the position in ``KINDS``, positions count code
    points from 0 and ends are exclusive.  Matches of the three patterns always
    stay; randomness adds tokens that none of them overlaps.  Null texts are
    empty.  Among the different added tokens of a length class, about ``false_share`` at
    most are expected to be ordinary ones.
    """
    spark, text = docs.sparkSession, F.coalesce("text", F.lit(""))
    long_enough = lambda x: F.length(F.regexp_extract(x["match"], ASSIGN, 2)) >= 8
    base = F.concat(spans(text, ASSIGN, "assign", long_enough), spans(text, ACCESS, "access"), spans(text, HEX, "hex"))
    apart = lambda x: ~F.exists("base", lambda b: (b["start"] < x["end"]) & (x["start"] < b["end"]))
    path = work_path(spark, "secret_candidates")
    (docs.select("doc_id", base.alias("base"), spans(text, TOKEN, "random").alias("tokens"))
     .select("doc_id", "base", F.transform(F.filter("tokens", apart), lambda x: F.struct(
         x.alias("span"), randomness(x["match"]).alias("chance"), F.length(F.bin(F.length(x["match"]))).alias("klass"))).alias("tokens"))
     .write.parquet(path))
    found = spark.read.parquet(path)
    # Each token counts once, however many copies of a text hold it.
    counts = (found.select(F.explode("tokens").alias("t"))
              .select(F.xxhash64("t.span.match").alias("token"), "t.klass", F.least(F.floor(F.col("t.chance") * _STEPS), F.lit(_STEPS - 1)).alias("level"))
              .distinct().groupBy("klass", "level").count().collect())
    bars = lowest_chances([tuple(r) for r in counts], false_share)
    known = F.create_map(*[F.lit(x) for pair in bars.items() for x in pair]) if bars else F.lit(None).cast("map<int,double>")
    passed = F.filter("tokens", lambda t: t["chance"] >= F.coalesce(known[t["klass"]], F.lit(2.0)))
    return found.select("doc_id", F.array_sort(F.concat("base", F.transform(passed, lambda t: t["span"]))).alias("found"))


def lowest_chances(counts: list[tuple[int, int, int]], false_share: float) -> dict[int, float]:
    """The least chance that a token of each length class must have, from (class, level, different tokens) over the whole corpus.

    Random strings spread evenly over the scale, and its upper half holds hardly
    anything else, so that half tells how many there are.  What exceeds their
    even spread above a level is ordinary text.
    """
    bars = {}
    for klass in sorted({k for k, _, _ in counts}):
        at = dict((level, n) for k, level, n in counts if k == klass)
        above = [sum(n for level, n in at.items() if level >= low) for low in range(_STEPS + 1)]
        each = above[_STEPS // 2] / (_STEPS - _STEPS // 2)
        for low in range(1, _STEPS // 2 + 1):
            if each and above[low] - each * (_STEPS - low) <= false_share * above[low]:
                bars[klass] = low / _STEPS
                break
    return bars


def span_list(found: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(found, lambda x: F.concat_ws(":", F.element_at(names, x["rank"] + 1), x["start"], x["end"])), ",")
