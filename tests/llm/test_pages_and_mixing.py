"""URL rules, page text, secrets, neighbours and source mixing on small made-up rows."""

from __future__ import annotations

import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from meridian.llm import curve_search, mixing, page_text, secret_scan, url_rules
from meridian.llm.queries import URL_RULES


def test_url_rules(spark):
    cases = {
        "https://a.example.com/en/1": ("example.com/en/", "block"), "http://WWW.example.com/en/?q": ("www.example.com/en/", "allow"),
        "http://x.net/fr/a": ("net/fr/", "block"), "http://x.net/de": (None, "allow"), "http://example.com": (None, "allow"),
        "http://notexample.com/en/": ("com/", "allow"), "example.com/en/": (None, "allow"), None: (None, "allow"), "": (None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(cases)], "page_id int, url string, rule string")
    found = {r.url: (r.rule, r.verdict) for r in url_rules.judge_urls(pages, URL_RULES).collect()}
    assert found == cases


def test_page_text(spark):
    page = ('<html><head><title>t</title><script>var x="</p>"</script></head><body><nav><ul><li>Menu {0}</li></ul></nav><div class="ad">Buy</div>'
            "<article><h1>Head &amp; {0}</h1><p><b>One\n  two {0}<br><p>Three</p><p>Always here</p></article><footer>End {0}</footer>")
    rows = [(i, "http://h.example/", page.replace("{0}", str(i)).replace("Three", f"Three {i * i}")) for i in range(12)] + [(90, None, None), (91, "http://z.example/", "")]
    found = {r.page_id: r.text for r in page_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[3] == "Head & 3\n\nOne two 3\n\nThree 9\n\nAlways here" and found[90] == found[91] == ""
    assert page_text.content_slots(rows[3][2], None)[1][-1] == "Always here"


def test_template_is_what_different_pages_share(spark):
    """Near copies of one story keep it; a line that different stories share goes."""
    copy = "<body><div><h1>One story</h1><p>First part of the story.</p><p>Second part of it.</p><p>Day {0}</p></div>"
    story = "<body><div><p>All rights reserved</p><p>Story {0} has a text of its own, number {0}.</p></div>"
    rows = [(i, f"http://{host}.example/", page.replace("{0}", str(i))) for i in range(30) for host, page in (("copies", copy), ("stories", story))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {(r.url[7:13], r.page_id): r.text for r in page_text.main_text(pages).collect()}
    assert found["copies", 7] == "One story\n\nFirst part of the story.\n\nSecond part of it.\n\nDay 7"
    assert found["storie", 7] == "Story 7 has a text of its own, number 7."


def test_template_tells_what_belongs_to_a_marked_article(spark):
    """A headline above the article is its own; a slogan in the same place isn't, and the article keeps what all pages share."""
    page = "<body><div><h1>Headline {0}</h1><p>Read by many</p></div><article><p>Story {0} has a text of its own, which is number {0}.</p><p>All rights reserved</p></article>"
    rows = [(i, "http://h.example/", page.replace("{0}", str(i))) for i in range(30)] + [(90, "http://alone.example/", page.replace("{0}", "x"))]
    found = {r.page_id: r.text for r in page_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[7] == "Headline 7\n\nStory 7 has a text of its own, which is number 7.\n\nAll rights reserved"
    assert found[90] == "Story x has a text of its own, which is number x.\n\nAll rights reserved"


@pytest.mark.parametrize("html, texts", [
    ('<html class="no-sidebar"><body class="has-sidebar widget"><article class="share"><p>Story</p><div class="ad">Buy</div></article>', ["Story"]),
    ('<body id="header"><div class="sidebar"><main><p>Story</p></main></div>', ["Story"]),
    ('<body><div class="no-sidebar"><p>Story</p></div><div class="left sidebar">Links</div>', ["Story"]),
    ('<body><main><article>Story</article><div id="comments"><article>Reply</article></div></main>', ["Story"]),
    ('<body><div class="comments"><article>Story</article></div>', ["Story"]),
    ('<body><p>Story</p><div class="comments">Reply</div>', ["Story"]),
    ('<body><form action="/"><input name="q"><div><article><p>Story</p><form><p>Vote</p></form></article></div></form>', ["Story"]),
    ('<body><p>Story</p><!-- never closed > <p>Hidden</p>', ["Story"]),
])
def test_names_leave_out_only_their_own_part(html, texts):
    assert page_text.content_slots(html, None)[1] == texts


def test_open_tags_take_linear_time():
    """A megabyte of tags that never close was built for this test."""
    began = time.monotonic()
    assert page_text.content_slots("<p>Story</p>" + "<a " * 350_000, None)[1][0].startswith("Story")
    assert time.monotonic() - began < 5


def test_tree_matching_keeps_order():
    tree = lambda text: page_text._reference(text)[0]
    assert page_text.tree_match(tree("a(b() c(d()) e())"), tree("a(c(d()) b() e())"))[0] == 4
    assert page_text.tree_match(tree("a(b())"), tree("x(b())"))[0] == 0


def test_secret_spans(spark):
    """Every credential here is made up for the test."""
    key, digest = "AKIA" + "A1B2" * 4, "0123456789abcdef" * 2
    texts = ["é\U0001f600 password = 'hunter2hunter2' " + key, f'api_key:"short" {digest}x', "token = secret: abcdefgh12", None, "", f"{digest} " * 3]
    patterns = [(secret_scan.ASSIGN, lambda m: len(m[2]) >= 8), ("AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16), ("[0-9a-f]+", lambda m: len(m[0]) >= 32)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in secret_scan.scan_secrets(rows).collect():
        expected = sorted((m.start(), k, m.end()) for k, (p, keep) in enumerate(patterns) for m in re.finditer(p, texts[row.doc_id] or "") if keep(m))
        assert [(x["start"], x["rank"], x["end"]) for x in row.found if x["rank"] < 3] == expected


def test_randomness_separates_keys_from_words(spark):
    random = np.random.default_rng(6)
    keys = ["".join(random.choice(list("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"), 40)) for _ in range(200)]
    words = ["internationalisation", "some_function_name_of_a_module", "/usr/local/share/documentation/index"]
    score = lambda texts: [r.p for r in spark.createDataFrame([(t,) for t in texts], "t string").select(secret_scan.randomness(F.col("t")).alias("p")).collect()]
    assert np.mean(np.array(score(keys)) > 0.05) > 0.9 and max(score(words)) < 0.05


def test_copies_of_a_token_hide_no_keys(spark):
    """The keys are random strings made up for the test."""
    random = np.random.default_rng(3)
    keys = ["".join(random.choice(list("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"), 40)) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(keys)), "doc_id long, text string")
    chances = docs.select("text", secret_scan.randomness(F.col("text")).alias("p")).filter("p between 0.3 and 0.45").orderBy("text")
    copies = spark.range(1000, 3000).select(F.col("id").alias("doc_id"), F.lit(chances.first().text).alias("text"))
    found = lambda table: {r.doc_id for r in secret_scan.scan_secrets(table).collect() if r.found and r.doc_id < 1000}
    alone = found(docs)
    assert len(alone) > 150 and found(docs.unionByName(copies)) == alone


def test_neighbours_on_a_curve(spark):
    random = np.random.default_rng(8)
    points = random.normal(size=(600, 3)) @ random.normal(size=(3, 12))
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(900, None), (901, [0.0] * 12), (902, [float("nan")] * 12), (903, [1.0]), (904, points[0].tolist())]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = curve_search.nearest(vectors, vectors.filter("vec_id % 20 = 0"), k=5).collect()
    ids, every, hits = np.append(np.arange(600), 904), np.vstack([points, points[:1]]), 0
    for q in range(0, 600, 20):
        score = np.where(ids == q, -np.inf, every @ points[q])
        hits += len({r.vec_id for r in found if r.query_id == q} & set(ids[np.lexsort((ids, -score))[:5]].tolist()))
    assert hits / 150 >= 0.9 and {r.query_id for r in found} == set(range(0, 600, 20))
    assert curve_search.nearest(vectors.limit(0), vectors, k=5).count() == 0


def test_hilbert_neighbours_are_adjacent():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    keys = curve_search.hilbert_keys(grid, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(1) == 1).all()


def test_shares_stop_at_the_limit():
    assert mixing.capped_shares({"a": 10, "b": 80, "c": 10}, {"a": 1, "b": 1, "c": 8}, 3) == pytest.approx({"a": 30, "b": 40, "c": 30})


def test_mixed_sources_meet_their_targets(spark):
    random = np.random.default_rng(9)
    rows = [(i, [None, "a", "b", "c"][i % 4], "w " * int(random.integers(0, 400))) for i in range(800)] + [(None, "d", None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("target", F.lit("clash"))
    mixed = mixing.mix(docs).toPandas()
    for _, of in mixed.groupby("source", dropna=False):
        assert abs(of["taken"].sum() - of["target"].iloc[0]) <= 5 and (of["taken"] <= 3 * of["size"]).all()
    assert mixed["taken"].sum() == pytest.approx(mixed["size"].sum(), rel=0.001)
    copies = mixing.repeat_copies(docs)
    assert copies.columns == docs.columns and copies.count() == mixed["copies"].sum()
    assert mixing.mix(docs.limit(0)).count() == 0
