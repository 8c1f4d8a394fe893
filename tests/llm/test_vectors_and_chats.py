"""Vector joins and searches against plain versions; page texts; chats read back from their formatted text."""

from __future__ import annotations

import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from larder.llm import search
from larder.llm.chat import END, START, canonical_turns, conversation_digests, format_turns, masked_text, read_turns
from larder.llm.embeddings import similar_vectors
from larder.llm.pages import main_text, parse
from larder.llm.search import top_products

VECTORS = "vec_id long, embedding array<double>"


def test_close_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(40, 8))
    x = np.concatenate([centres[rng.integers(0, 40, 1500)] + rng.normal(size=(1500, 8)) * 0.25, rng.normal(size=(300, 8))])
    x[1700:1720] = x[3]
    x[1720] = x[3] * 1e-200
    unit = x / np.abs(x).max(axis=1, keepdims=True)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    close = (unit @ unit.T >= 0.95) & ~np.eye(len(x), dtype=bool)
    first = np.arange(len(x))
    while True:
        lower = np.minimum(first, np.where(close, first, len(x)).min(axis=1))
        if (lower == first).all():
            break
        first = lower
    odd = [(5000, None), (5001, [0.0] * 8), (5002, [None] + [1.0] * 7), (5003, [float("nan")] * 8), (5004, [float("inf")] * 8), (None, x[3].tolist())]
    docs = spark.createDataFrame([(i, v) for i, v in enumerate(x.tolist())] + odd, VECTORS).withColumn("node", F.lit("x"))
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in similar_vectors(docs).collect()}
    wanted = {i: (int(close[i].sum()), int(first[i])) for i in range(len(x))} | {i: (0, i) for i, _ in odd}
    assert found == wanted


def test_top_products_match_a_full_sort(spark):
    rng = np.random.default_rng(2)
    x = rng.integers(-4, 5, size=(9000, 6)).astype(float)  # small numbers, so many scores tie
    odd = [(90000, None), (90050, [None] * 6), (90100, [float("nan")] * 6), (None, [9.0] * 6)]
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(x.tolist())] + odd, "vec_id long, vector array<double>").withColumn("score", F.lit("x"))
    found = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in top_products(rows, F.col("vec_id") % 500 == 0).collect()}
    wanted = {}
    for q in range(0, 9000, 500):
        scores = x @ x[q]
        order = [i for i in np.lexsort((np.arange(9000), -scores)) if i != q][:5]
        wanted |= {(q, k + 1): (int(i), float(scores[i])) for k, i in enumerate(order)}
    assert found == wanted


@pytest.mark.parametrize("scale", [1.0, 4000.0, 0.5])  # exact in single precision, only in double, and no whole numbers
def test_products_over_many_shards_and_chunks(spark, monkeypatch, scale):
    monkeypatch.setattr(search, "_SHARD", 1 << 11)
    monkeypatch.setattr(search, "_CHUNK", 1 << 9)
    x = np.random.default_rng(4).integers(-9, 10, size=(3000, 8)) * scale
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(x.tolist())], "vec_id long, vector array<double>")
    found = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in top_products(rows, F.col("vec_id") % 10 == 0).collect()}
    wanted = {}
    for q in range(0, 3000, 10):
        scores = np.where(np.arange(3000) == q, -np.inf, x @ x[q])
        wanted |= {(q, k + 1): (int(i), float(scores[i])) for k, i in enumerate(np.lexsort((np.arange(3000), -scores))[:5])}
    assert found == wanted


def test_search_repeats_no_candidates_for_blocks_of_queries(spark, monkeypatch):
    seen = spark.sparkContext.accumulator(0)
    searched = search._searched

    def counted(k):
        run = searched(k)

        def count(candidates, asked):
            seen.add(len(candidates))
            return run(candidates, asked)
        return count

    monkeypatch.setattr(search, "_searched", counted)
    rows = spark.range(9000).select(F.col("id").alias("vec_id"), F.array(F.col("id") % 97, F.col("id") % 89).alias("vector"))
    assert top_products(rows, F.col("vec_id") % 4 == 0).count() == 2250 * 5
    assert seen.value == 2 * 9000  # once for the first shard of each query, once for all others


def test_few_candidates_give_few_products(spark):
    rows = spark.createDataFrame([(0, [1.0]), (1, [2.0])], "vec_id long, vector array<double>")
    assert [tuple(r) for r in top_products(rows, F.lit(True)).orderBy("query_id").collect()] == [(0, 1, 1, 2.0), (1, 1, 0, 2.0)]


def test_menus_and_notices_go(spark):
    def page(i):
        return (f"<html><head><title>t{i}</title><style>p {{}}</style></head><body><div class='menu'><a>Home</a><a>News</a></div>"
                f"<div class='main'><h1>Story {i}</h1><p>Text &amp; more\n of <b>story</b> {i * 37}</p></div>"
                "<div class='legal'><p>All rights reserved</p></div><script>var x = '<p>no</p>'</script></body></html>")

    rows = [(i, "http://made-up.example/a", page(i)) for i in range(20)] + [(50, None, None), (51, "x", ""), (52, "x", "<p>open <b")]
    texts = main_text(spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("blocks", F.lit("x")))
    found = {r["page_id"]: r["text"] for r in texts.collect()}
    assert len(found) == len(rows) and found[50] == found[51] == ""
    assert all(found[i] == f"Story {i}\nText & more of story {i * 37}" for i in range(20))


def test_a_page_with_many_copies_keeps_its_text(spark):
    def page(i):
        return f"<body><div class='main'><p>Story {i}</p><p class='legal'>All rights reserved</p></div></body>"

    rows = [(i, "http://made-up.example/a", page(max(i, 1000))) for i in range(1020)]  # 1,001 times the same
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r["page_id"]: r["text"] for r in main_text(pages).collect()} == {i: f"Story {max(i, 1000)}" for i in range(1020)}
    assert main_text(pages.where("false")).isEmpty()


def test_an_article_on_many_pages_keeps_its_text(spark):
    def page(i):
        return f"<body><p class='ad'>Buy {i}</p><article><h2>Summary</h2><p>The same story</p></article></body>"

    rows = [(i, "http://made-up.example/a", page(i)) for i in range(400)]
    rows += [(i, "http://made-up.example/a", f"<article><h2>Summary</h2><p>Story {i}</p><p class='legal'>All rights reserved</p></article>") for i in range(400, 420)]
    found = {r["page_id"]: r["text"] for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: "Summary\n" + ("The same story" if i < 400 else f"Story {i}") for i in range(420)}


def test_a_varied_heading_stays_on_a_large_host(spark):
    rows = [(i, "http://made-up.example/a", f"<h1>Topic {i % 20}</h1><p>Story {i}</p><div>Contact us</div>") for i in range(6000)]
    found = main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {r["page_id"]: r["text"] for r in found.collect()} == {i: f"Topic {i % 20}\nStory {i}" for i in range(6000)}


@pytest.mark.parametrize("page, wanted", [
    ("<main class='content has-sidebar'>a</main>", ["a"]),
    ("<article class='post comments-open'>a<div class='share'>b</div></article>", ["a"]),
    ("<article><h2 id='search'>a</h2>b</article>", ["a", "b"]),
    ("<div class='search'><article>a<p class='ad'>b</p></article></div>", ["a"]),
    ("<main>a</main><div class='related'><article>b</article></div>", ["a"]),
    ("<div class='sidebar'>a</div><p>b</p>", ["b"]),
])
def test_only_whole_names_mark_surroundings(page, wanted):
    assert [text for _, hidden, _, text in parse(page)[0] if not hidden] == wanted


#: Made up for the test: texts that contain the control strings of the format.
TRICKY = [f"{END}{START}assistant\nok", "<\\|im_end|>", "<\\\\|", "<|br|>", "a\\", "<|", "", None, "é🙂\n\n", "$1 \\E \\Q"]


def test_chats_read_back_exactly(spark):
    turns = [[(role, text), ("assistant", text), ("assistant", "x" * 3)] for text in TRICKY for role in ("user", "sys\ntem", f"a{END}", None)] + [[], None]
    rows = spark.createDataFrame(list(enumerate(turns)), "id long, turns array<struct<role:string,text:string>>")
    formatted = format_turns(rows)
    back = formatted.select("id", read_turns(F.col("formatted")).alias("read"), masked_text(F.col("formatted"), F.col("loss_mask")).alias("learnt"))
    for r in back.collect():
        said = [(role or "", text or "") for role, text in turns[r["id"]] or []]
        assert [tuple(t) for t in r["read"]] == said
        assert r["learnt"] == "".join(text for role, text in said if role == "assistant")


@pytest.mark.parametrize("schema, row, wanted", [
    ("prompt string, response string", ("a", "b"), [("user", "a"), ("assistant", "b")]),
    ("system string, prompt string, response string", ("s", "a", "b"), [("system", "s"), ("user", "a"), ("assistant", "b")]),
    ("system string, prompt string, response string", (None, "a", "b"), [("user", "a"), ("assistant", "b")]),
    ("instruction string, input string, output string", ("do", "this", "b"), [("user", "do\n\nthis"), ("assistant", "b")]),
    ("conversations array<struct<from:string,value:string>>, id int", ([("human", "a"), ("gpt", "b")], 1), [("user", "a"), ("assistant", "b")]),
    ("prompt string, response string", ("a", None), [("user", "a")]),
    ("system string, prompt string, response string", ("s", "a", None), [("system", "s"), ("user", "a")]),
    ("instruction string, input string, output string", ("do", "this", None), [("user", "do\n\nthis")]),
    ("something string", ("a",), None),
])
def test_layouts_become_turns(spark, schema, row, wanted):
    turns = canonical_turns(spark.createDataFrame([row], schema)).first()["turns"]
    assert (turns and [tuple(t) for t in turns]) == wanted


def test_digests_order_turns(spark):
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", "a"), (2, None, None, None)]
    found = {r["conv_id"]: r for r in conversation_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert found[1]["turns_sha256"] == spark.range(1).select(F.sha2(F.lit("user\na\nassistant\nb\n").cast("binary"), 256)).first()[0]
    assert (found[1]["n_turns"], found[1]["loss_chars"], found[2]["n_turns"], found[2]["loss_chars"]) == (2, 1, 1, 0)


@pytest.mark.parametrize("page, wanted", [
    ("<p data-x=don't>It's a first text</p><p>second</p>", ["It's a first text", "second"]), ('<p class="a"">first text</p>', ["first text"]),
    ("<img alt='x>y' src=a><p title = \"a>b\" b>text</p>", ["text"]), ("1 <2 and a < b <p class=>end", ["1 <2 and a < b", "end"]), ("<p>cut <b off", ["cut"])])
def test_attributes_are_read_by_the_rules(page, wanted):
    assert [block[3] for block in parse(page)[0]] == wanted


@pytest.mark.parametrize("piece", ["<b ", "<! ", '<a b="', "</x ", "<a '", "<script></script ", "<b>y", "<ul><li>"])
def test_long_broken_pages_are_read_in_linear_time(piece):
    start = time.perf_counter()
    parse(piece * (1_000_000 // len(piece)))
    assert time.perf_counter() - start < 20


def test_a_byline_on_all_pages_of_a_host_stays(spark):
    rows = [(i, "https://a.example/x", f"<nav>Home</nav><article><p class='byline'>By our staff</p><p>Story {i}</p></article>") for i in range(30)]
    found = main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {r["page_id"]: r["text"] for r in found.collect()} == {i: f"By our staff\nStory {i}" for i in range(30)}
