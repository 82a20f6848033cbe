"""Main texts of layouts that are easily mistaken for boilerplate.  All pages are made up for the tests."""

import random
import time
from collections import defaultdict

import pytest

from arenalytics.llm import pages

LONG = "A long first paragraph of this page and no other."


def texts(spark, bodies):
    rows = [(i, f"http://host.example/{i}", body, "x", "y", "z", 5) for i, body in enumerate(bodies)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, _host string, _page string, host string, template int")
    got = pages.extract_main_text(df).orderBy("page_id").collect()
    assert all((r._host, r._page, r.host, r.template) == ("x", "y", "z", 5) for r in got)
    return [r.main_text for r in got]


@pytest.mark.parametrize(
    "html,text",
    [
        (f"<form action='/'><div><p>{LONG}</p><p>More</p></div><input></form>", f"{LONG} More"),
        (f"<div class='site search'><p>{LONG}</p></div>", LONG),
        (f"<form><div class='widget'><p>{LONG}</p></div></form><form><p>Your name</p></form>", LONG),
        (f'<article data-title="The hidden cost of x"><p>{LONG}</p></article>', LONG),
        (f'<article class="w-full hidden lg:block"><p>{LONG}</p></article>', LONG),
        (f"<article><p>{LONG}</p><p hidden>Not shown</p><p style='color:red; display: none'>Nor this</p></article>", LONG),
        (f'<article><svg class="x"/><p>{LONG}</p><svg><text>icon</text></svg></article>', LONG),
        ("<article><p>Let <math><mi>x</mi><mo>=</mo><mn>2</mn></math> hold.</p></article>", "Let x=2 hold."),
        (f"<div><p>{LONG}</p></div><article><p>A teaser</p></article>", f"{LONG} A teaser"),
        (f"<div><p>Short</p></div><div class='comments'><p>{LONG} {LONG}</p></div>", "Short"),
        (f"<article><p>{LONG}</p></article><div><p>See also</p></div>", LONG),
        ("<p>1 < 2 <b>and</b> 3 <a href='x>y'>link</a></p>", "1 < 2 and 3 link"),
    ],
)
def test_single_pages(html, text):
    assert pages.main_text(pages.parse(html), set()) == text


def test_copies_keep_their_boxes(spark):
    page = f"<article><p>{LONG}</p><ul><li>Short list</li></ul></article>"
    assert texts(spark, [page] * 6) == [f"{LONG} Short list"] * 6


def test_repeated_parts_of_own_texts_stay(spark):
    unmarked = [f"<div><h1>Soup {i}</h1><p>Tasty {i}</p><h2>Ingredients</h2><p>Leek {i}</p></div><div>Our shop</div>" for i in range(6)]
    marked = [f"<article><h1>Cake {i}</h1><ul><li>Serves four</li></ul><p>Sweet {i}</p><div>Our shop</div></article>" for i in range(6)]
    want = [f"Soup {i} Tasty {i} Ingredients Leek {i}" for i in range(6)] + [f"Cake {i} Serves four Sweet {i}" for i in range(6)]
    assert texts(spark, unmarked + marked) == want


def test_template_counts_equal_a_plain_count(spark):
    rng = random.Random(4)
    boxes = [f"<div><i>box {n}</i></div>" for n in range(12)]
    bodies = [f"<p>{rng.randrange(30)}</p>" + "".join(rng.sample(boxes, rng.randrange(1, 4))) for _ in range(60)]
    holders = defaultdict(set)
    for body in bodies:
        for box in boxes:
            if box in body:
                holders[box].add(pages.main_text(pages.parse(body), set()))
    rows = [(i, f"http://h.example/{i}", body) for i, body in enumerate(bodies)]
    df = spark.createDataFrame(rows, "page long, host string, html string")
    elements = pages._page_elements(df.selectExpr("'h' AS host", "page", "html"))
    found = {row.hash for row in pages.site_templates(elements).collect()}
    for box in boxes:
        assert (pages.parse(box).children[0].hash in found) == (len(holders[box]) >= pages.MIN_PAGES)


@pytest.mark.parametrize(
    "piece", ["<a ", "<div>", "<article>", "<!", "</p>", "<li>", "<a '", '<a "', "<p><b>", "<div class='search'>", "<form>", "<!--", "<svg ", "< "]
)
def test_broken_pages_take_linear_time(piece):
    start = time.process_time()
    pages.main_text(pages.parse(piece * (300_000 // len(piece))), set())
    assert time.process_time() - start < 10
