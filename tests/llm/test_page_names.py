"""Pages whose class names tell of a layout, and pages without end tags."""

import itertools
import random

import pytest

from cargoflow.llm.main_text import best_region, learn_weights, main_text, slot

PAGE = "<html><body{}><nav><a>Home page</a></nav><div{}><article{}><h1>Head line</h1><p>First text here.</p><p>Second one.</p></article></div><div class='comments'><p>I disagree with all</p></div><footer>Imprint</footer></body></html>"
TEXT = "Head line\nFirst text here.\nSecond one."


@pytest.fixture(scope="module")
def weights(spark):
    return learn_weights(spark.createDataFrame([(PAGE.format("", "", ""),)] * 3, "html string"))


@pytest.mark.parametrize("names", [(" class='has-sidebar'", "", ""), ("", " class='content with-sidebar'", ""), ("", "", " class='post has-comments'")])
def test_layout_names_keep_the_article(weights, names):
    assert main_text(PAGE.format(*names), weights) == TEXT
    assert main_text(PAGE.format(*names).replace("article", "div"), weights) == TEXT


def test_names_are_a_hint_that_weights_outdo(weights):
    page = "<body><div class='widget text'><p>All of the text is here.</p></div></body>"
    assert main_text(page, weights | {slot("in widget"): 5.0, slot("in text"): 5.0}) == "All of the text is here."
    assert main_text(page, weights) == ""


def test_missing_end_tags(weights):
    page = "<body><article><p class='notice'>Cookies<p>First text here.<ul><li class='ads'>Buy<li>Second one.</ul><table><tr><td class='share'>Send<td>Third</table></article></body>"
    assert main_text(page, weights).split("\n")[-3:] == ["First text here.", "Second one.", "Third"]


@pytest.mark.parametrize("tag", ["article", "div"])
def test_headers_of_the_text_stay_and_those_of_the_page_go(weights, tag):
    page = f"<body><header><h1>My site</h1></header><div><header><a>Log in</a></header><{tag}><header><h1>Head line</h1></header><p>First text here.</p></{tag}></div></body>"
    assert main_text(page, weights) == "Head line\nFirst text here."


def test_pages_of_other_sites_leave_the_weights(spark, weights):
    others = [(f"<body><article class='own{chr(97 + i)}'><p>Text of site</p></article><div class='box{chr(97 + i)}'>Beside it</div></body>",) for i in range(20)]
    more = learn_weights(spark.createDataFrame([(PAGE.format("", "", ""),)] * 3 + others, "html string"))
    assert more[slot("in comments")] == weights[slot("in comments")]
    assert more[slot("in owna")] > 0 > more[slot("in boxa")]


def test_best_region_equals_search_of_all_regions():
    draw = random.Random(3)
    for n in range(40):
        scores = [draw.randrange(-4, 5) for _ in range(n)]
        regions = [(sum(scores[a:b]), -b, a) for a, b in itertools.combinations(range(n + 1), 2)]
        total, end, start = max(regions, default=(0, 0, 0))
        assert best_region(scores) == ((start, -end) if total > 0 else (0, 0))


def test_deep_nesting_and_odd_pages(weights):
    deep = "<div class='x'>word " * 20_000
    assert main_text(deep, weights).count("word") == 20_000
    assert [main_text(p, weights) for p in (None, "", "<", "<article", "</p></div>")][:2] == ["", ""]
