"""Page templates: deduced from few pages, without names, and unmoved by pages that arrive twice."""

from __future__ import annotations

from collections import defaultdict

import pytest

from tests.llm.test_text_operators import prose
from tomo.llm import pages

SCHEMA = "page_id long, url string, html string"


def texts(spark, htmls: list[str | None]) -> list[str]:
    rows = [(i, "http://a.example/", html) for i, html in enumerate(htmls)]
    found = pages.main_text(spark.createDataFrame(rows, SCHEMA)).collect()
    assert all(r.n_chars == len(r.text) for r in found) and len(found) == len(htmls)
    return [r.text for r in sorted(found, key=lambda r: r.page_id)]


def plain_page(i: int) -> str:
    """A page without telling names: a menu of links, an article, a fixed and a linked end."""
    links = "".join(f"<li><a href=/{n}>{prose(i * 9 + n, 2)}</a>" for n in range(5))
    return (f"<body><div><ul>{links}</ul></div><div><h1><a href=/>Head {i}</a></h1><p>{prose(i, 90)}"
            f"<p><a href=/x>{prose(i + 50, 3)}</a></div><div>All rights reserved</div>")


@pytest.mark.parametrize("n", [2, 3, 25])
def test_templates_find_menus_without_names(spark, n):
    assert texts(spark, [plain_page(i) for i in range(n)]) == [
        f"Head {i}\n{prose(i, 90)}\n{prose(i + 50, 3)}" for i in range(n)]


def test_copies_of_a_page_are_no_template(spark):
    page = f"<body><div>{prose(1, 60)}</div><div>{prose(2, 9)}</div>"
    assert texts(spark, [page] * 30) == [f"{prose(1, 60)}\n{prose(2, 9)}"] * 30


def test_pages_that_arrive_twice_change_nothing(spark):
    """A sentence in 20 of 30 articles stays, and so do all other results."""
    htmls = [f"<body><article><p>{prose(i, 40)}{'<p>Shared by many.' if i % 3 else ''}</article><p>End"
             for i in range(30)]
    once = texts(spark, htmls)
    assert texts(spark, htmls * 2) == once * 2
    assert once == [prose(i, 40) + ("\nShared by many." if i % 3 else "") for i in range(30)]


@pytest.mark.parametrize("n", [1, 2, 30])
def test_names_on_single_paragraphs_and_headers_count(spark, n):
    side = ("<div class=header>Site</div><div class='site-header'>Site</div><p class=advert>Buy"
            "<br>now</p><div class='entry-header'><h1>Title</h1></div>")
    assert texts(spark, [f"<body>{side}<article>{prose(i, 60)}<p class=comment>No {i}</p><p>Last {i}</article>"
                         for i in range(n)]) == [
        ("Title\n" if n == 1 else "") + f"{prose(i, 60)}\nLast {i}" for i in range(n)]


def test_a_form_around_the_whole_page_does_not_hide_it(spark):
    assert texts(spark, [f"<body><form><p>{prose(i, 60)}</form><form>Name</form>" for i in range(3)]) == [
        prose(i, 60) for i in range(3)]


def test_odd_pages(spark):
    """Null, empty and broken pages, and an empty table; columns of the input may clash."""
    assert texts(spark, [None, "", " \n ", "no tags", "</div></p>x &amp;  y<br>z"]) == [
        "", "", "", "no tags", "x & y\nz"]
    empty = spark.createDataFrame([], f"{SCHEMA}, text string, host int, template int")
    assert pages.main_text(empty).collect() == []


def test_classes_equal_those_of_full_occurrence_vectors(spark):
    """Hash sums put the same tokens together as the whole vectors do."""
    htmls = [plain_page(i) + ("<div class=x>Now</div><p>Now too" if i % 2 else "") for i in range(12)]
    vectors: dict = defaultdict(lambda: [0] * len(htmls))
    for i, html in enumerate(htmls):
        for token, (times, *_) in pages.page_tokens(pages.text_blocks(html)).items():
            vectors[token][i] = times
    expected: dict = defaultdict(set)
    for token, vector in vectors.items():
        expected[tuple(vector)].add(token)
    found: dict = defaultdict(set)
    rows = spark.createDataFrame([("a", html) for html in htmls], "host string, html string")
    for r in pages.token_sums(rows.repartition(4)).collect():
        found[r.pages, r.times, r.vector, r.vector2].add((r.token, r.is_text))
    assert sorted(map(sorted, found.values())) == sorted(map(sorted, expected.values()))
