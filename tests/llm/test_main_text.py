"""The main text of web pages that are awkward in one way each. All pages are made up for the test."""

import time

import pytest

from solvelog.llm.main_text import extract_main_text, is_label, main_text

LONG = "A sentence that says something about the subject, at some length. " * 8
TEXT = " ".join(LONG.split())


def page(inside: str) -> str:
    return f"<html><body><nav><a href=/>Home</a> <a href=/b>More</a></nav>{inside}<footer>Imprint</footer></body></html>"


@pytest.mark.parametrize(
    "inside,expected",
    [
        (f"<article><p>{LONG}</p><section id='related-work'><p>{LONG}</p></section></article>", [TEXT, TEXT]),
        (f"<article><p>{LONG}</p><h2 id='search'>Search</h2><h2 id='social-history'>Past</h2><p>x</p></article>", [TEXT, "Search", "Past", "x"]),
        (f"<article><p title=don't>Hello</p><p>It's {LONG}</p></article>", ["Hello", f"It's {TEXT}"]),
        (f"<article><p>{LONG}</p><p title=don't>Hello</p></article>", [TEXT, "Hello"]),
        (f"<article><p title='a > b' class=\"x>y\">{LONG}</p></article>", [TEXT]),
        (f"<div><h1>Headline</h1><article><p>{LONG}</p></article></div>", ["Headline", TEXT]),
        (f"<h1>The Site</h1><article><h1>Headline</h1><p>{LONG}</p></article>", ["Headline", TEXT]),
        (f"<article><p>{LONG * 20}</p></article><article><p>A short post.</p></article>", [" ".join((LONG * 20).split()), "A short post."]),
        (f"<div class='layout has-sidebar'><article><p>{LONG}</p></article><div class=sidebar>Tags</div></div>", [TEXT]),
        (f"<article><p>{LONG}</p></article><div class='comments-area'><article class=comment>{LONG * 3}</article></div>", [TEXT]),
        (f"<article><p>{LONG}</p><div class='related-posts'><a href=/c>Other</a> Read on</div></article>", [TEXT]),
        (f"<article><p>{LONG}</p><div id=cookieNotice>We use cookies</div></article>", [TEXT]),
    ],
)
def test_nothing_of_the_article_is_lost(inside, expected):
    assert main_text(page(inside)).split("\n") == expected


def test_names_of_other_things_are_no_labels():
    assert all(map(is_label, ["ad", "ads", "site-footer", "comments-area", "sideBar", "side-bar", "cookie_notice", "navbar"]))
    assert not any(map(is_label, ["related-work", "social-history", "has-sidebar", "header", "research", "admin", "", "content"]))


@pytest.mark.parametrize("broken", ["<b>", "<a ", "<p title=\"", "</i><b>", "<div>", "<b><div></div>", "<td><b>", "<!-", "<a =\""])
def test_malformed_pages_take_time_in_proportion(broken):
    started = time.process_time()
    main_text(page(f"<article><p>{LONG}</p></article>") + broken * 20_000)
    main_text(broken * 50_000)
    assert time.process_time() - started < 5


def test_same_text_without_article_tags():
    inside = f"<div class=ad>Buy this</div><article><h1>Headline</h1><p>{LONG}</p><p>Short.</p><p>{LONG}</p></article>"
    assert main_text(page(inside)) == main_text(page(inside.replace("article>", "div>")))


def test_odd_rows(spark):
    rows = [(1, None, "old"), (1, None, "old"), (2, "", None), (None, "<p>x &amp; y", "old")]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    assert sorted(row.text for row in extract_main_text(pages).collect()) == ["", "", "", "x & y"]
    assert extract_main_text(pages.where("false")).count() == 0
