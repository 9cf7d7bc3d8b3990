"""Main text of small pages."""

from __future__ import annotations

import time

from viewtally.llm.html_text import extract_main_text, main_text

LONG = "A sentence that is long enough to be the body of a story about nothing much. " * 4


def test_article_only():
    page = f"""<!DOCTYPE html><html><head><title>No</title><style>p{{}}</style></head><body>
    <header><h2>Site</h2></header><nav><ul><li><a href=/a>Menu</a></ul></nav><div class="cookie-notice">We use cookies</div>
    <article><header><h1>Fish &amp;\n chips</h1></header><p>One<br>two&nbsp;<b>three</b><p>{LONG}</p><p>Ok.</p>
    <script>var t="</p>";</script><form><label>Search</label></form><ul><li>first<li>second</ul><aside>Aside</aside>
    <section id="comments"><p>{LONG}{LONG}</p></section></article><div class=ad>Buy</div><footer>&copy; us</footer>"""
    assert main_text(page).split("\n") == ["Fish & chips", "One two three", LONG.strip(), "Ok.", "first", "second"]


def test_page_without_article_element():
    page = f"<body><div><a href=1>x</a> <a href=2>y</a></div><div><p>{LONG}</p><p>Yes.</p><p>{LONG}</p></div><div>z</div>"
    assert main_text(page).split("\n") == [LONG.strip(), "Yes.", LONG.strip()]


def test_odd_pages(spark):
    pages = [(1, "u", None, "x"), (None, None, "", "x"), (2, "u", "<nav>a</nav>", "x"), (2, "u", "just text < 3", "x"),
             (3, "u", "<article><p>" + "é " * 200_000, "x")]
    rows = extract_main_text(spark.createDataFrame(pages, "page_id int, url string, html string, text string")).collect()
    assert [(r.page_id, r.n_chars) for r in rows] == [(1, 0), (None, 0), (2, 0), (2, 13), (3, 399_999)]
    assert rows[3].text == "just text < 3"


def test_wrappers_do_not_hide_the_article():
    body = f"<article><h2 id='related-work'>Work</h2><p>{LONG}</p><section id='search'><p>Found.</p></section></article>"
    for page in (f"<div class='has-sidebar'>{body}</div>", f"<form action=/><nav>x</nav>{body}</form>",
                 f"<div class='page widget'><div class='comments'><article><p>{LONG}{LONG}</p></article></div>{body}</div>"):
        assert main_text(page).split("\n") == ["Work", LONG.strip(), "Found."]


def test_sections_side_by_side_stay_together():
    page = f"<body><div><div><p>{LONG}{LONG}{LONG}</p></div><div><p>{LONG}{LONG}</p></div></div><footer>us</footer>"
    assert main_text(page).split("\n") == [(LONG * 3).strip(), (LONG * 2).strip()]


def test_deep_pages():
    started = time.process_time()
    assert main_text("<div>" * 40_000 + f"<article><p>{LONG}</p></article>" + "</b>" * 40_000) == LONG.strip()
    assert main_text("<div>word" * 40_000).count("word") == 40_000
    assert time.process_time() - started < 20


def test_empty_table(spark):
    assert extract_main_text(spark.createDataFrame([], "page_id int, url string, html string")).isEmpty()
