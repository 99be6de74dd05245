"""Article extraction on made-up pages with known texts."""

import time

import pytest

from assay.llm.html_text import extract_main_text, main_text

LONG = "A sentence, with commas, that is long enough to count as text. " * 4
BODY = LONG.strip()

PAGES = {
    "article": f"<html><head><title>T</title></head><body><nav><a href=/>Home</a></nav><div class='ad'>Buy</div><article><h1>Head</h1>"
    f"<p><b>{LONG}<br><p>Short.</p><ul><li>one<li>two</ul></article><footer>(c)</footer></body>",
    "divs": f"<body><div id=menu><a href=/a>A</a></div><div class=content><h1>Head</h1><p>{LONG}</p><p>Short.</p><ul><li>one</li><li>two</li></ul></div>"
    f"<div class='comment-list'><p>{LONG}</p></div><aside>{LONG}</aside></body>",
    "split": f"<div><h1>Head</h1><div><p>{LONG}</p><p>Short.</p></div><div><ul><li>one, {LONG}<li>two</ul></div></div><p><a href=x>more links here</a></p>",
    "inner notices": f"<main><header><h1>Head</h1></header><p>{LONG}</p><div class='cookie-notice'>We use cookies</div><form><p>Join</p></form>"
    "<p>Short.</p><script>if (a < b) '</p>'</script><!-- <p>no</p> --><ul><li>one</li><li>two</li></ul><section id=comments><p>First!</p></section></main>",
}


@pytest.mark.parametrize("name", PAGES)
def test_whole_article_and_nothing_else(name):
    item = f"one, {BODY}" if name == "split" else "one"
    assert main_text(PAGES[name]).split("\n") == ["Head", BODY, "Short.", item, "two"]


ARTICLE = f"<h1>Head</h1><p>{LONG}</p><p>Short.</p>"
SIDE = "<div class='sidebar widget'><p>Other things, to read</p></div>"


@pytest.mark.parametrize(
    "page",
    [
        f"<div class='layout has-sidebar'><article>{ARTICLE}</article>{SIDE}</div>",
        f"<div class='no-sidebar'><div>{ARTICLE}</div></div>",
        f"<div class='page-widget'><div>{ARTICLE}</div>{SIDE}</div>",
        f"<div class='comments-open'><article>{ARTICLE}</article></div>",
        f"<article><div class='elementor-widget'><h1>Head</h1></div><div class='elementor-widget'><p>{LONG}</p><p>Short.</p></div></article>",
        f"<article><div class='entry-header'><h1>Head</h1></div><p>{LONG}</p><p>Short.</p></article>",
        f"<form id=page><div class=menu><a href=/>Home</a></div><div>{ARTICLE}</div><form><p>Join</p></form></form>",
        f"<div class=banner><main>{ARTICLE}</main></div><div class=comments>{f'<article><p>{LONG}</p></article>' * 3}</div>",
        f"<div class=text>{ARTICLE}</div><div class=comments>{f'<article><p>{LONG}</p></article>' * 3}</div>",
    ],
)
def test_names_of_a_layout_do_not_drop_the_article(page):
    assert main_text(f"<body>{page}</body>").split("\n") == ["Head", BODY, "Short."]


@pytest.mark.parametrize("tag", ["article", "div"])
def test_siblings_of_the_article_belong_to_it(tag):
    assert main_text(f"<main><h1>Head</h1><{tag}><p>{LONG}</p><p>Short.</p></{tag}></main>").split("\n") == ["Head", BODY, "Short."]
    pair = f"<body><{tag}><p>{LONG * 2}</p></{tag}><{tag}><p>{LONG}</p></{tag}><footer>(c)</footer></body>"
    assert main_text(pair).split("\n") == [(LONG * 2).strip(), BODY]


@pytest.mark.parametrize(
    "attributes",
    [
        'class="a""', "title=Don't", 'class="block hidden md:block"', 'title="a hidden gem"', 'class="market-share"', 'class="search-results"',
        'class="related-work"', 'id="alert-level"', "data-a='x>y'", 'class = "share"', "a==b", "=", "class='noAds'", "href=/a?b=\"c",
    ],
)
def test_attributes_do_not_cost_text(attributes):
    page = f"<body><article><h1>Head</h1><p {attributes}>{LONG}</p><div {attributes.replace('share', 'shares')}>Short.</div></article></body>"
    assert main_text(page).split("\n") == ["Head", BODY, "Short."]


@pytest.mark.parametrize("attributes", ["hidden", "HIDDEN=''", "style='color:red; Display : none'", "class=cookieBanner", "class='x ad-slot'", "role=search"])
def test_hidden_and_named_parts_go(attributes):
    assert main_text(f"<article><p>{LONG}</p><div {attributes}>Gone, now.</div></article>") == BODY


def test_parts_beside_the_main_block():
    page = f"<body><div><h4>Head</h4><div><p>{LONG * 5}</p></div><ul><li>one<li>two</ul><table><tr><td>a<td>b</table><ul><li><a href=/>more</a></ul></div></body>"
    assert main_text(page).split("\n") == ["Head", (LONG * 5).strip(), "one", "two", "a", "b"]


@pytest.mark.parametrize("tags", ["<div>", "<b>", "<li>", "<b><p>", "<div><li>", "<p></i>", "<td>", "<i><div></b>", "<a x='", "<ul><b>"])
def test_time_is_linear_in_unclosed_tags(tags):
    start = time.process_time()
    main_text(tags * (300_000 // len(tags)) + "text")
    assert time.process_time() - start < 20  # about 2 s; a quadratic parser takes minutes


def test_references_and_white_space():
    assert main_text("<article><p> a &amp;&lt;b&gt;\n\t c&nbsp;&eacute;<i>x</i>y <br>z</p><p> </p>&#65;</article>") == "a &<b> c éxy z\nA"


@pytest.mark.parametrize("page", [None, "", "   ", "<", "<p", "<!--", "</p></div>", "<div class=\"x", "<script>", "<nav>only</nav>"])
def test_pages_without_text(page):
    assert main_text(page) in ("", "<")


def test_plain_text_and_deep_nesting():
    assert main_text("just words") == "just words"
    assert main_text("<div>" * 20_000 + "deep words") == "deep words"


def test_table_keeps_every_row(spark):
    rows = [(1, None, "own"), (1, "<p>hé</p>", None), (None, "<p>" + "w " * 50_000, "own")]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, html string, text string"))
    assert sorted((r.n_chars for r in got.collect())) == [0, 2, 99_999]
    assert extract_main_text(spark.createDataFrame([], "html string")).count() == 0
