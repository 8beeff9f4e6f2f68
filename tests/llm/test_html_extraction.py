"""Tests for main text extraction from HTML. All pages and comments are synthetic."""

import random
from collections import Counter

import pytest

from questmill.llm import queries
from questmill.llm.html_extraction import extract_main_text
from questmill.llm.html_page import Page
from tests.llm.support import create_df, write_corpus
from tests.support import assert_rows_equal

MENU_HTML = (
    '<ul><li><a href="/a">Start page</a><li><a href="/b">About this site</a></ul>'
)
BODY_HTML = "<h1>Title</h1><p>First  <b>bo</b>ld\n line<p>Caf&eacute; &amp;amp; &#x3C;b&#62;<br>Last"
EXPECTED_TEXT = "Title\nFirst bold line\nCafé &amp; <b>\nLast"
BOILERPLATE_TEXT = "Words that do not belong to the article. " * 9

PAGE_TEMPLATES = [
    f"<head><title>{BOILERPLATE_TEXT}</title><script>x='</p>'</script><nav>{BOILERPLATE_TEXT}</nav><article>{BODY_HTML}",
    f"<header><h1>{BOILERPLATE_TEXT}</h1></header><main>{BODY_HTML}</main><aside><p>{BOILERPLATE_TEXT}</aside>",
    f'<div id="top">{MENU_HTML}</div><div class="x1">{BODY_HTML}</div><div class="siteFooter">{BOILERPLATE_TEXT}</div>',
    f'<article>{BODY_HTML}<div class="ad-slot">{BOILERPLATE_TEXT}</div>{MENU_HTML}<form>{BOILERPLATE_TEXT}</form></article>',
    f'<article>{BODY_HTML}</article><section id="comments"><article>{BOILERPLATE_TEXT}</article></section>',
    f'<form><div class="with-sidebar"><main>{BODY_HTML}</main></div></form><!-- {BOILERPLATE_TEXT} -->',
    f"<table><tr><td>{MENU_HTML}<td class=story>{BODY_HTML}<tr><td class=copyright>{BOILERPLATE_TEXT}</table>",
    f'<div role="dialog">{BOILERPLATE_TEXT}</div>{BODY_HTML}<p hidden>{BOILERPLATE_TEXT}<p style="display: none">{BOILERPLATE_TEXT}',
    f"{'<div>' * 5000}{BODY_HTML}{'</span>' * 5000}",
    f'<div class="col-4">Other words</div><div class="col-8">{BODY_HTML}</div>',
    f"<div><div>Site name</div><div>{BODY_HTML}</div><div>Small print</div></div>",
    f"<div class=notice><div><h1>Cookies</h1><p>{BOILERPLATE_TEXT}</div></div><div>{BODY_HTML}</div>",
]


@pytest.mark.parametrize("html", PAGE_TEMPLATES, ids=range(len(PAGE_TEMPLATES)))
def test_extracts_article_from_single_page(html):
    page = Page(html)
    assert page.text_at(page.best_path()) == EXPECTED_TEXT


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<![bogus]>a <3 <B title='>'>b</B><?x?><!-->c<svg/>d<a href=", "a <3 bcd"),
        ("a<SCRIPT>'</scripts>'</Script >b<textarea><p>no", "ab"),
        ("a&#" + "9" * 9000 + ";", "a\N{REPLACEMENT CHARACTER}"),
        ("a" + '<a b="' * 100_000, "a"),
        ("a" + "<!--" * 100_000, "a"),
    ],
    ids=range(5),
)
def test_parses_malformed_html_in_single_pass(html, text):
    assert Page(html).text_at("") == text


@pytest.mark.parametrize("wrapper", ["form", 'div class="layout-sidebar"'])
def test_keeps_article_inside_boilerplate_like_wrapper(wrapper):
    article = "A sentence of the story. " * 9 + "The end."
    page = Page(
        f"<{wrapper}><div id=header><div><h1>Site</h1><p>Its motto</p></div></div>"
        f"<div><h1>Title</h1><p>{article}</p></div><div class=sidebar><p>Elsewhere</p></div>"
    )
    assert page.text_at(page.best_path() or "") == f"Title\n{article}"


@pytest.mark.parametrize(
    "opening",
    [
        '<div class="content-sidebar-wrap"><article>',
        '<div class="content-sidebar-wrap"><div>',
        '<div id="page" class="sidebar-right"><div>',
        '<div class="sticky-header"><form><div>',
        "<form><article>",
        "<form><div>",
    ],
)
def test_extracts_short_wrapped_article_without_h1(opening):
    boilerplate = f"<div class=sidebar><p>{BOILERPLATE_TEXT * 3}</div><div id=comments><article><p>{BOILERPLATE_TEXT * 3}"
    page = Page(
        f"<p>Motto</p>{MENU_HTML}{opening}<h2>Part</h2><p>The story itself.</p>{boilerplate}"
    )
    assert page.text_at(page.best_path()) == "Part\nThe story itself."


@pytest.mark.parametrize("container", ["article", "div class=post"])
@pytest.mark.parametrize(
    ("part", "text"),
    [
        ('<section id="related-work"><p>Earlier work.</section>', "\nEarlier work."),
        ('<h2 id="social-impact">Impact</h2>', "\nImpact"),
        ('<pre>x = 1 <span class="hljs-comment"># one</span></pre>', "\nx = 1 # one"),
        (
            '<table><tr class="header"><th>Year<tr><td class="comment">Dry</table>',
            "\nYear\nDry",
        ),
        (
            '<ul><li><a href="//a.test">A</a><li><a href="https://b.test">B</a></ul>',
            "\nA\nB",
        ),
        (
            "<h2>Data</h2><ul><li><a href=/a>A</a><li><a href=/b>B</a></ul>",
            "\nData\nA\nB",
        ),
        (
            f"<div><h2>Read more</h2>{'<a href=/a>The title of another page</a>' * 3}</div>",
            "",
        ),
        ('<div class="reader-comments"><p>First!</div><span class="ad">Buy</span>', ""),
        ('<div class="share-buttons">Share this</div><footer>Filed under</footer>', ""),
        (MENU_HTML, ""),
    ],
    ids=range(10),
)
def test_partial_class_or_id_match_does_not_drop_article_content(container, part, text):
    page = Page(f"<header>Site</header>{MENU_HTML}<{container}>{BODY_HTML}</p>{part}")
    assert page.text_at(page.best_path()) == EXPECTED_TEXT + text


def test_keeps_article_header_and_discussion_section():
    page = Page(
        "<header>Site</header><article><header class=entry-header><h1>Title</h1><p>Lead</header>"
        "<p>Body<section id=discussion><p>What it means</section></article>"
    )
    assert page.text_at(page.best_path()) == "Title\nLead\nBody\nWhat it means"


def test_host_template_drops_repeated_blocks_and_finds_article_in_aside(spark):
    def build_html(page_id: int, wrapper: str = "span") -> str:
        format_links = "<ul><li><a href=//a.test>{0} A</a><li><a href=//b.test>{0} B</a></ul>".format
        blocks = f"{format_links(page_id)}{format_links('Follow')}<div class=share-this-story>Tell a friend</div>"
        return f"<{wrapper}><div class=story><p>Story {page_id}</p>{blocks}</div>"

    cases = [
        ("http://a.test/", build_html(n), f"Story {n}\n{n} A\n{n} B") for n in range(5)
    ]
    cases.append(("http://a.test/", build_html(9, "aside"), "Story 9\n9 A\n9 B"))
    cases += [
        (
            "http://b.test/",
            build_html(0),
            f"{cases[0][2]}\nFollow A\nFollow B\nTell a friend",
        )
    ] * 3
    result_df = extract_main_text(
        create_df(spark, cases, "url string, html string, text string")
    )
    assert_rows_equal(result_df.drop("content_path"), cases)


def test_voting_matches_reference_with_multiple_templates_per_host(spark, spread_out):
    rng, templates, pages = random.Random(1), ["ab", "ca", "cd", "de"], []
    for page_id in range(300):
        blocks = rng.choice(templates[: 2 + page_id % 3])
        sizes = rng.sample(range(5, 60), len(blocks))
        sizes[0] += 60 * rng.randrange(2)
        texts = {
            block: f"{page_id}{block}".ljust(size, "x")
            for block, size in zip(blocks, sizes)
        }
        pages.append((f"http://{page_id % 3}.test/", texts))
    tied_pages = [
        {"a": "first", "b": "-"},
        {"a": "-", "b": "other"},
        {"a": "first", "b": "equal"},
    ]
    pages += [("http://tied.test/", texts) for texts in tied_pages]

    def get_longest_block(texts: dict) -> tuple:
        return max(texts.items(), key=lambda item: len(item[1]))

    cases = []
    for url, texts in pages:
        votes = Counter(
            block
            for block, _ in {
                get_longest_block(other) for host, other in pages if host == url
            }
        )
        candidates = [block for block in texts if votes[block] >= 0.2 * votes.total()]
        scores = [
            (len(texts[block]) * votes[block] ** 2, votes[block], block)
            for block in candidates
        ]
        html = "".join(
            f"<div class={block}>{text}</div>" for block, text in texts.items()
        )
        cases.append(
            (
                url,
                html,
                texts[max(scores)[2]] if scores else get_longest_block(texts)[1],
            )
        )
    assert (
        sum(
            case[2] != get_longest_block(texts)[1]
            for case, (_, texts) in zip(cases, pages)
        )
        > 20
    )
    result_df = extract_main_text(
        create_df(spark, cases, "url string, html string, text string")
    )
    assert_rows_equal(result_df.drop("content_path"), cases)


def test_extracts_article_split_across_containers():
    parts = "".join(
        f"<div class=part{n}><p>{BOILERPLATE_TEXT}</div><div class=ad>Buy</div>"
        for n in (1, 2)
    )
    page = Page(f"<div>Site</div><div class=a><h1>Title</h1>{parts}</div>")
    assert page.text_at(page.best_path()) == "\n".join(
        ["Title", *[BOILERPLATE_TEXT.strip()] * 2]
    )


def test_host_voting_selects_article_over_longer_comments(spark, spread_out):
    def build_html(page_id: int, article: str, comments: str) -> str:
        return f'<div class="z item-{page_id}"><p>{article}</div><div class="y"><p>{comments}</div>'

    long_text = BOILERPLATE_TEXT.strip()
    outlier = build_html(99, "Short.", BOILERPLATE_TEXT)
    typical_cases = [
        (
            f"http://a.test/{n}",
            build_html(n, BOILERPLATE_TEXT * n, "Nice."),
            BOILERPLATE_TEXT * n,
        )
        for n in range(1, 13)
    ]
    typical_cases = [(url, page, text.strip()) for url, page, text in typical_cases]
    cases = [
        *typical_cases,
        typical_cases[0],
        ("http://A.test/outlier", outlier, "Short."),
        ("http://a.test/empty", build_html(7, "", "Nice."), ""),
        ("http://a.test/other", "<section>Own layout.</section>", "Own layout."),
        ("http://b.test/", outlier, long_text),
        ("http://c.test/", "Bare text", "Bare text"),
        (None, outlier, long_text),
    ]
    schema = "url string, html string, key string, text int, content_path int"
    result_df = extract_main_text(
        create_df(spark, [(*case, 0, 0) for case in cases], schema)
    )
    assert result_df.columns == ["url", "html", "key", "text", "content_path"]
    assert_rows_equal(result_df.select("url", "html", "text"), cases)


def test_handles_long_sitewide_notice_and_shifted_article(spark):
    def build_html(prefix: str, page_id: int) -> str:
        return f"<div>{BOILERPLATE_TEXT}</div>{prefix}<div>{BOILERPLATE_TEXT * page_id}Story {page_id}</div>"

    def build_short_html(page_id: int) -> str:
        return f"<div class=a>{BOILERPLATE_TEXT}</div><div class=b>{BOILERPLATE_TEXT * (page_id > 17)}Story {page_id}</div>"

    cases = [
        (
            "http://a.test/",
            build_short_html(n),
            f"{BOILERPLATE_TEXT * (n > 17)}Story {n}",
        )
        for n in range(24)
    ]
    cases += [
        ("http://b.test/", build_html("", n), f"{BOILERPLATE_TEXT * n}Story {n}")
        for n in range(1, 9)
    ]
    cases.append(
        (
            "http://b.test/",
            build_html("<div>Sale!</div>", 9),
            f"{BOILERPLATE_TEXT * 9}Story 9",
        )
    )
    result_df = extract_main_text(
        create_df(spark, cases, "url string, html string, text string")
    )
    assert_rows_equal(result_df.drop("content_path"), cases)


def test_handles_edge_cases_and_very_long_pages(spark, tmp_path):
    texts = {
        None: "",
        "": "",
        f"<nav>{BOILERPLATE_TEXT}</nav>": "",
        "<p>😀&nbsp;é<![x": "😀 é",
    }
    texts["<article>" + "<p>A line." * 50_000] = "\n".join(["A line."] * 50_000)
    pages = [(n, f"http://{n}.test/", html) for n, html in enumerate(texts)]
    result_df = queries.page_texts(spark, write_corpus(tmp_path, pages=pages)).drop(
        "content_path"
    )
    assert_rows_equal(
        result_df, [(n, url, texts[html], len(texts[html])) for n, url, html in pages]
    )
