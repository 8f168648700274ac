"""Tests for main text extraction. All HTML pages, including malformed ones, are synthetic."""

import html
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dockflow.llm.main_text import extract_main_text, main_text
from dockflow.llm.queries import page_articles
from tests.llm.corpus import prose, table
from tests.support import read_table_rows, collect_tuples

FIRST = prose(1, 80)
SECOND = prose(2, 60)
CHATTER = prose(3, 15)
BODY = f"<p>{FIRST}</p><p>{SECOND}</p>"
HTML_FRAGMENTS = [
    " ",
    *'< > </ p a li td tr nav main div svg script !-- = " / &# x <a> <p> </b>'.split(),
]
LINKS = "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(30))


@pytest.mark.parametrize(
    "page",
    [
        f"<header>{CHATTER}</header><nav>{LINKS}</nav><article>{BODY}</article><aside>{prose(4, 500)}</aside>",
        f'<div class="cookie-notice">{CHATTER}</div><div>{BODY}</div><div id="userComments"><p>{prose(4, 500)}</div>',
        f'<div class="x1"><ul>{LINKS}</ul></div><div class="y">{BODY}</div><div class="z"><p>{CHATTER}</div>',
        f'<div class="y">{BODY}</div><div class="z">'
        + f"<div><b>Sam</b><p>{CHATTER}</p></div>" * 4
        + "</div>",
        f'<table><tr><td class="l">{CHATTER}<td class="m">{FIRST}<br><br>{SECOND}<td class="r">Log in</table>',
        f'<main><p>{FIRST}<div class="ad">{CHATTER}</div><p>{SECOND}<form><label>Your name</label></form></main>',
        f'<form><div class="has-sidebar"><article>{BODY}</article></div><p>{CHATTER}</form>',
        f'<article>{BODY}<p hidden>{CHATTER}<ul>{LINKS}</ul><section class="comments"><article>{CHATTER}</article>',
        f"<title>{CHATTER}</title><script>let a = '<p>{CHATTER}';</script><!-- <p>{CHATTER} -->{BODY}<style>p{{}}",
    ],
    ids=range(9),
)
def test_extracts_article_across_layouts(page):
    assert main_text(page) == f"{FIRST} {SECOND}"


@pytest.mark.parametrize(
    ("page", "article"),
    [
        (f"<article><h1>T</h1><div><p>{FIRST}</p></div></article>", f"T {FIRST}"),
        (
            f'<div class="a"><h1>T</h1><div class="b"><p>{FIRST}</p></div></div><div>{CHATTER}</div>',
            f"T {FIRST}",
        ),
        (
            f'<article><div class="intro">In short.</div><div class="body"><p>{FIRST}</div>',
            f"In short. {FIRST}",
        ),
        (
            f'<div class="a"><p>{FIRST}</div><div class="b">{f"<p>{FIRST}" * 10}</div>',
            " ".join([FIRST] * 11),
        ),
        (
            f'<div>My blog</div><div class="content-sidebar-wrap"><article><p>{FIRST}</article><aside>{SECOND}',
            FIRST,
        ),
        (
            f'<article class="post topic-social-policy"><header><h1>T</h1></header><p>{FIRST}</article>',
            f"T {FIRST}",
        ),
        (
            f'<form><div id="content"><p>{CHATTER}</div><div class="ad">{FIRST}</div></form>',
            CHATTER,
        ),
        (
            f'<article>{BODY}<section id="related-work"><h2 id="ads">H</h2><p>{SECOND}',
            f"{FIRST} {SECOND} H {SECOND}",
        ),
        (
            f'<article><p>{FIRST}<pre>x <span class="hljs-comment"># why</span></pre></article>',
            f"{FIRST} x # why",
        ),
        (
            f"<div>{BODY}</div>" + f'<div class="post"><p>{prose(5, 45)}</p></div>' * 6,
            f"{FIRST} {SECOND}",
        ),
        (
            f"<div>{BODY}</div><section>"
            + f"<article><p>{prose(5, 45)}</p></article>" * 6,
            f"{FIRST} {SECOND}",
        ),
        (
            f'<main><article><p>{FIRST}<div class="share-this">Tell a friend!</div></article><p>{CHATTER}',
            FIRST,
        ),
        (
            f'<div class="layout-sidebar"><div><p>{FIRST}</div><div class="sidebar">{SECOND}</div></div>© 2020',
            FIRST,
        ),
        (
            f"<article><div><header><h1>T</h1></header></div><div><p>{FIRST}</div></article>",
            f"T {FIRST}",
        ),
        (
            f'<header><h1>Site</h1></header><div id="content"><header><h1>T</h1></header><div><p>{FIRST}',
            f"T {FIRST}",
        ),
    ],
    ids=range(15),
)
def test_treats_class_and_id_as_hints_and_keeps_full_article(page, article):
    assert main_text(page) == article


@pytest.mark.parametrize("subject", ["navigation", "menu", "pagination"])
def test_keeps_section_with_navigation_id_only_if_prose(subject):
    prefix = f'<article><p>{FIRST}</p><section id="{subject}"><h2>About</h2>'
    assert (
        main_text(f"{prefix}<p>{SECOND}</p></section></article>")
        == f"{FIRST} About {SECOND}"
    )
    assert main_text(f"{prefix}<ul>{LINKS}</ul></section></article>") == FIRST


def test_keeps_main_content_when_only_article_element_is_teaser():
    assert f"{FIRST} {SECOND}" in main_text(
        f"<div>{BODY}</div><div><article><p>{CHATTER}</article></div>"
    )


def test_keeps_short_blocks_within_main_content():
    content = f"<h1>Title</h1><p>{FIRST}<h2>More</h2><ul><li>one<li>two</ul><table><tr><td>3<td>4</table><p>No."
    page = f'<div class="a">Welcome</div><div class="b">{content}</div>'
    assert main_text(page) == f"Title {FIRST} More one two 3 4 No."


def test_normalizes_entities_whitespace_and_inline_tags():
    page = '<P title="a > b"> Fish &amp;\n chi<B>ps</B>&#33; 1 < 2 &lt;p&gt;<br/>for <a href=x>two</a> \t people</P>'
    assert main_text(page) == "Fish & chips! 1 < 2 <p> for two people"


def test_decodes_numeric_character_references_of_any_length():
    assert (
        main_text(f"<p>&#{'0' * 5000}65; &#{'9' * 5000}; &#0; &#128512;")
        == "A \ufffd \ufffd 😀"
    )


@pytest.mark.parametrize(
    "empty",
    ["<svg><title/><path/></svg>", '<script src="a.js" />', '<iframe src="/a"/>'],
)
def test_keeps_content_after_self_closing_element(empty):
    assert (
        main_text(f"{empty}<article>{BODY}</article><script>track()</script>")
        == f"{FIRST} {SECOND}"
    )


@pytest.mark.parametrize("state", ["comments-open", "ad-free", "sidebarCollapsed"])
def test_page_state_class_is_not_treated_as_boilerplate(state):
    page = f'<div class="{state}"><article>{BODY}</article><div class="modal modal-open">{prose(4, 500)}</div></div>'
    assert main_text(page) == f"{FIRST} {SECOND}"


@pytest.mark.parametrize("player", ["audio", "canvas", "object", "video"])
def test_drops_media_fallback_text(player):
    page = f"<article><p>{FIRST} <{player}>Your browser cannot show this.</{player}> {SECOND}</p></article>"
    assert main_text(page) == f"{FIRST} {SECOND}"


@pytest.mark.parametrize("filler", ["<div>", "<b>", "</p>", "<a href=x></a>", "<i x='"])
def test_parses_long_and_deeply_nested_pages_without_truncation(filler):
    assert main_text(f"{filler * 30_000}'><p>{FIRST}").endswith(FIRST)


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    text = main_text("".join(fragments))
    assert text == " ".join(text.split())


def test_extracts_article_element_from_sample_pages(spark, larger_sample):
    expected = []
    for page in read_table_rows(larger_sample, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert collect_tuples(page_articles(spark, larger_sample)) == sorted(expected)


def build_non_semantic_pages(data_dir):
    """Yield (page ID, HTML, text blocks per tag path) for sample articles rewrapped in non-semantic markup."""
    for page in read_table_rows(data_dir, "pages"):
        markup = re.search("</h1>(.*)</article>", page["html"], re.DOTALL)[1]
        paragraphs = [
            " ".join(html.unescape(re.sub("<[^>]*>", " ", part)).split())
            for part in markup.split("<p>")[1:]
        ]
        sections = {
            "x": [prose(page["page_id"], 8)],
            "y": list(filter(None, paragraphs)),
            "z": ["Imprint", "Terms"],
        }
        markup = (
            f'<div class="{name}"><p>'
            + "<p>".join(map(html.escape, sections[name]))
            + "</div>"
            for name in sections
        )
        yield page["page_id"], "".join(markup), list(sections.values())


def reference_extract_by_ratio(paths, threshold=0.5):
    def score(blocks):
        length = len("".join(blocks))
        punct_count = 1 + len(re.findall("[.,;:!?]", "".join(blocks)))
        return (
            (length * punct_count) ** 0.1
            * (length / len(blocks) * punct_count / len(blocks)) ** 0.4
            if blocks
            else 0
        )

    return " ".join(
        " ".join(blocks)
        for blocks in paths
        if score(blocks) >= threshold * max(map(score, paths))
    )


def test_ratio_scoring_extracts_articles_from_non_semantic_pages(spark, larger_sample):
    pages = sorted(build_non_semantic_pages(larger_sample))
    pages_df = table(
        spark,
        [page[:2] for page in pages],
        page_id=pa.int64(),
        html=pa.string(),
        url=pa.string(),
    )
    actual, unfiltered = (
        [text for _, _, text in collect_tuples(extract_main_text(pages_df, threshold))]
        for threshold in (0.5, 0)
    )
    assert actual == [reference_extract_by_ratio(paths) for _, _, paths in pages]
    # Skip short articles and those made of teaser-length lines: no ratio can distinguish them from the teaser.
    bodies = enumerate(paths[1] for _, _, paths in pages)
    articles = {
        index: " ".join(body)
        for index, body in bodies
        if len("".join(body)) > max(600, 100 * len(body))
    }
    assert len(articles) > 100
    assert all(
        actual[index] == article != unfiltered[index]
        for index, article in articles.items()
    )


def test_threshold_affects_every_sample_page(larger_sample):
    assert all(
        main_text(page["html"], 0) != main_text(page["html"])
        for page in read_table_rows(larger_sample, "pages")
    )


def test_preserves_rows_for_pages_without_content(spark):
    def run_extraction(rows):
        return collect_tuples(
            extract_main_text(
                table(
                    spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string()
                )
            )
        )

    rows = [
        (None, None, None),
        (1, "u", ""),
        (1, "u", ""),
        (2, "v", f"<nav>{LINKS}</nav><footer>Bye.</footer>"),
    ]
    assert run_extraction(rows) == [(*row[:2], "") for row in rows]
    assert run_extraction([]) == []
