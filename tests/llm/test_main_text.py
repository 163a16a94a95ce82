"""The pages here are made up for the tests, and some are broken on purpose."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from doorstep.llm import queries
from doorstep.llm.main_text import (
    ANCESTOR_SHARES,
    ScoredPage,
    extract_main_text,
    extract_page_text,
)
from doorstep.llm.page_tree import PageTree
from tests.llm.samples import get_query_plan
from tests.support.builders import read_rows
from tests.support.compare import assert_rows_equal

FIRST_PARAGRAPH = (
    "The river rose through the night, and by morning, the lower town was under water."
)
SECOND_PARAGRAPH = (
    "Boats were brought from the lake, though few of the crews had rowed before."
)
BOILERPLATE_TEXT = "This is not the article, however long it runs, and however many commas, at that, it has."
MENU_HTML = '<ul><li><a href="/">Home</a><li><a href="/news">News</a><li><a href="/x">Sport</a></ul>'
ARTICLE_HTML = f"<h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
COMMENT_HTML = f"<div><b>reader 7</b><p>{BOILERPLATE_TEXT}</p></div>"
COOKIE_NOTICE = (
    "We use cookies to remember you."
    + " They are shared, as we see fit, with others." * 20
)
BYLINE = "Posted by a reader from the upper town, who has lived there for many years, at 10:15"
HTML_FRAGMENTS = [*"<>/=&\"' a", "<p>", "</p>", "<li>", "</div>", "<div ", "<svg>"]


@pytest.mark.parametrize(
    "page",
    [
        f"<nav>{BOILERPLATE_TEXT}</nav><article>{ARTICLE_HTML}</article><footer><p>{BOILERPLATE_TEXT}</footer>",
        f"<div>{MENU_HTML}</div><div>{ARTICLE_HTML}</div><div>Copyright, 2024</div>",
        f"<div><p>{BOILERPLATE_TEXT}</p></div><div>{ARTICLE_HTML}</div>",
        f'<div class="post">{ARTICLE_HTML}</div><div id="userComments">{f"<p>{BOILERPLATE_TEXT}" * 30}</div>',
        f'<main><article>{ARTICLE_HTML}<section class="comments"><article>{BOILERPLATE_TEXT}</article></section>',
        f'<article><h1>Flood</h1><p>{FIRST_PARAGRAPH}<div class="ad-slot">{BOILERPLATE_TEXT}</div>{MENU_HTML}<p>{SECOND_PARAGRAPH}',
        f"<article><header><h1>Flood</h1><p>By a reporter</header><div><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</div>",
        f"<article><h1>Flood</h1><section><p>{FIRST_PARAGRAPH}</section><section><p>{SECOND_PARAGRAPH}</section></article>",
        f'<div><h1>Flood</h1><div class="part"><p>{FIRST_PARAGRAPH}</div><div class="part"><p>{SECOND_PARAGRAPH}</div>',
        f'<form><div class="page has-sidebar"><div>{ARTICLE_HTML}</div><aside>{BOILERPLATE_TEXT}</aside></form>',
        f'<div class="sidebar-layout"><main>{ARTICLE_HTML}</main><div role="complementary">{BOILERPLATE_TEXT}</div>',
        f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<tr><td>Contact</table>",
        f'<TITLE>{BOILERPLATE_TEXT}</TITLE><script>x="<p>{BOILERPLATE_TEXT}"</script><!-- <p>{BOILERPLATE_TEXT} -->{ARTICLE_HTML}',
        f'<div>{ARTICLE_HTML}<p hidden>{BOILERPLATE_TEXT}<p style="display: none">{BOILERPLATE_TEXT}</p><button>More</button>',
        f'<div title="a > b">{ARTICLE_HTML}<form><p>{BOILERPLATE_TEXT}<textarea><p></textarea></form></div></b></i>',
        f"<div><h1>Flood</h1>{FIRST_PARAGRAPH}<br>\n<br/>{SECOND_PARAGRAPH}<br></div>",
        "<div>" * 5000 + ARTICLE_HTML,
        f"<div>{ARTICLE_HTML}</div><div>{COMMENT_HTML * 3}</div>",
        f'<div class="x1">{ARTICLE_HTML}</div><div class="x2"><div>{COMMENT_HTML * 40}</div></div>',
        f"<article>{ARTICLE_HTML}</article><div>{f'<p>{BOILERPLATE_TEXT}' * 40}</div>",
        f"<article>{ARTICLE_HTML}<section><article><p>{BOILERPLATE_TEXT}</article></section></article>",
        f"<main>{ARTICLE_HTML}<h2>Comments (2)</h2><p>{BOILERPLATE_TEXT}<p>{BOILERPLATE_TEXT}</main>",
        f"<main>{ARTICLE_HTML}<div><h3>12 Kommentare</h3></div><div><p>{BOILERPLATE_TEXT}</div></main>",
        f"<article><h1>Flood</h1><p>{FIRST_PARAGRAPH}<h3>Related stories</h3>{MENU_HTML}<p>{SECOND_PARAGRAPH}</article>",
        f"<article><h1>Flood</h1><p>{FIRST_PARAGRAPH}<div><i>Advertisement</i><p>{BOILERPLATE_TEXT}</div><p>{SECOND_PARAGRAPH}",
        f'<article><h1>Flood</h1><p>{FIRST_PARAGRAPH}<div><a href="/shop">Dry boots, cheap.</a></div><p>{SECOND_PARAGRAPH}',
        f"<div>We use cookies. <button>Accept</button></div>{ARTICLE_HTML}<div>© The Paper</div>",
        f'<div>{ARTICLE_HTML}<div class="commentlist">{BOILERPLATE_TEXT}</div><div id="subnav">{BOILERPLATE_TEXT}</div></div>',
        f'<div class="post social-science"><h2>Flood</h2><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</div>',
        f'<div class="sidebar-right"><div id="content"><h2>Flood</h2><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</div></div>',
        f"<form>{MENU_HTML}<div><h2>Flood</h2><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</div></form>",
        f'<div class="commentary">{ARTICLE_HTML}</div><div class="widget">{BOILERPLATE_TEXT * 3}</div>',
        f'<article class="post comments-open">{ARTICLE_HTML}</article><div id="comments">{COMMENT_HTML * 9}</div>',
        f'<article class="topic-social">{ARTICLE_HTML}</article><div class="comments">{COMMENT_HTML * 9}</div>',
        f'<div class="comments-open">{ARTICLE_HTML}</div><div class="comments">{COMMENT_HTML * 9}</div>',
        f"<article><h1>Flood</h1><p>{FIRST_PARAGRAPH}<svg><title/></svg><p>{SECOND_PARAGRAPH}</article>",
        f"<main><div>We use cookies. <button>Accept</button></div>{ARTICLE_HTML}</main>",
        f"<article>{ARTICLE_HTML}<div><p>This site uses cookies.</p></div></article>",
        f"<article><h1>Flood</h1><div><p>{COOKIE_NOTICE}</p></div><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</article>",
        f"<div>{COOKIE_NOTICE}</div>{ARTICLE_HTML}",
        f"<main><p>We use cookies to improve this site.</p>{ARTICLE_HTML}</main>",
        f'<main><div class="site-notice"><p>{BOILERPLATE_TEXT}</div>{ARTICLE_HTML}<p class="notice">{BOILERPLATE_TEXT}</main>',
        f'<h1>Flood</h1><div class="sidebar">{f"<p>{BOILERPLATE_TEXT}" * 6}</div><div><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</div>',
        f'<div class="widget"><article><h1>Else</h1><p>{BOILERPLATE_TEXT}</div><h2>Flood</h2><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}',
        f"<article><h1>Flood</h1><p>{FIRST_PARAGRAPH}<svg><title>Icon</svg><script src=/a/>x</script><p>{SECOND_PARAGRAPH}",
        f"<div>{COOKIE_NOTICE}</div><div>{ARTICLE_HTML}</div>",
        f"<main>{ARTICLE_HTML}<div><h2>Privacy</h2><p>We use cookies.<p>{BOILERPLATE_TEXT}<button>OK</button></div>",
        f"<div>{ARTICLE_HTML}</div><div>{f'<div><b>{BYLINE}</b><p>{BOILERPLATE_TEXT}</div>' * 3}</div>",
        f"<div>{ARTICLE_HTML}</div><div>{f'<div><p>{BYLINE} a.m.<p>{BOILERPLATE_TEXT}</div>' * 3}</div>",
        f"<article>{ARTICLE_HTML}<div><i>Advertisement</i><p>{BOILERPLATE_TEXT * 9}</div></article>",
        f'<h1>Flood</h1><p>{FIRST_PARAGRAPH} <i class="ad">Buy boots!</i><p><a class="share">Share</a>{SECOND_PARAGRAPH}',
        f'<div class="header"><h1>Paper</h1><p>News.</div><div><h2>Flood</h2><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}',
    ],
    ids=lambda page: page[:40],
)
def test_extracts_only_article_text(page):
    assert (
        extract_page_text(page) == f"Flood\n\n{FIRST_PARAGRAPH}\n\n{SECOND_PARAGRAPH}"
    )


@pytest.mark.parametrize(
    "markup, blocks",
    [
        (
            '<p>See <a href="a">the report</a> and <a href="b">the long reply to it</a>.',
            1,
        ),
        ('<p><a href="a">The full report</a>', 1),
        ("<p>© 2024 The Paper. All rights reserved.<p>Bakers use cookies as bait.", 2),
        ("<h2>Comments by the mayor</h2><p>None.", 2),
        ("<p>Comments<p>Advertisement", 2),
        (
            "<div><div><b>Step 1</b><p>Row.</div><div><b>Step 2</b><p>Bail.</div></div>",
            4,
        ),
        (
            f'<section id="market-share"><h2>Who sells boats</h2><p>{SECOND_PARAGRAPH}</section>',
            2,
        ),
        (f'<div id="social-impact"><p>{SECOND_PARAGRAPH}</div>', 1),
        (
            f'<section id="advertising"><h2>Advertising</h2><p>{SECOND_PARAGRAPH}</section>',
            2,
        ),
        (f'<div id="navigation"><h2>Navigation</h2><p>{SECOND_PARAGRAPH}</div>', 2),
        (
            f"<div><p>Most sites use cookies.<p>{SECOND_PARAGRAPH} (Photo © Agency)</div>",
            2,
        ),
        ('<h2 id="social">Neighbours</h2><p>They helped.', 2),
        (
            '<table><tr class="header"><th>Day<th>Level<tr class="odd"><td>1<td>4 m</table>',
            4,
        ),
    ],
)
@pytest.mark.parametrize("container", ["article", "div"])
def test_preserves_content_resembling_boilerplate(container, markup, blocks):
    text = extract_page_text(
        f"{MENU_HTML}<{container}>{ARTICLE_HTML}{markup}</{container}>"
    )
    assert len(text.split("\n\n")) == 3 + blocks


@pytest.mark.parametrize(
    "page",
    [
        f'{MENU_HTML}<div class="sidebar"><div class="content"><p>{BOILERPLATE_TEXT}<p>{BOILERPLATE_TEXT}</div></div>',
        f'{MENU_HTML}<div class="comment-list"><div class="text"><p>{BOILERPLATE_TEXT}<p>{BOILERPLATE_TEXT}</div></div>',
        f"{MENU_HTML}<form><h2>Sign in</h2><p>{BOILERPLATE_TEXT}<p>{BOILERPLATE_TEXT}<input></form>",
    ],
)
def test_page_without_article_returns_empty_text(page):
    assert extract_page_text(page) == ""


@pytest.mark.parametrize(
    "sentence",
    [
        'It is a <span class="share-price">42 dollar</span> price, says <a class="popup">he</a>.',
        '<a class="popup" href="/mayor">The mayor</a> said so.',
        'They chose from the <span class="menu">Daily Menu</span> Board.',
    ],
)
def test_boilerplate_class_names_do_not_remove_words_within_a_sentence(sentence):
    text = extract_page_text(f"<article>{ARTICLE_HTML}<p>{sentence}</article>")
    assert text.split("\n\n")[-1] == re.sub("<[^>]*>", "", sentence)


# A paragraph is a tuple of word, comma and linked-word counts.
# A container is a list of paragraphs or nested containers.
PARAGRAPH_STRATEGY = st.tuples(st.integers(1, 90), st.integers(0, 3), st.integers(0, 5))
CONTAINER_STRATEGY = st.recursive(
    st.lists(PARAGRAPH_STRATEGY, min_size=1, max_size=3),
    lambda inner: st.lists(inner | PARAGRAPH_STRATEGY, min_size=1, max_size=3),
)


def markup_of(node):
    if isinstance(node, list):
        return f"<div>{''.join(map(markup_of, node))}</div>"
    n_words, n_commas, n_linked_words = node
    return f'<p>{"word " * n_words}{"and, " * n_commas}<a href="/">{"link" * n_linked_words}</a>.</p>'


def reference_node_score(node, level=-1):
    if isinstance(node, list):
        return sum(reference_node_score(child, level + 1) for child in node)
    text_length = len(re.sub("<[^>]*>", "", markup_of(node)))
    score = (
        text_length / 50
        if text_length < 25
        else 1 + node[1] + min(text_length / 100, 3)
    )
    return score * ANCESTOR_SHARES[level] if level < len(ANCESTOR_SHARES) else 0


def reference_scores(container):
    text = re.sub("<[^>]*>", "", markup_of(container))
    yield reference_node_score(container) * (1 - 4 * text.count("link") / len(text))
    for child in container:
        if isinstance(child, list):
            yield from reference_scores(child)


@given(CONTAINER_STRATEGY)
def test_scores_match_recursive_reference(container):
    tree = PageTree(markup_of(container))
    scores = ScoredPage(tree).scores
    actual = [
        scores.get(element, 0) for element in tree.elements if element.tag == "div"
    ]
    assert actual == pytest.approx(list(reference_scores(container)))


def test_selects_first_container_when_scores_tie():
    tied_paragraph = FIRST_PARAGRAPH.replace("river", "flood")
    for first, second in (
        (FIRST_PARAGRAPH, tied_paragraph),
        (tied_paragraph, FIRST_PARAGRAPH),
    ):
        assert (
            extract_page_text(
                f"<article><p>{first}</article><article><p>{second}</article>"
            )
            == first
        )


def test_preserves_block_order_and_short_lines():
    page = """<article><h1> A &amp;\n B </h1><p><b>un<i>closed<br>line<p>1 < 2 &#x1F600;&lt;p&gt;
        <ul><li>x<li>see <a href="/y">y</a></ul>loose<blockquote>Yes.</blockquote></article>"""
    blocks = [
        "A & B",
        "unclosed line",
        "1 < 2 \U0001f600<p>",
        "x",
        "see y",
        "loose",
        "Yes.",
    ]
    assert extract_page_text(page) == "\n\n".join(blocks)


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_normalises_whitespace_for_arbitrary_markup(fragments):
    for block in extract_page_text("".join(fragments)).split("\n\n"):
        assert block == " ".join(block.split())


def test_extracts_edge_case_pages_without_a_shuffle(spark, capsys):
    rows = [
        (1, "u", None, ""),
        (2, None, "", ""),
        (None, "u", f"<nav>{MENU_HTML}</nav><footer>{BOILERPLATE_TEXT}</footer>", ""),
        (3, "u", "bare text", "bare text"),
        (3, "u", "bare text", "bare text"),
        (
            4,
            "u",
            f"<p>{FIRST_PARAGRAPH}" * 20_000,
            "\n\n".join([FIRST_PARAGRAPH] * 20_000),
        ),
        (5, "u", f"<p>&#{'9' * 5000};", "�"),
    ]
    pages_df = spark.createDataFrame(
        rows, "page_id long, url string, html string, text string"
    )
    assert_rows_equal(extract_main_text(pages_df), [(*row[:2], row[3]) for row in rows])
    assert_rows_equal(extract_main_text(pages_df.limit(0)), [])
    assert "Exchange" not in get_query_plan(extract_main_text(pages_df), capsys)


def test_extracts_articles_from_sample_pages(spark, corpus_dir):
    expected = []
    for row in read_rows(corpus_dir, "pages"):
        article = re.search("(?s)<article>(.*)</article>", row["html"])[1]
        blocks = (
            re.sub("<[^>]*>", "", block) for block in re.split("</?(?:p|h1)>", article)
        )
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        expected.append((row["page_id"], row["url"], text, len(text)))
    assert_rows_equal(queries.page_articles(spark, corpus_dir), expected)
