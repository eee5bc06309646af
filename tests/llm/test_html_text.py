"""Tests for main-text extraction on sample pages, held-out generated pages and handwritten HTML."""

import html
import re
from random import Random

import pytest
from pyspark.sql.functions import lit

from tests.support import assert_same_rows, tuples
from tillcast.llm.corpus import read_pages
from tillcast.llm.html_blocks import extract_blocks
from tillcast.llm.html_examples import (
    KEEP,
    generate_example_blocks,
    generate_example_page,
)
from tillcast.llm.html_text import extract_main_text, is_main_text, train_block_tree
from tillcast.llm.queries import page_texts
from tillcast.sources.tables import create_local_df

ARTICLE_SENTENCE = "The river rose through the night and by morning had covered the lower fields and the road to the mill."
COOKIE_NOTICE = "We store small files on your device to learn how the site is used, and you may refuse them at any time."
MENU = '<ul><li><a href="/">Home</a><li><a href="/news">All news</a></ul>'
OPENING = f"<p>{ARTICLE_SENTENCE} {ARTICLE_SENTENCE}<p>Yes."
ENDING = f"<h2>Later</h2><p>{ARTICLE_SENTENCE} See <a href=/map>the map</a>.</p>"
ARTICLE_HTML = f"<h1>Flood</h1>{OPENING}{ENDING}"
ARTICLE_TEXT = f"Flood\n{ARTICLE_SENTENCE} {ARTICLE_SENTENCE}\nYes.\nLater\n{ARTICLE_SENTENCE} See the map."
LAYOUTS = {
    "tags": f"<header><h1>Site</h1></header><nav>{MENU}</nav><main><article>{ARTICLE_HTML}</article>"
    f"<section id=comments><article><p>{COOKIE_NOTICE}</article></section></main><aside>{COOKIE_NOTICE}</aside><footer>{COOKIE_NOTICE}",
    "classes": f"<div class=cookie-bar>{COOKIE_NOTICE}</div><div id=topNav>{MENU}</div><div class='post has-sidebar'>{ARTICLE_HTML}"
    f"<div class=ad-slot>{COOKIE_NOTICE}</div></div><div class=reader-comments><p>{COOKIE_NOTICE}</div>",
    "bare": f"<div>{MENU}</div><div><p>{COOKIE_NOTICE}</div><div>{ARTICLE_HTML}</div><div><p>{COOKIE_NOTICE}</p>{MENU}</div>",
    "teasers": f"<article><h2>Next</h2><p>{COOKIE_NOTICE}</article><article>{ARTICLE_HTML}</article><article>{COOKIE_NOTICE * 9}</article>",
    "long bare comments": f"<div>{ARTICLE_HTML}</div><div><h3>Two replies</h3><p>{COOKIE_NOTICE * 3}<p>{COOKIE_NOTICE * 3}</div>",
    "table": f"<table><tr><td>{MENU}<td>{ARTICLE_HTML}<td>{COOKIE_NOTICE}<tr><td>{COOKIE_NOTICE}</table>",
    "wrapped in a form": f"<form><div class=menu>{MENU}</div><div>{ARTICLE_HTML}</div><div id=footer>Imprint</div></form>",
    "furniture inside": f"<article>{ARTICLE_HTML}<form><label>Mail</label><button>Go</button></form>{MENU}<p hidden>{COOKIE_NOTICE}"
    f"</p><script>x='</p>{COOKIE_NOTICE}'</script><style>p{{}}</style><!-- {COOKIE_NOTICE} --><noscript>{COOKIE_NOTICE}</noscript></article>",
    "notice in a span": f"<article>{ARTICLE_HTML}<span class=cookie-notice>{COOKIE_NOTICE}</span></article>",
    "unclosed menu links": f"<nav><ul><li><a href=/>Home<li><a href=/n>News</ul></nav><article>{ARTICLE_HTML}</article>",
    "unclosed bare link": f"<div><a href=/>Home</div><div>{ARTICLE_HTML}</div>",
    "unclosed header": f"<header><h1>Site</h1>{MENU}<main><article>{ARTICLE_HTML}</article></main><footer>{COOKIE_NOTICE}",
    "unclosed hidden paragraph": f"<article><p hidden>{COOKIE_NOTICE}<br><br>{COOKIE_NOTICE}{ARTICLE_HTML}</article>",
    "title apart": f"<div>{MENU}</div><div><h1>Flood</h1><div>{OPENING}{ENDING}</div></div><div>{COOKIE_NOTICE}</div>",
    "title in a header": f"<header><h1>Site</h1></header><div class=post><header><h1>Flood</h1></header>"
    f"<div class=text>{OPENING}{ENDING}</div><div class=x7><p>{COOKIE_NOTICE}<p>{COOKIE_NOTICE}</div></div>",
    "post in parts": f"<div class=post><h1>Flood</h1><div>{OPENING}</div><div>{ENDING}</div></div><div>{COOKIE_NOTICE}</div>",
    "article in parts": f"<article><div><h1>Flood</h1>{OPENING}</div><div class=more>{ENDING}</div></article>{COOKIE_NOTICE}",
    "misnamed wrapper": f"<div class=sidebar-layout><article>{ARTICLE_HTML}</article></div><div id=comments>{COOKIE_NOTICE * 9}</div>",
    "titled teaser aside": f"<div>{ARTICLE_HTML}</div><aside><article><h1>Next</h1><p>{COOKIE_NOTICE}</article></aside>",
}


@pytest.fixture(scope="module")
def tree(spark):
    return train_block_tree(generate_example_blocks(spark))


def extract_page_text(tree, page: str) -> str:
    return "\n".join(
        text for text, features in extract_blocks(page) if is_main_text(tree, features)
    )


def test_extracts_exact_article_text_from_sample_pages(spark, medium_dir):
    expected = []
    for page_id, url, page in tuples(read_pages(spark, medium_dir)):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(page_texts(spark, medium_dir), expected)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(tree, layout):
    assert (
        extract_page_text(
            tree, f"<html><head><title>Site</title></head><body>{LAYOUTS[layout]}"
        )
        == ARTICLE_TEXT
    )


def test_extracts_cjk_text_with_inline_links(tree):
    sentence = "川の水は夜のうちに増えて朝には畑と道をおおっていた。"
    article = f"<h1>大水</h1><p>{sentence * 4}<a href=/map>地図</a>{sentence}<p>{sentence * 3}"
    for page in (
        f"<nav>{MENU}</nav><article>{article}</article>",
        f"<div>{article}</div><div>{COOKIE_NOTICE}</div>",
    ):
        assert (
            extract_page_text(tree, page)
            == f"大水\n{sentence * 4}地図{sentence}\n{sentence * 3}"
        )


@pytest.mark.parametrize("style", ["tags", "classes", "bare"])
def test_block_classification_accuracy_on_held_out_pages(tree, style):
    rng = Random(99)
    blocks = [
        block
        for _ in range(100)
        for block in extract_blocks(generate_example_page(rng, style))
    ]
    assert sum(
        is_main_text(tree, features) == text.startswith(KEEP)
        for text, features in blocks
    ) > 0.98 * len(blocks)


@pytest.mark.parametrize(
    ("inside", "text"),
    [
        (
            "<p> a&amp;b &lt;i&gt; &#233;&#xE9;&eacute; &amp;amp;\n\t c&nbsp;d </p>",
            "a&b <i> ééé &amp; c d",
        ),
        ("<p>un<b>bro</B>ken<br>line<br> <br>next<P>last", "unbroken line\nnext\nlast"),
        (
            "<p>1 < 2</i></div> and<![if x]> so<script>no</script> on<a href='cut off",
            "1 < 2 and so on",
        ),
        (
            "<p>a <span hidden>b <span>c</span> d</span><ins class=adsbygoogle>e</ins><span class=comment>f",
            "a f",
        ),
        (
            "<h2><a href=#one>One</a></h2><p>See <a href=/>the long list</a> here",
            "One\nSee the long list here",
        ),
        (f"{'<div>' * 5000}deep &#{'0' * 5000}65; &#{'9' * 5000};", "deep A \ufffd"),
    ],
    ids=[
        "references",
        "inline and unclosed tags",
        "broken markup",
        "unseen spans",
        "links",
        "deep nesting",
    ],
)
def test_text_is_decoded_and_normalised(tree, inside, text):
    assert extract_page_text(tree, f"<article>{inside}") == text


def test_preserves_word_order_without_duplicates_in_malformed_html(tree):
    rng = Random(5)
    tags = "a article aside br div h1 header hr li main p pre span svg table td tr ul".split()
    attrs = ["", "", " hidden", " href=/", " class=post", " class=notice", " class=ad"]
    for _ in range(3000):
        templates = (
            rng.choice(["<{}{}>", "<{}{}>", "</{}>"]) for _ in range(rng.randrange(25))
        )
        page = "".join(
            f"{template.format(rng.choice(tags), rng.choice(attrs))} {i} "
            for i, template in enumerate(templates)
        )
        positions = list(map(int, extract_page_text(tree, page).split()))
        assert positions == sorted(set(positions))


def test_handles_edge_case_rows_and_empty_input(spark, tree):
    long_page = "<article>" + f"<p>{ARTICLE_SENTENCE}" * 10_000
    rows = [
        (None, None, None),
        (1, "u", ""),
        (2, "u", MENU),
        (3, None, ARTICLE_HTML),
        (3, None, ARTICLE_HTML),
        (4, "u", long_page),
    ]
    pages_df = create_local_df(
        spark, {"page_id": "bigint", "url": "string", "html": "string"}, rows
    )
    texts = [
        "",
        "",
        "",
        ARTICLE_TEXT,
        ARTICLE_TEXT,
        "\n".join([ARTICLE_SENTENCE] * 10_000),
    ]
    expected = [(*row, text) for row, text in zip(rows, texts, strict=True)]
    assert_same_rows(
        extract_main_text(pages_df.withColumn("text", lit(1)), tree), expected
    )
    assert extract_main_text(pages_df.limit(0), tree).collect() == []
