"""A small training set of labelled blocks, generated from synthetic pages with common web layouts.

Blocks are classified by counts and structure, never by their wording. The pages therefore use only two words, one for
article content and one for boilerplate, so each block's label can be read from its text.
"""

import random

from pyspark.sql import DataFrame, SparkSession

from tillcast.llm.html_blocks import FEATURES, extract_blocks
from tillcast.sources.tables import create_local_df

KEEP, DROP = "keep", "drop"
# Markup styles for page sections: HTML5 tags, class names, or no markers.
STYLES = ("tags", "tags", "classes", "bare")
SECTION_TAGS = {
    "menu": "nav",
    "header": "header",
    "sidebar": "aside",
    "footer": "footer",
    "story": "article",
}


def generate_example_blocks(
    spark: SparkSession, num_pages: int = 160, seed: int = 0
) -> DataFrame:
    """Generate synthetic pages and return the `FEATURES` and `label` (1 for main text) of each block."""
    rng = random.Random(seed)
    blocks = (
        block
        for i in range(num_pages)
        for block in extract_blocks(generate_example_page(rng, STYLES[i % 4]))
    )
    rows = [
        (*map(float, features), float(text.startswith(KEEP)))
        for text, features in blocks
    ]
    return create_local_df(spark, dict.fromkeys([*FEATURES, "label"], "double"), rows)


def generate_example_page(rng: random.Random, style: str) -> str:
    """Generate a page with an article and a random subset of menu, notices, ads, sidebar, comments and footer."""

    def make_text(word: str, min_words: int, max_words: int) -> str:
        return " ".join([word] * rng.randint(min_words, max_words))

    def maybe(html: str, probability: float = 0.5) -> str:
        return html if rng.random() < probability else ""

    def make_section(name: str, html: str) -> str:
        if style == "tags" and name in SECTION_TAGS:
            return f"<{SECTION_TAGS[name]}>{html}</{SECTION_TAGS[name]}>"
        return (
            f"<div>{html}</div>"
            if style == "bare"
            else f'<div class="{name}">{html}</div>'
        )

    def make_links(max_words: int) -> str:
        anchors = [
            f'<a href="/">{make_text(DROP, 1, max_words)}</a>'
            for _ in range(rng.randint(1, 4))
        ]
        link_list = "<ul><li>" + "<li>".join(anchors) + "</ul>"
        return rng.choice(
            [
                link_list,
                link_list,
                f"<div>{' | '.join(anchors)}</div>",
                f"<p>{' '.join(anchors)}</p>",
            ]
        )

    def make_heading() -> str:
        return rng.choice(["{}", "{}", '<a href="#">{}</a>']).format(
            make_text(KEEP, 1, 14)
        )

    def make_content() -> str:
        linked = f'{make_text(KEEP, 1, 12)} <a href="/">{make_text(KEEP, 1, 12)}</a> {make_text(KEEP, 1, 4)}'
        prose = [
            f"<{tag}>{text}</{tag}>"
            for text in (make_text(KEEP, 20, 150), make_text(KEEP, 1, 20), linked)
        ]
        other = [
            f"<h2>{make_heading()}</h2>",
            f"<ul><li>{make_text(KEEP, 1, 12)}<li>{make_text(KEEP, 1, 12)}</ul>",
            f"<blockquote>{make_text(KEEP, 5, 40)}</blockquote>",
            f"<table><tr><td>{make_text(KEEP, 1, 3)}<td>{make_text(KEEP, 1, 3)}</table>",
        ]
        return rng.choice(2 * prose + other)

    def make_noise(max_words: int) -> str:
        return rng.choice(["<p>{}</p>", "<div>{}</div>"]).format(
            make_text(DROP, 2, max_words)
        )

    tag = rng.choice(["p", "p", "p", "div"])
    marked = style != "bare"
    title = f"<h1>{make_heading()}</h1>"
    article = [
        make_section("header", title) if marked and rng.random() < 0.3 else title
    ]
    article.append(f"<{tag}>{make_text(KEEP, 1 if marked else 70, 120)}</{tag}>")
    article += [
        make_content() + maybe(make_section("advert", make_noise(25)), 0.1 * marked)
        for _ in range(rng.randint(0, 9))
    ]
    article += [
        maybe(make_section("related", make_links(9)), 0.2),
        maybe(make_links(6), 0.2),
    ]
    article.append(
        maybe(make_section("comments", make_noise(80) + make_noise(40)), 0.2 * marked)
    )
    before = [
        maybe(make_section("cookie", make_noise(40))),
        maybe(
            make_section(
                "header", maybe(f"<h1>{make_text(DROP, 1, 3)}</h1>") + make_noise(8)
            )
        ),
        maybe(make_section("menu", make_links(2)), 0.9),
        maybe(make_section("advert", make_noise(25))),
        maybe(f"<div>{make_noise(30)}</div>", 0.3),
    ]
    after = [
        maybe(
            make_section(
                "comments",
                f"<h3>{DROP}</h3>" + make_noise(80 if marked else 30) + make_noise(30),
            )
        ),
        maybe(
            make_section(
                "sidebar",
                f"<h3>{make_text(DROP, 1, 3)}</h3>"
                + make_links(8)
                + maybe(make_noise(50)),
            )
        ),
        maybe(f"<div>{make_noise(50)}</div>", 0.3),
        maybe(make_section("footer", make_noise(25) + maybe(make_links(2))), 0.9),
    ]
    return (
        "<html><body>"
        + "".join([*before, make_section("story", "".join(article)), *after])
        + "</body></html>"
    )
