"""Tests for main text extraction from HTML. All pages are synthetic."""

import html
import re

import pyarrow.parquet as pq
import pytest

from matchlake.llm import queries
from matchlake.llm.html_text import extract_main_text, extract_page_text
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import CONFLICTING_COLUMNS, documents

FIRST_PARAGRAPH = (
    "The river rose in the night and by the morning it had covered all of the meadow. "
    * 2
    + "It was cold."
)
SECOND_PARAGRAPH = (
    "When the water fell again, the farmers went out to see what was left of their hay. "
    * 2
    + "Little was."
)
MEDIUM_PARAGRAPH = "They said that it was the worst of the floods that anyone in the valley could recall."
KEYWORDS = "cheap boots raincoats umbrellas buckets pumps sandbags " * 4
LINKS = (
    '<div><a href="/a">Home</a> | <a href="/b">All of the news that we have</a></div>'
)


def wrap_paragraphs(*texts: str) -> str:
    return "".join(text if text.startswith("<") else f"<p>{text}</p>" for text in texts)


@pytest.mark.parametrize(
    ("blocks", "kept"),
    [
        (
            [FIRST_PARAGRAPH, "Short.", "Shorter.", SECOND_PARAGRAPH],
            [FIRST_PARAGRAPH, "Short.", "Shorter.", SECOND_PARAGRAPH],
        ),
        ([LINKS, "Short.", FIRST_PARAGRAPH, "Also short.", LINKS], [FIRST_PARAGRAPH]),
        ([LINKS, "<h1>Flood</h1>", FIRST_PARAGRAPH], ["Flood", FIRST_PARAGRAPH]),
        ([FIRST_PARAGRAPH, "<h2>More</h2>", LINKS], [FIRST_PARAGRAPH]),
        (
            [FIRST_PARAGRAPH, "Short.", MEDIUM_PARAGRAPH, LINKS],
            [FIRST_PARAGRAPH, "Short.", MEDIUM_PARAGRAPH],
        ),
        ([FIRST_PARAGRAPH, LINKS, MEDIUM_PARAGRAPH, LINKS], [FIRST_PARAGRAPH]),
        ([LINKS, MEDIUM_PARAGRAPH, LINKS], [MEDIUM_PARAGRAPH]),
        ([FIRST_PARAGRAPH, KEYWORDS], [FIRST_PARAGRAPH]),
        (
            [
                FIRST_PARAGRAPH,
                f'<p><a href="/x">{SECOND_PARAGRAPH}</a></p>',
                f"© {SECOND_PARAGRAPH}",
            ],
            [FIRST_PARAGRAPH],
        ),
    ],
)
def test_classifies_blocks_by_heuristics_and_context_without_semantic_markup(
    blocks, kept
):
    assert extract_page_text(wrap_paragraphs(*blocks)).split("\n") == kept


@pytest.mark.parametrize(
    "article",
    ["<article>{}</article>", "<main>{}</main>", '<div class="post-content">{}</div>'],
)
def test_removes_boilerplate_that_resembles_prose(article):
    body = wrap_paragraphs(
        "<h1>Flood</h1>",
        FIRST_PARAGRAPH,
        f'<div class="ad-slot">{SECOND_PARAGRAPH}</div>',
        "Short.",
        LINKS,
        "The end.",
    )
    page = wrap_paragraphs(
        f"<head><title>T</title><style>p {{}}</style><script>s = '</p>{SECOND_PARAGRAPH}'</script></head>",
        '<body class="menu-open"><div class="has-sidebar">',
        *(
            f"<{tag}><p>{SECOND_PARAGRAPH}</p></{tag}>"
            for tag in ("header", "nav", "aside", "form", "noscript")
        ),
        f'<div id="cookieNotice">{SECOND_PARAGRAPH}</div><div style="display: none">{SECOND_PARAGRAPH}</div><!-- {SECOND_PARAGRAPH} -->',
        article.format(
            f'{body}<section class="comments"><article><p>{SECOND_PARAGRAPH}</p></article></section>'
        ),
        f"<footer>{SECOND_PARAGRAPH}</footer>",
    )
    assert extract_page_text(page).split("\n") == [
        "Flood",
        FIRST_PARAGRAPH,
        "Short.",
        "The end.",
    ]


def test_unmarked_article_keeps_short_boundary_blocks_and_drops_comments():
    article = wrap_paragraphs("Monday.", FIRST_PARAGRAPH, "The end.")
    page = f"<div>Welcome</div><div>{article}</div><div>Print</div><h3>2 Comments</h3><div>{SECOND_PARAGRAPH}</div>"
    assert extract_page_text(page).split("\n") == [
        "Monday.",
        FIRST_PARAGRAPH,
        "The end.",
    ]


@pytest.mark.parametrize(
    ("head", "kept"),
    [
        ('<h1 class="entry-title">Flood</h1>', ["Flood"]),
        ('<header><h1 class="entry-title">Flood</h1></header>', ["Flood"]),
        ("<article><h1>Flood</h1><h2>Hay lost</h2></article>", ["Flood", "Hay lost"]),
        ('<div class="post-title"><h1>Flood</h1>Monday.</div>', ["Flood", "Monday."]),
    ],
)
@pytest.mark.parametrize("body", [[FIRST_PARAGRAPH, "The end."], [MEDIUM_PARAGRAPH]])
def test_falls_back_to_heuristics_when_only_title_has_semantic_markup(head, kept, body):
    page = f'{head}{LINKS}<div class="text">{wrap_paragraphs(*body)}</div><p>{KEYWORDS}</p>'
    assert extract_page_text(page).split("\n") == [*kept, *body]


@pytest.mark.parametrize(
    ("blocks", "kept"),
    [
        (
            [
                "<h4>12 Comments</h4>",
                FIRST_PARAGRAPH,
                "<h4>12 Comments</h4>",
                SECOND_PARAGRAPH,
            ],
            [FIRST_PARAGRAPH],
        ),
        (
            ["Monday.", "<h2>Kommentar</h2>", FIRST_PARAGRAPH],
            ["Monday.", FIRST_PARAGRAPH],
        ),
        (
            [FIRST_PARAGRAPH, "<h2>3. Comments</h2>", SECOND_PARAGRAPH],
            [FIRST_PARAGRAPH, "3. Comments", SECOND_PARAGRAPH],
        ),
        (
            [
                FIRST_PARAGRAPH,
                "<h3>Comments</h3>",
                MEDIUM_PARAGRAPH,
                "<h3>Later</h3>",
                SECOND_PARAGRAPH,
            ],
            [FIRST_PARAGRAPH, "Later", SECOND_PARAGRAPH],
        ),
        (
            [
                FIRST_PARAGRAPH,
                "<h3>Comments</h3>",
                MEDIUM_PARAGRAPH,
                "<h2>Later</h2>",
                SECOND_PARAGRAPH,
            ],
            [FIRST_PARAGRAPH, "Later", SECOND_PARAGRAPH],
        ),
        (
            [
                FIRST_PARAGRAPH,
                f"<div><h3>Comments</h3><div>{MEDIUM_PARAGRAPH}</div>Reply</div><div>{SECOND_PARAGRAPH}</div>",
            ],
            [FIRST_PARAGRAPH, SECOND_PARAGRAPH],
        ),
        (
            [
                FIRST_PARAGRAPH,
                "<h2>1.234 Kommentare</h2><h3>Leave a reply</h3><h3>Ann</h3>",
                SECOND_PARAGRAPH,
            ],
            [FIRST_PARAGRAPH],
        ),
    ],
)
def test_comments_heading_removes_only_the_comments_section(blocks, kept):
    assert extract_page_text(
        f"<article><h1>Flood</h1>{wrap_paragraphs(*blocks)}</article>"
    ).split("\n") == ["Flood", *kept]


def test_teaser_in_article_tag_does_not_replace_main_text():
    assert (
        extract_page_text(
            wrap_paragraphs(
                FIRST_PARAGRAPH,
                SECOND_PARAGRAPH,
                LINKS,
                "<article>Next week: drought</article>",
            )
        )
        == f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
    )


def test_extracts_main_text_from_page_wrapped_in_form():
    assert (
        extract_page_text(
            f"<form><nav>Menu</nav><main><p>{FIRST_PARAGRAPH}</p><form>{SECOND_PARAGRAPH}</form></main></form>"
        )
        == FIRST_PARAGRAPH
    )


@pytest.mark.parametrize(
    ("inner", "text"),
    [
        ("<p>a &amp;lt; b&nbsp;&#233;&#x1F642;</p>", "a &lt; b é🙂"),
        ("<p> one\n\t t<b>w</b>o<br>three <br> <br>four", "one two three\nfour"),
        ("<p><b>open<p>next</i></span><ul><li>x<li>y</ul>", "open\nnext\nx\ny"),
        (
            "<p>1 < 2<![odd]> <span class='ad'>Buy</span>holds</p><p>cut <a hre",
            "1 < 2 holds\ncut",
        ),
        ("<div>" * 20_000 + "deep" + "</b>" * 20_000, "deep"),
    ],
    ids=["references", "white space", "unclosed", "broken", "deep"],
)
def test_decodes_and_normalizes_text(inner, text):
    assert extract_page_text(f"<article>{inner}") == text


def test_handles_edge_case_rows_and_long_pages(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "<nav>x</nav>"),
        (None, wrap_paragraphs(FIRST_PARAGRAPH)),
        *[(4, wrap_paragraphs(*[FIRST_PARAGRAPH] * 9000))] * 2,
    ]
    pages_df = documents(spark, rows, "text bigint, html string").selectExpr(
        "*", "text AS page_id"
    )
    result_df = extract_main_text(pages_df)
    long_text = "\n".join([FIRST_PARAGRAPH] * 9000)
    assert collect_sorted_rows(result_df, "page_id", "text") == [
        (None, FIRST_PARAGRAPH),
        (1, ""),
        (2, ""),
        (3, ""),
        (4, long_text),
        (4, long_text),
    ]
    assert set(CONFLICTING_COLUMNS) < set(result_df.columns)
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_extracts_exact_article_text_from_sample_pages(spark, sample_folder):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<br?>", " ", b)).split())
                    for b in blocks
                ),
            )
        )

    pages = pq.read_table(f"{sample_folder}/pages.parquet").to_pylist()
    expected = sorted(
        (page["page_id"], page["url"], text := extract_article(page["html"]), len(text))
        for page in pages
    )
    assert collect_sorted_rows(queries.page_texts(spark, sample_folder)) == expected
