"""All pages are synthetic test data, some with malformed HTML."""

import html
import random
import re

import pytest
from pyspark.sql import functions as F

from tailmark.llm import queries
from tailmark.llm.html_blocks import split_blocks
from tailmark.llm.main_text import extract_main_text
from tests.llm import brute_force
from tests.llm.corpora import prose, add_conflicting_columns
from tests.rows import create_df, collect_as_dict

FIRST, SECOND, CHATTER = (prose(seed, 60) for seed in (1, 2, 3))
NAV_LINKS_HTML = "<ul>" + "<li><a href='/x'>Section</a>" * 4 + "</ul>"
STORY = f"<h1>Title</h1><p>{FIRST}<p>{SECOND}</p>"
TOLD = f"Title\n{FIRST}\n{SECOND}"
TEASER_HTML = f"<article><h2><a href='/next'>Next</a></h2><p>{CHATTER}</article>"
RUSSIAN_TEXT = (
    "Вечером над рекой поднялся туман, и лодки вернулись к берегу раньше обычного. " * 3
)

PAGES = {
    **{
        f"story in {opening_tag}": (
            f"{NAV_LINKS_HTML}<{opening_tag}>{article_html}<div class='sidebar-left'>{CHATTER}</div>",
            TOLD,
        )
        for opening_tag, article_html in [
            ("div class='content-sidebar-wrap'", f"<article>{STORY}</article>"),
            ("div class='site sidebar-right'", f"<article>{STORY}</article>"),
            ("div class='right-sidebar'", f"<article>{STORY}</article>"),
            ("form", f"<article>{STORY}</article>"),
            ("form id='page'", STORY),
            ("div", f"<article class='post comments-open'>{STORY}</article>"),
        ]
    },
    "main beside a teaser": (f"<main>{STORY}</main>{TEASER_HTML}", TOLD),
    "plain story beside a teaser": (
        f"<div>{STORY}{STORY}</div>{NAV_LINKS_HTML}<article>Read on.</article>",
        f"{TOLD}\n{TOLD}",
    ),
    "more comments than story": (
        f"<div>{STORY}</div><ol class='comment-list'>{TEASER_HTML * 9}</ol>",
        TOLD,
    ),
    "another language": (
        f"{NAV_LINKS_HTML}<div>{RUSSIAN_TEXT}</div><div>Вход</div>{NAV_LINKS_HTML}",
        RUSSIAN_TEXT.strip(),
    ),
    "marked article": (
        f"""<!DOCTYPE html><title>Tab</title><style>p {{}}</style><script>let end = "</p>";</script>
        <header><h1>Site</h1></header><nav>{NAV_LINKS_HTML}</nav><div class="cookie-notice">{CHATTER}</div><!-- <p>old</p> -->
        <ARTICLE class="post tag-social"><header><h1>Fish &amp; chips&#33;</h1></header>
        <p><b>One \t two<br>\nthr<i>ee</i>&nbsp;&lt;p&gt; 1 < 2<p>### $$$ %%%<div class="ad slot">{CHATTER}</div>
        <p title="a > b">{FIRST} <a href="/more">more</a></p><form>Sign up<input></form><p hidden>secret</p>
        {NAV_LINKS_HTML}<p>The end.</p><section id="comments"><article>{CHATTER}</article></section></ARTICLE>
        <aside>{CHATTER}</aside><div>{CHATTER}</div><footer>&copy; {CHATTER}""",
        f"Fish & chips!\nOne two three <p> 1 < 2\n### $$$ %%%\n{FIRST} more\nThe end.",
    ),
    "no markup to go by": (
        f"""<div>Log in</div>{NAV_LINKS_HTML}<div>Print</div><h2>Title</h2><div>{FIRST}</div><div>In between</div>
        <div>{SECOND}<br> <br>A last word.</div><div>Related</div>{NAV_LINKS_HTML}<div>{prose(4, 16)}</div>
        <div>{"cheap flights hotels deals " * 12}</div>""",
        f"Title\n{FIRST}\nIn between\n{SECOND}\nA last word.",
    ),
    "main inside wrappers": (
        f"<body class='nav-open'><form><div class='has-sidebar'><main><p>{FIRST}</main><p>{CHATTER}</div></form>",
        FIRST,
    ),
    "nothing but a short note": (
        "<nav>Home</nav><p>Back in five minutes.</p>",
        "Back in five minutes.",
    ),
    "cut off in a tag": (f"<article><p>{FIRST}<a href='/unfinished", FIRST),
    "cut off in a script": (f"<p>{FIRST}<script>document.write('{CHATTER}')", FIRST),
    "plain text": (FIRST, FIRST),
    "absurd reference": (
        f"<article>a &#{'0' * 5000}66; &#{'9' * 5000};</article>",
        "a B \N{REPLACEMENT CHARACTER}",
    ),
    "very long and deep": (
        "<article>" + f"<div><p>{FIRST}<p>x" * 8000,
        "\n".join([FIRST, "x"] * 8000),
    ),
    "only links": (NAV_LINKS_HTML, ""),
    "empty": ("", ""),
    None: (None, ""),
}


@pytest.fixture(scope="module")
def extracted(spark) -> list:
    rows = [(name, page, "replaced") for name, (page, _) in PAGES.items()]
    return extract_main_text(
        add_conflicting_columns(
            create_df(spark, "name string, html string, text string", rows * 2)
        )
    ).collect()


@pytest.mark.parametrize("name", PAGES)
def test_main_text(extracted, name):
    assert [(row.text, row.zone) for row in extracted if row.name == name] == [
        (PAGES[name][1], "zone")
    ] * 2


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(create_df(spark, "html string", [])).collect() == []


def test_both_passes_match_brute_force_on_random_pages(spark):
    rng = random.Random(0)
    texts = [
        FIRST,
        prose(4, 16),
        "Short",
        "A note.",
        "© 2025",
        "cheap flights " * 9,
        RUSSIAN_TEXT,
        "<h2>Head</h2>",
        NAV_LINKS_HTML,
    ]
    fragments = [
        *(f"<div>{text}</div>" for text in texts * 2),
        "<article>",
        "</article>",
        "<aside>",
        "</aside>",
    ]
    pages = create_df(
        spark,
        "html string",
        [("".join(rng.choices(fragments, k=1 + n % 14)),) for n in range(600)],
    )
    rows = extract_main_text(
        pages.withColumn("blocks", split_blocks(F.col("html")))
    ).collect()
    assert [row.text for row in rows] == [
        brute_force.main_text(row.blocks) for row in rows
    ]


def test_extracts_sample_articles_with_and_without_article_tag(spark, sample):
    def extract_article_lines(page: str) -> list[str]:
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return [
            text
            for block in blocks
            if (text := " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split()))
        ]

    pages = spark.read.parquet(f"{sample}/pages.parquet")
    expected = {
        page_id: "\n".join(extract_article_lines(page))
        for page_id, page in collect_as_dict(pages, "page_id", "html").items()
    }
    assert (
        collect_as_dict(queries.page_texts(spark, sample), "page_id", "text")
        == expected
    )
    untagged_df = extract_main_text(
        pages.withColumn("html", F.regexp_replace("html", "(</?)article>", "$1div>"))
    )
    actual = collect_as_dict(untagged_df, "page_id", "text")
    assert all(
        line in expected[page_id]
        for page_id, text in actual.items()
        for line in text.split("\n")
    )
    assert sum(map(len, actual.values())) >= 0.95 * sum(map(len, expected.values()))
