"""Test that HTML extraction returns the full article without boilerplate. All pages are synthetic."""

import html
import re
import time

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    preserves_conflicting_columns,
    generate_prose,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows, physical_plan
from vialhouse import cli, llm
from vialhouse.llm.corpus import read_corpus
from vialhouse.llm.html_extraction import (
    extract_main_text,
    extract_article_text,
    page_texts,
)

A, B, C, NOISE = (generate_prose(seed, 60) for seed in range(4))
LINKS = "".join(f'<li><a href="/{n}">{generate_prose(n, 3)}</a>' for n in range(6))
BOILERPLATE = [
    f"<nav><ul>{LINKS}</ul></nav>",
    f"<div><ul>{LINKS}</ul></div>",
    f"<header><h1>Site</h1><p>{NOISE}</p></header>",
    f"<footer><p>{NOISE}</p></footer>",
    f"<aside><p>{NOISE}</p></aside>",
    f'<div id="rightSidebar"><p>{NOISE}</p></div>',
    f"<div class='cookie-notice'>{NOISE}</div>",
    f"<div class=ad>{NOISE}</div>",
    f"<form><p>{NOISE}</p><input value='>'><textarea><p>x</textarea></form>",
    f'<script>if (a < b) write("</p><p>{NOISE}")</script><style>p > b {{}}</style><!-- <p>{NOISE}</p> -->',
    f'<div style="display: none"><p>{NOISE}</p></div>',
    '<section id="comments">'
    + f"<article><p>{NOISE}</p><p>{NOISE}</p></article>" * 9
    + "</section>",
]


@pytest.mark.parametrize("furniture", BOILERPLATE, ids=range(len(BOILERPLATE)))
@pytest.mark.parametrize(
    "container", ["article", "main", "div", 'div class="x7"', "td"]
)
def test_removes_boilerplate_around_article(container, furniture):
    article = f"<{container}><h1>Title</h1><p>{A}</p><p>Short.</p><p>{B}</p></{container.split()[0]}>"
    assert (
        extract_article_text(
            f"<html><body>{furniture}{article}{furniture}</body></html>"
        )
        == f"Title\n{A}\nShort.\n{B}"
    )


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        ("<p>a &amp;lt; b&nbsp;&#233;&#x1F600;\n\t c</p>", ["a &lt; b é😀 c"]),
        (
            "<article><p>un<b>clo</b>sed <i>tags<p>next<br>line",
            ["unclosed tags", "next", "line"],
        ),
        (
            f"<article><p>{A}<ul><li>one<li>two</ul><table><tr><td>x<td>y</table></article>",
            [A, "one", "two", "x", "y"],
        ),
        (
            f"<article><p>{A}</p><div class=advert>{NOISE}</div><ul>{LINKS}</ul><p>{B}</p></article>",
            [A, B],
        ),
        (
            f"<article><header><h1>T</h1></header><section><p>{A}<p>{B}</section><section><p>z</section>",
            ["T", A, B, "z"],
        ),
        (
            f"<div><div class=p><p>{A}<p>{B}</div><div>tiny</div><h2>H</h2><div class=p><p>{C}</div></div>",
            [A, B, "H", C],
        ),
        (
            f"<div><p>{A} <a href=x>a link</a></p><p>{B}</p></div><div><a href=y>{NOISE * 3}</a></div>",
            [f"{A} a link", B],
        ),
        (
            f"<body class=has-sidebar><form><div class=page-with-menu><h1>T</h1><p>{A}</p></div></form>",
            ["T", A],
        ),
        ("<article><pre><span class=comment># kept</span></pre></article>", ["# kept"]),
        (
            f"<div class=ad>{NOISE}</div><article><p>Word</p></article><footer>{NOISE}</footer>",
            ["Word"],
        ),
        (f"<nav>{NOISE}</nav><div class=ad>{NOISE}</div><article></article>", []),
        ("just 1 < 2 words", ["just 1 < 2 words"]),
    ],
    ids=range(12),
)
def test_extracts_blocks_and_handles_malformed_markup(markup, blocks):
    assert extract_article_text(markup) == "\n".join(blocks)


@pytest.mark.parametrize(
    "thread",
    [
        f"<h3>9 comments</h3>{f'<p>{NOISE}</p>' * 9}",
        f"<div class=k><b>ann</b> 3 May<p>{NOISE}</p></div>" * 9,
    ],
    ids=["titled", "bylines"],
)
def test_removes_comments_longer_than_article_without_class_or_id_hints(thread):
    assert (
        extract_article_text(
            f"<div><h1>T</h1><div><p>{A}</p><p>{B}</p></div><div>{thread}</div></div>"
        )
        == f"T\n{A}\n{B}"
    )


@pytest.mark.parametrize(
    "piece",
    ["<div>x", "<a href='", "<!--", "</b></p>", "<p><b>y", "<script ", "<", "&#9"],
)
def test_pathological_markup_takes_linear_time(piece):
    start_time = time.process_time()
    extract_article_text(piece * 30_000 + "9" * 5_000)
    assert time.process_time() - start_time < 10


@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/ ='\"x&",
                "<p>",
                "</p>",
                "<td>",
                "<li>",
                "</div>",
                "<a href>",
                "</html>",
                "<form>",
            ]
        )
    )
)
def test_arbitrary_markup_yields_trimmed_blocks(fragments):
    text = extract_article_text("".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_edge_case_rows(spark):
    long_text = generate_prose(5, 100_000)
    rows = [
        (None, None, "old"),
        (1, "", None),
        (2, "<p>😀 é", ""),
        (2, "<p>😀 é", ""),
        (3, f"<p>{long_text}", ""),
    ]
    pages = with_conflicting_columns(
        table(spark, rows, "page_id bigint, html string, text string")
    )
    extracted = extract_main_text(pages)
    expected = [
        (None, "", 0),
        (1, "", 0),
        (2, "😀 é", 3),
        (2, "😀 é", 3),
        (3, long_text, len(long_text)),
    ]
    assert_rows(extracted.select("page_id", "text", "n_chars"), expected)
    assert preserves_conflicting_columns(
        extracted.collect()
    ) and "Exchange" not in physical_plan(extracted)
    assert_rows(extract_main_text(pages.limit(0)), [])


def test_sample_page_text_matches_article_element(spark, sample_dir):
    expected = []
    for page_id, url, markup in read_corpus(spark, sample_dir, "pages").collect():
        blocks = re.split(
            r"</?(?:p|h1|br)>",
            re.search("(?s)<article>(.*)</article>", markup)[1].replace("<b>", ""),
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page_id, url, text, len(text)))
    assert_rows(page_texts(spark, sample_dir), expected)


def test_job_runs_from_cli(spark, sample_dir, tmp_path):
    cli.main(["page_texts", sample_dir, "--output", str(tmp_path / "texts")], [llm])
    assert (
        spark.read.parquet(str(tmp_path / "texts")).count()
        == read_corpus(spark, sample_dir, "pages").count()
    )
