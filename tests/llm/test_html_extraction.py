"""Tests for main-text extraction on synthetic pages, and for min-cut against brute force."""

import re
from html import unescape
from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from pulsemill.llm import html_extraction, jobs
from pulsemill.llm.html_blocks import parse
from pulsemill.llm.html_extraction import PRIOR_WEIGHTS, extract_text, extract_main_text
from pulsemill.llm.inputs import read_table
from pulsemill.llm.min_cut import min_cut_source_side
from tests.comparing import index_by_key
from tests.llm.corpus import generate_prose, read_table_rows


def make_sentence(seed, n_words):
    return " ".join(generate_prose(seed, n_words).split())


TITLE = "A headline"
BODY = [
    make_sentence(1, 60),
    "Yes.",
    make_sentence(2, 45),
    make_sentence(3, 30),
    "The end",
]
PARAGRAPHS = "".join(f"<p>{text}</p>" for text in BODY)
ARTICLE_HTML = f"<h1>{TITLE}</h1>{PARAGRAPHS}"
LINKS = "".join(f'<li><a href="/{n}">{make_sentence(n, 2)}</a></li>' for n in range(8))
NOTE = make_sentence(7, 14)
REMARK = make_sentence(8, 35)
ESSAY = make_sentence(9, 400)

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav><ul>{LINKS}</ul></nav><main><article>{ARTICLE_HTML}"
    f"</article><aside><p>{ESSAY}</p></aside></main><footer>{NOTE}</footer>",
    "named": f'<body class="has-sidebar"><div class="cookieNotice">{NOTE}</div><div id="content">'
    f'{ARTICLE_HTML}</div><div class="side-bar"><p>{REMARK}</p></div><div id="footer">{NOTE}</div>',
    "nameless": f"<div><ul>{LINKS}</ul></div><div>{NOTE}</div><div><div>{ARTICLE_HTML}</div>"
    f"<div><div><p>{REMARK}</p></div><div><p>{NOTE}</p></div></div></div><div><p>{NOTE}</p></div>",
    "long comments": f'<article>{ARTICLE_HTML}<section id="comments"><article><div class="content">'
    f"<p>{ESSAY}</p></div></article><form><p>{NOTE}</p><button>Send</button></form></section>",
    "inserts": f'<article><header><h1>{TITLE}</h1></header><p>{BODY[0]}<div class="ad">{NOTE}</div>'
    f"<p>{BODY[1]}<aside>{NOTE}</aside><p>{BODY[2]}<span class='advert'>Buy</span><p>{BODY[3]}"
    f'<p hidden>{NOTE}<p>{BODY[4]}<script>write("<p>{NOTE}</p>")</script></article>',
    "table": f"<table><tr><td><ul>{LINKS}</ul><td><h1>{TITLE}</h1>{'<br><br>'.join(BODY)}"
    f"<tr><td>{NOTE}</table>",
    "wrapped in a form": f"<form><ul>{LINKS}</ul><div>{ARTICLE_HTML}</div><div>{NOTE}</div></form>",
    "divisions": f"<ul>{LINKS}</ul><div>{ARTICLE_HTML.replace('p>', 'div>')}</div><div>{NOTE}</div>",
    "headline apart": f'<ul>{LINKS}</ul><div class="post"><h1>{TITLE}</h1><div class="entry">'
    f"{PARAGRAPHS}</div><div>{NOTE}</div></div>",
    "sections": f"<div>{NOTE}</div><div><section><h1>{TITLE}</h1>"
    + "</section><section>".join(f"<p>{text}</p>" for text in BODY)
    + f"</section></div><div><p>{NOTE}</p></div>",
    "nameless long comment": f'<div class="a1">{ARTICLE_HTML}</div><div class="b2"><p>{ESSAY}</p></div>',
    "links after the text": f"<article>{ARTICLE_HTML}<ul>{LINKS}</ul></article>",
    "bare": ARTICLE_HTML,
}


@pytest.fixture(scope="module")
def trained(spark, sample):
    return html_extraction.train_block_classifier(read_table(spark, sample, "pages"))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_unseen_layouts(trained, layout):
    assert trained != PRIOR_WEIGHTS
    for weights in (trained, PRIOR_WEIGHTS):
        assert extract_main_text(LAYOUTS[layout], weights).split("\n") == [TITLE, *BODY]


@given(st.lists(st.integers(-9, 9), min_size=1, max_size=7), st.data())
def test_min_cut_cost_matches_brute_force_minimum(terminals, data):
    node_strategy = st.integers(0, len(terminals) - 1)
    edges = data.draw(
        st.lists(
            st.tuples(node_strategy, node_strategy, st.integers(0, 7)), max_size=14
        )
    )

    def cut_cost(labels):
        terminal_cost = sum(
            abs(t) for t, label in zip(terminals, labels) if label != (t > 0)
        )
        return terminal_cost + sum(
            capacity for a, b, capacity in edges if labels[a] != labels[b]
        )

    all_labellings = product([False, True], repeat=len(terminals))
    assert cut_cost(min_cut_source_side(terminals, edges)) == min(
        map(cut_cost, all_labellings)
    )


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        ("<p>a &amp;lt; &#233;&nbsp;\n <B>b</B>c<br>d</p>", ["a &lt; é bc d"]),
        ('<p title="1 > 0">2 < 3<!-- <p>x</p> --><P>y', ["2 < 3", "y"]),
        ("<title>t</title><style>p{}</style></div>a<svg/>b<script>c", ["ab"]),
        ("<ul><li>a<li>b</ul>c<hr>d<p class='", ["a", "b", "c", "d"]),
    ],
)
def test_parses_blocks_from_edge_case_markup(html, texts):
    assert [block.text for block in parse(html)[1]] == texts


def test_handles_edge_case_pages(spark):
    expected = {
        None: "",
        "": "",
        "<nav>only a menu</nav>": "",
        "plain text": "plain text",
        "<div>" * 30_000 + "deep": "deep",
        "<article>" + "<p>again</p>" * 30_000: "\n".join(["again"] * 30_000),
        "<a " * 30_000: "",
    }
    rows = [(None, html) for html in [*expected, "plain text"]]
    pages = spark.createDataFrame(rows, "page_id long, html string").withColumn(
        "text", lit(1)
    )
    actual = extract_text(pages).collect()
    assert len(actual) == len(rows)
    assert {row.html: row.text for row in actual} == expected
    assert extract_text(pages.limit(0)).collect() == []


def test_job_extracts_articles_from_sample(spark, sample):
    rows = index_by_key(jobs.page_texts(spark, sample), "page_id")
    for page in read_table_rows(sample, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(unescape(part).split()) for part in re.split("<[^>]+>", article)
        )
        text = "\n".join(filter(None, blocks))
        assert list(rows[page["page_id"]].values())[1:] == [
            page["url"],
            text,
            len(text),
        ]
