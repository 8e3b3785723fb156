"""Test the minimum cut against exhaustive search, and text extraction on several page layouts."""

import html
import re
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_rows, collect_rows
from tests.llm.made_up import make_text
from tilewright.llm import queries
from tilewright.llm.corpus import Corpus
from tilewright.llm.main_text import MainTextExtractor
from tilewright.llm.min_cut import minimum_cut
from tilewright.runtime import create_small_table

# The pages, notices and reader comments below are synthetic.
ARTICLE = [
    "A headline of note",
    f"{make_text(1, 50)}.",
    "Yes",
    f"{make_text(2, 70)}.",
    f"{make_text(3, 20)}.",
]
HTML_FRAGMENTS = {
    "h1": f"<h1>{ARTICLE[0]}</h1>",
    "ps": "".join(f"<p>{text}</p>" for text in ARTICLE[1:]),
    "open_ps": "".join(f"<P>{text}" for text in ARTICLE[1:]),
    "divs": "".join(f'<div class="k2">{text}</div>' for text in ARTICLE[1:]),
    "with_ads": '<div class="inlineAd">Buy this fine thing today.</div>'.join(
        f"<p>{text}</p>" for text in ARTICLE[1:]
    ),
    "links": "<ul>" + '<li><a href="/x?a>b">Some other page</a>' * 5 + "</ul>",
    "talk": f"<div><b>reader</b><p>{make_text(4, 40)}.</p></div>" * 3,
    "legal": "We use cookies to make this site better. By reading on you agree to all of them.",
}
PAGE_TEMPLATES = {
    "semantic": "<header><h1>Site</h1><nav>{links}</nav></header><main><article><header>{h1}"
    "<p>By someone</p></header>{with_ads}<footer>{legal}</footer><article>{talk}</article>"
    "</article><section>{talk}</section></main><aside><article>{talk}</article></aside>",
    "named": '<body class="has-sidebar"><div id="cookie-notice"><p>{legal}</p></div>{links}<div>'
    '<div class="post">{h1}{with_ads}</div><div id="comments">{talk}{talk}</div></div>',
    "nameless": "<div>{links}</div><div><div>{h1}<div>{divs}</div></div><div>{talk}</div></div>"
    "<div><div>{legal}</div></div>",
    "in sections": f"{{links}}{{h1}}<section><p>{ARTICLE[1]}<p>{ARTICLE[2]}</section><section>"
    f"<p>{ARTICLE[3]}<p>{ARTICLE[4]}</section><section><h2>3 Comments</h2>{{talk}}</section>",
    "headline apart": "<div>{links}</div>{h1}<div class=a7>{ps}</div><div class=q>{legal}</div>",
    "much talk": "<h1>The name of the whole site</h1><article>{h1}{ps}</article>"
    + "{talk}" * 9,
    "table": "<table><tr><td>{links}<td>{h1}{open_ps}<tr><td>Copyright 2014</table>",
    "in a form": '<form><div class="sidebar-layout"><div role=navigation>{legal}</div>'
    "<div>{h1}{ps}</div></div><button>Send this</button></form>",
    "unclosed": "<nav>{links}<main>{h1}{open_ps}<div hidden>{legal}</div><script>a = '<p>x</p>'",
}
TAGS = "a article br div h1 h2 header li main nav p script section svg td tr".split()
TAG_SOUP = [f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")]
TAG_SOUP += [
    "<b class=ad>",
    "<i hidden>",
    "<!--",
    "-->",
    "<",
    "Comments",
    *["Some words. "] * 9,
]


@pytest.fixture(scope="module")
def extractor(spark, corpus):
    return MainTextExtractor.fit(Corpus(spark, corpus.folder).pages())


@settings(deadline=None, max_examples=60)
@given(
    st.lists(st.integers(-9, 9), min_size=6, max_size=6),
    st.lists(
        st.tuples(st.integers(0, 5), st.integers(0, 5), st.integers(0, 8)), max_size=12
    ),
)
def test_minimum_cut_finds_lowest_cost_labelling(gains, edges):
    def compute_cost(labels):
        cut_weight = sum(weight for a, b, weight in edges if labels[a] != labels[b])
        return cut_weight - sum(gain for gain, label in zip(gains, labels) if label)

    content_nodes = minimum_cut(gains, edges)
    assert compute_cost([n in content_nodes for n in range(6)]) == min(
        map(compute_cost, product([0, 1], repeat=6))
    )


def test_edge_weights_override_only_weak_gains():
    chain = [(n, n + 1, 2) for n in range(4)]
    assert minimum_cut([9, -3, 9, -9, 1], chain) == [0, 1, 2]


@pytest.mark.parametrize("design", PAGE_TEMPLATES)
def test_extracts_article_from_unseen_layouts(extractor, design):
    assert extractor != MainTextExtractor()
    for model in (extractor, MainTextExtractor()):
        assert model.extract_page(
            PAGE_TEMPLATES[design].format(**HTML_FRAGMENTS)
        ) == " ".join(ARTICLE)


def test_query_returns_full_article(spark, corpus):
    def extract_article(source):
        inner_html = re.search("<article>(.*)</article>", source, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = corpus.rows("pages", "page_id", "url", "html")
    expected = [
        (page_id, url, extract_article(source), len(extract_article(source)))
        for page_id, url, source in pages
    ]
    assert_same_rows(queries.main_texts(spark, corpus.folder), expected)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(TAG_SOUP)).map("".join))
def test_malformed_html_yields_normalized_whitespace(source):
    text = MainTextExtractor().extract_page(source)
    assert text == " ".join(text.split())


def test_handles_edge_case_pages(spark):
    cases = [
        (None, ""),
        ("", ""),
        ("<nav>Only a menu</nav><!-- <p>no end", ""),
        ("<article><p>a &lt;b&gt; &#x1F600;&eacute; 1 < 2", "a <b> 😀é 1 < 2"),
        ("<article><p>one<br>un<i>bro</i>ken\n\t end", "one unbroken end"),
        ("<article>Too large: &#" + "9" * 9000 + ";", "Too large: \ufffd"),
        ("<article>" + "<div>" * 5000 + "Deep down.", "Deep down."),
        ("<article>" + "<p>Again.</p>" * 3000, " ".join(["Again."] * 3000)),
        ('<a b="' * 20_000, ""),
    ]
    pages_df = create_small_table(spark, cases + cases[:4], "html string, draw string")
    actual = collect_rows(
        pages_df.select(MainTextExtractor.fit(pages_df).extract("html"), "draw")
    )
    assert len(actual) == len(cases) + 4 and all(
        text == expected for text, expected in actual
    )


def test_empty_table(spark):
    pages_df = create_small_table(spark, [], "html string")
    assert (
        collect_rows(pages_df.select(MainTextExtractor.fit(pages_df).extract("html")))
        == []
    )
