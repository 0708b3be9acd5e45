"""Test the CRF against brute-force enumeration, and text extraction on unseen layouts. All pages are synthetic."""

import html
import re
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from hearthcast.llm import queries
from hearthcast.llm.web.blocks import read_page
from hearthcast.llm.web.crf import LinearChainCrf, Chains
from hearthcast.llm.web.extraction import fit_extractor
from hearthcast.llm.web.layouts import generate_synthetic_pages
from hearthcast.sources.tables import create_small_dataframe
from tests.llm.made_up import with_conflicting_columns

FIRST_PARAGRAPH = "The harbor reopened on Monday after three weeks of repairs to the eastern wall, the council said."
SECOND_PARAGRAPH = "Fishing crews, who had moved their boats up the coast, expect to be back at work by the end of the month."
READER_COMMENT = "I have lived here for forty years and I can tell you that this wall has never been repaired properly."
MENU_HTML = '<ul><li><a href="/">Home</a><li><a href="/news">News</a><li><a href="/about">About us</a></ul>'
ARTICLE_HTML = f"<h1>Harbor reopens</h1><p>{FIRST_PARAGRAPH}</p><h2>Boats return</h2><p>{SECOND_PARAGRAPH}</p>"
MAIN_TEXT = f"Harbor reopens\n{FIRST_PARAGRAPH}\nBoats return\n{SECOND_PARAGRAPH}"

PAGES = {
    "semantic tags": f"""<header><h1>The Courier</h1><p>News since 1901.</p></header><nav>{MENU_HTML}</nav>
        <div role="dialog">{READER_COMMENT}<button>Accept</button></div><main><article>{ARTICLE_HTML}</article>
        <section id="comments"><h2>2 replies</h2><article><p>{READER_COMMENT}</p></article></section></main>
        <aside><h2>Popular</h2><p>{READER_COMMENT}</p></aside><footer><p>{READER_COMMENT}</p></footer>""",
    "class names": f"""<body class="has-sidebar"><div id="mainMenu">{MENU_HTML}</div><div class="cookie-bar">{READER_COMMENT}</div>
        <div class="post tag-social"><div class="entry-content">{ARTICLE_HTML}</div></div>
        <div class="comment-list">{f'<div class="comment-content"><p>{READER_COMMENT}</div>' * 30}</div>
        <div class="site-footer">Imprint</div>""",
    "furniture inside the article": f"""<article><header><h1>Harbor reopens</h1></header><p>{FIRST_PARAGRAPH}
        <div class="ad-slot">{READER_COMMENT}</div><h2>Boats return</h2><aside>{READER_COMMENT}</aside><p>{SECOND_PARAGRAPH}
        <form><label>Get our weekly letter.</label><input></form><div class="comments"><p>{READER_COMMENT}</div></article>""",
    "a bare table": f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<tr><td>&copy; 2020 The Courier</table>",
    "all in one form": f"<form><nav>{MENU_HTML}</nav><div id='content'>{ARTICLE_HTML}</div><footer>Legal</footer></form>",
    "unmarked text beside it": f"<div class='x1'>{READER_COMMENT}</div><article>{ARTICLE_HTML}</article><div><p>{READER_COMMENT}</div>",
    "misleading names": f"""<div class="sidebar-left"><article>{ARTICLE_HTML.replace("<h2", "<h2 id='social-cost'")}</article>
        <aside><article><h3><a href="/more">More news</a></h3><p>{READER_COMMENT}</article></aside></div>""",
    "nothing else": ARTICLE_HTML,
}


@pytest.fixture(scope="module")
def extractor(spark):
    return fit_extractor(generate_synthetic_pages(spark))


def extract_main_texts(spark, extractor, pages):
    pages_df = with_conflicting_columns(
        create_small_dataframe(spark, enumerate(pages), "page_id int, html string")
    )
    return [
        text
        for _, text in sorted(
            pages_df.select("page_id", extractor.main_text("html")).collect()
        )
    ]


def test_crf_loss_gradient_and_best_labels_match_brute_force():
    rng = np.random.default_rng(0)
    vocabulary = pa.array(list("abc"))
    features = [
        [list(rng.choice(list("abcx"), 2, replace=False)) for _ in range(n)]
        for n in (3, 0, 1, 5)
    ]
    edges = [rng.integers(2, size=len(sequence)).tolist() for sequence in features]
    chains = Chains.of(pa.array(features), pa.array(edges), vocabulary)
    weights = rng.normal(size=11)

    def count_features(labels):
        counts, labels = np.zeros(11), iter(labels)
        for sequence, edge_types in zip(features, edges):
            sequence_labels = [next(labels) for _ in sequence]
            for i, label in enumerate(sequence_labels):
                counts[:3] += [label * (name in sequence[i]) for name in "abc"]
                counts[3 + 4 * edge_types[i] + 2 * sequence_labels[i - 1] + label] += (
                    i > 0
                )
        return counts

    labelings = np.array(list(product((0, 1), repeat=9)))
    feature_counts = np.array(list(map(count_features, labelings)))
    probs = np.exp(feature_counts @ weights) / np.exp(feature_counts @ weights).sum()
    loss, gradient = LinearChainCrf(vocabulary, weights).loss(chains, labelings[77])
    assert loss == pytest.approx(-np.log(probs[77])) and gradient == pytest.approx(
        probs @ feature_counts - feature_counts[77]
    )
    assert (
        LinearChainCrf(vocabulary, weights).best_labels(chains)
        == labelings[probs.argmax()]
    ).all()


def test_blocks_contain_only_visible_text_with_html_entities_decoded():
    markup = """<title>No</title><style>p{}</style><script>x="</p>no"</script><!-- <p>no --><![odd[ no ]]>
        <p>A&amp;lt;  <b>b</b>old&nbsp;\n&#x1F600;&eacute<p hidden>no<p>1 < 2<br>next</div></b>
        <div style="display: none"><p>no</div><svg><text>no</text></svg><li>one<li>two"""
    assert read_page(markup).texts == [
        "A&lt; bold \U0001f600é",
        "1 < 2",
        "next",
        "one",
        "two",
    ]
    assert read_page(f"<p>&#{'9' * 5000};").texts == ["�"]


def test_extracts_article_from_every_layout(spark, extractor):
    assert dict(
        zip(PAGES, extract_main_texts(spark, extractor, PAGES.values()))
    ) == dict.fromkeys(PAGES, MAIN_TEXT)


def test_keeps_lists_tables_quotes_and_links_within_article(spark, extractor):
    extras = "<ul><li>One<li><a href='/x'>Two</a></ul><table><tr><td>3<td>4</table><blockquote>Five</blockquote><p>6"
    [text] = extract_main_texts(
        spark,
        extractor,
        [
            f"<nav>{MENU_HTML}</nav><article>{ARTICLE_HTML}{extras}</article><footer>Legal</footer>"
        ],
    )
    assert text == f"{MAIN_TEXT}\nOne\nTwo\n3\n4\nFive\n6"


def test_handles_empty_deeply_nested_and_very_long_pages(spark, extractor):
    empty_pages = [
        None,
        "",
        "<",
        "<html><head><title>t</title>",
        f"<nav>{MENU_HTML}</nav><footer>Legal</footer>",
    ]
    nested_page = "<article>" + "<div><b>" * 5000 + ARTICLE_HTML
    long_page = f"<article>{f'<p>{FIRST_PARAGRAPH}' * 25_000}</article>"
    texts = extract_main_texts(
        spark,
        extractor,
        [
            *empty_pages[:2],
            *empty_pages[3:],
            nested_page,
            long_page,
            ARTICLE_HTML,
            ARTICLE_HTML,
        ],
    )
    assert texts == [
        *[""] * 4,
        MAIN_TEXT,
        "\n".join([FIRST_PARAGRAPH] * 25_000),
        MAIN_TEXT,
        MAIN_TEXT,
    ]
    assert extract_main_texts(spark, extractor, []) == []


def test_custom_training_labels_determine_main_text(spark):
    page = f"<article>{ARTICLE_HTML}</article><aside>{READER_COMMENT}</aside>"
    train_df = create_small_dataframe(
        spark,
        [*[(page, READER_COMMENT)] * 5, (None, "x"), (page, None)],
        "html string, main_text string",
    )
    assert extract_main_texts(spark, fit_extractor(train_df), [page]) == [
        READER_COMMENT
    ]
    with pytest.raises(ValueError, match="no labelled page"):
        fit_extractor(train_df.limit(0))


def test_query_extracts_articles_from_sample_pages(
    spark, data_dir, extractor, monkeypatch
):
    monkeypatch.setattr(queries, "fit_extractor", lambda _: extractor)
    pages = pd.read_parquet(f"{data_dir}/pages.parquet").set_index("page_id")
    rows = queries.page_main_text(spark, data_dir).collect()
    assert sorted(row.page_id for row in rows) == sorted(pages.index)
    for page_id, *actual in rows:
        blocks = re.split(
            "<h1>|<p>",
            re.search("<article>(.*)</article>", pages.html[page_id], re.DOTALL)[1],
        )
        text = "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
                    for block in blocks
                ),
            )
        )
        assert actual == [pages.url[page_id], text, len(text)]
