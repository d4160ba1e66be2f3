import itertools

import numpy as np
import pytest

from fishplate.llm.html_extraction import extract_main_text, fit_extractor
from fishplate.llm.kernels.boosting import fit_boosted_trees, predict_log_odds
from fishplate.llm.kernels.dom import DomForest
from fishplate.llm.kernels.dom_features import NodeArrays
from fishplate.llm.page_layouts import generate_synthetic_pages
from fishplate.llm.queries import N_TRAINING_PAGES
from tests.llm.corpus import assert_other_columns_preserved, documents

# The article, comments and notices are fictional test data.
ARTICLE_BLOCKS = [
    "Bridge reopens",
    "The old river bridge opened again on Monday. Crews had replaced its deck and all of its bearings over the summer.",
    "Trains may cross at full speed from next week, the operator said. Until then they slow down to walking pace.",
    "What comes next",
    "A second span is planned. Nobody has said yet who will pay for it, or when the work on it could begin.",
]
ARTICLE_HTML = "<h1>{}</h1><p>{}</p><p>{}</p><h2>{}</h2><p>{}</p>".format(
    *ARTICLE_BLOCKS
)
NAV_LINKS_HTML = "<ul><li><a href='/'>Home</a><li><a href='/news'>News</a><li><a href='/sport'>Sport</a></ul>"
COMMENT_HTML = "<p>I cross that bridge every day and I must say that the detour was dreadful. Good that it is over now.</p>"
PAGES = [
    f"<header><h1>The Daily</h1><nav>{NAV_LINKS_HTML}</nav></header><main><article>{ARTICLE_HTML}</article>"
    f"<section id=comments><article>{COMMENT_HTML}</article><article>{COMMENT_HTML}</article></section></main>"
    f"<aside>{COMMENT_HTML}</aside><footer>Printed by The Daily.</footer>",
    "<div class='cookie-bar'>We use cookies to make this site work. <button>OK</button></div>"
    f"<div id=topNav>{NAV_LINKS_HTML}</div>"
    f"<div class='layout with-sidebar'><div class=entry-content>{ARTICLE_HTML}<div class=ad-slot>Buy two, get one free.</div>"
    f"</div><div class=sidebar>{NAV_LINKS_HTML}</div></div><form><label>Mail</label><input></form>",
    f"<div>{NAV_LINKS_HTML}</div><div><div>{ARTICLE_HTML}</div></div><div><a href='/about'>About</a> | <a href='/jobs'>Jobs</a></div>",
    f"<NAV>{NAV_LINKS_HTML}</NAV><ARTICLE>{ARTICLE_HTML.replace('</p>', '')}<DIV CLASS=comments>{COMMENT_HTML * 9}",
]


@pytest.fixture(scope="module")
def trees(spark):
    return fit_extractor(generate_synthetic_pages(spark, N_TRAINING_PAGES))


def extract_texts(spark, trees, pages):
    pages_df = documents(spark, enumerate(pages)).selectExpr("*", "text AS html")
    return [
        row.text
        for row in extract_main_text(pages_df, trees).orderBy("doc_id").collect()
    ]


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "<p>a <b>b</b>c\n\t d&nbsp;&amp;lt; &#233;<br>e<p> </p>f",
            ["a bc d &lt; é", "e", "f"],
        ),
        (
            "<title>t</title><script>x='</p>'</script><!-- <p>no --><style>p{}</style>1 < 2",
            ["1 < 2"],
        ),
        (
            "<p title='a > b'>one<svg/> two<svg><text>no</text></svg></div></p><p class=\"cut",
            ["one two"],
        ),
        ("<table><tr><td>a<td>b<tr><td>c</table><script>never closed", ["a", "b", "c"]),
    ],
)
def test_parses_html_into_text_blocks(html, blocks):
    assert [text for text in DomForest([html]).texts if text] == blocks


@pytest.mark.parametrize("seed", range(25))
def test_decode_finds_optimal_consistent_selection(seed):
    nodes = NodeArrays(DomForest(["<div><p>a</p><p>b<br>c</p></div><p>d</p>"]))
    scores = np.random.default_rng(seed).normal(size=len(nodes.parents))

    def is_consistent(mask):
        parents_of_selected = set(nodes.parents[1:][mask[1:]])
        return all(
            mask[node] == (node in parents_of_selected)
            for node in np.flatnonzero(nodes.chars == 0)
        )

    consistent_masks = filter(
        is_consistent,
        map(np.array, itertools.product([False, True], repeat=len(scores))),
    )
    assert (
        nodes.decode(scores).tolist()
        == max(consistent_masks, key=lambda mask: scores[mask].sum()).tolist()
    )


def test_boosting_learns_feature_interaction():
    features = np.random.default_rng(0).normal(size=(3, 4000)).astype("f4")
    labels = (features[0] > 0.3) != (features[2] > -0.2)
    model = fit_boosted_trees(features[:, :3000].copy(), labels[:3000], 20, 3)
    assert (
        np.mean(
            (predict_log_odds(model, features[:, 3000:].copy()) > 0) == labels[3000:]
        )
        > 0.95
    )


def test_extracts_article_from_handwritten_layouts(spark, trees):
    assert extract_texts(spark, trees, PAGES) == ["\n".join(ARTICLE_BLOCKS)] * len(
        PAGES
    )


def test_generalises_to_held_out_layouts(spark, trees):
    pages = extract_main_text(
        generate_synthetic_pages(spark, 400, first_seed=10**6), trees
    ).collect()
    pairs = [
        (set(row.text.splitlines()), set(row.main_text.splitlines())) for row in pages
    ]
    assert sum(len(actual & expected) for actual, expected in pairs) > 0.97 * sum(
        len(actual | expected) for actual, expected in pairs
    )


def test_handles_edge_case_pages(spark, trees):
    long_page = f"<nav>{NAV_LINKS_HTML}</nav><article>{ARTICLE_HTML * 4000}</article>"
    nested_page = f"<article>{ARTICLE_HTML}</article>" + "<div>" * 30_000
    texts = extract_texts(
        spark,
        trees,
        [
            None,
            "",
            "<",
            f"<nav>{NAV_LINKS_HTML}</nav>",
            PAGES[0],
            PAGES[0],
            long_page,
            nested_page,
        ],
    )
    assert texts[:2] == ["", ""] and texts[2] in ("", "<") and texts[3] == ""
    assert texts[4:] == [
        "\n".join(ARTICLE_BLOCKS * copies) for copies in (1, 1, 4000, 1)
    ]
    assert extract_texts(spark, trees, []) == []
    assert_other_columns_preserved(
        extract_main_text(
            documents(spark, [(None, "")]).selectExpr("*", "text html"), trees
        )
    )


def test_fit_extractor_rejects_empty_training_set(spark):
    with pytest.raises(ValueError, match="no labelled pages"):
        fit_extractor(generate_synthetic_pages(spark, 0))
