"""Tests for HTML block parsing, the CRF, and text extraction from held-out pages. All pages are synthetic."""

from __future__ import annotations

from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from holdfast.llm.block_features import extract_block_features
from holdfast.llm.crf import LinearChainCrf, ChainBatch
from holdfast.llm.html_blocks import parse_page
from holdfast.llm.html_extraction import extract_main_text, fit_extractor
from holdfast.operators.frames import create_local_df
from tests.llm.corpora import generate_text

LABELLED_SCHEMA = "html string, main_text string"
CHAINS = [
    {
        "features": [["a"], ["a", "b"], [], ["c"], ["b"]],
        "links": [0, 1, 1, 0, 1],
        "labels": [0, 1, 1, 0, 1],
    },
    {"features": [["c", "b"], ["a"]], "links": [1, 0], "labels": [1, 0]},
    {"features": [], "links": [], "labels": []},
]


def labelled_page(seed: int) -> tuple[str, str]:
    rng = Random(seed)

    def make_text(max_words: int) -> str:
        return generate_text(rng.randrange(10**6), rng.randint(1, max_words), max_words)

    lines = [make_text(8), *(make_text(60) for _ in range(rng.randint(1, 6)))]
    advert = f"<div class='ad-slot'>{make_text(12)}</div>"
    body = f"<h1>{lines[0]}</h1>" + "".join(
        f"<p>{line}</p>" + advert * (rng.random() < 0.2) for line in lines[1:]
    )
    menu = "".join(f"<li><a href='/'>{make_text(2)}</a>" for _ in range(4))
    before = [
        f"<nav><ul>{menu}</ul></nav>",
        f"<ul>{menu}</ul>",
        f"<div id='cookieBar'><p>{make_text(30)}</div>",
        advert,
    ]
    after = [
        f"<aside><p>{make_text(60)}</aside>",
        f"<div class='comments'><p>{make_text(90)}<p>{make_text(90)}</div>",
    ]
    after += [
        f"<form><label>{make_text(5)}</label></form>",
        f"<footer>&copy; {make_text(9)}</footer>",
    ]
    article = rng.choice(
        ["<article>{}</article>", "<div class='post'>{}</div>", "<div>{}</div>"]
    ).format(body)
    return "".join([*rng.sample(before, 2), article, *rng.sample(after, 3)]), "\n".join(
        lines
    )


def score_chain(
    chain: dict, labels, weights: np.ndarray, transitions: np.ndarray
) -> float:
    emissions = [
        sum(weights["abc".index(name)] for name in names) for names in chain["features"]
    ]
    steps = zip(emissions, chain["links"], [0, *labels], labels)
    return sum(
        transitions[link, prev_label, label] + label * emission
        for emission, link, prev_label, label in steps
    )


@pytest.fixture(scope="module")
def model(spark) -> LinearChainCrf:
    invalid_rows = [(None, "text"), ("<p>text", None), ("", "")]
    return fit_extractor(
        create_local_df(
            spark, [*map(labelled_page, range(200)), *invalid_rows], LABELLED_SCHEMA
        )
    )


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p>a &amp;amp; b&nbsp;&#233;&#x1F642; &lt;i&gt;", ["a &amp; b é🙂 <i>"]),
        (
            "<P> un<b>broken</b>\n\t word<br>next<p>second</b></p>tail",
            ["unbroken word next", "second", "tail"],
        ),
        (
            '<title>t</title><script>var t="</p>";</script><style>p{}</style><!-- <p>no --><p>yes',
            ["yes"],
        ),
        (
            "<p>one <script>x</script>block<svg><title>icon</title></svg>.</p>",
            ["one block."],
        ),
        (
            "<ul><li>a<li>b<ul><li>c</ul></ul></div><table><tr><td>d<td>e<tr><td>f",
            [*"abcdef"],
        ),
        (
            '<div hidden><p>no</div><p style="display: none">no<p title="a > b">1 < 2',
            ["1 < 2"],
        ),
        ("<div>" * 5000 + "deep", ["deep"]),
        ("<![if old]>cut<![ endif ]> off<a href='/", ["cut off"]),
    ],
    ids=[
        "references",
        "inline",
        "unseen",
        "unseen inside",
        "implied ends",
        "hidden",
        "deep",
        "cut off",
    ],
)
def test_parses_html_into_blocks(html, blocks):
    assert [block.text for block in parse_page(html).blocks] == blocks


@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <a href> <h1> <nav> </nav> <![ <!-- <? &# &#x110000; < > x <title>".split()
        )
    )
)
def test_extracts_features_from_arbitrary_markup(fragments):
    page = parse_page(" ".join(fragments))
    assert [len(values) for values in extract_block_features(page)] == [
        len(page.blocks)
    ] * 2


@pytest.mark.parametrize("seed", range(10))
def test_viterbi_matches_exhaustive_search(seed):
    rng = np.random.default_rng(seed)
    weights = rng.normal(size=3)
    transitions = rng.normal(size=(2, 2, 2))
    crf = LinearChainCrf(dict(zip("abc", weights.tolist())), transitions.tolist())
    for chain in CHAINS:
        label_sequences = product((0, 1), repeat=len(chain["links"]))
        best_labels = max(
            label_sequences,
            key=lambda labels: score_chain(chain, labels, weights, transitions),
        )
        assert tuple(crf.decode(chain["features"], chain["links"])) == best_labels


def test_forward_backward_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    params = {"weights": rng.normal(size=3), "transitions": rng.normal(size=(2, 2, 2))}

    def loss(chain: dict) -> float:
        scores = [
            score_chain(chain, labels, **params)
            for labels in product((0, 1), repeat=len(chain["links"]))
        ]
        return np.logaddexp.reduce(scores) - score_chain(
            chain, chain["labels"], **params
        )

    gradients = ChainBatch(pa.Table.from_pylist(CHAINS), pa.array([*"abc"])).gradients(
        **params
    )
    for name, array in params.items():
        for index in np.ndindex(array.shape):
            base_loss = np.mean([loss(chain) for chain in CHAINS])
            array[index] += 1e-7
            numerical_gradient = (
                np.mean([loss(chain) for chain in CHAINS]) - base_loss
            ) / 1e-7
            assert gradients[name][index] == pytest.approx(numerical_gradient, abs=1e-5)


def test_extracts_main_text_from_held_out_pages(spark, model):
    extracted = extract_main_text(
        create_local_df(spark, map(labelled_page, range(1000, 1200)), LABELLED_SCHEMA),
        model,
    )
    assert (
        extracted.filter("text = main_text AND n_chars = length(text)").count() >= 198
    )


def test_handles_edge_case_rows(spark, model):
    long_text = generate_text(1, 100_000)
    htmls = [
        None,
        "",
        "<nav><a href='/'>Home</a></nav>",
        *["<article><p>" + long_text.replace("\n", "<p>")] * 2,
    ]
    rows = [(None, html, "old", 1) for html in htmls]
    pages = create_local_df(
        spark, rows, "url string, html string, Text string, n_chars int"
    )
    extracted = extract_main_text(pages, model)
    assert extracted.columns == ["url", "html", "text", "n_chars"]
    assert (
        sorted(row[2:] for row in extracted.collect())
        == [("", 0)] * 3 + [(long_text, len(long_text))] * 2
    )
    assert extract_main_text(pages.limit(0), model).count() == 0
    untrained_model = fit_extractor(create_local_df(spark, [], LABELLED_SCHEMA))
    assert extract_main_text(pages, untrained_model).filter("text != ''").count() == 0
