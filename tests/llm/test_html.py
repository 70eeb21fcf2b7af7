from __future__ import annotations

import html
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reeltide.llm import queries
from reeltide.llm.corpus import load
from reeltide.llm.html.blocks import read_blocks
from reeltide.llm.html.extraction import (
    extract_texts,
    sample_pages,
    train_labeller,
    with_main_text,
)
from reeltide.llm.html.features import build_block_features
from reeltide.llm.html.layouts import generate_synthetic_page
from reeltide.llm.html.lstm import BiLstm
from tests.llm.samples import (
    assert_clashing_columns_are_intact,
    documents,
    generate_words,
    with_clashing_columns,
)
from tests.support import collect_rows, collect_sql_rows

# All pages and reader comments defined here are synthetic test data.
FIRST_PARAGRAPH = "The harbour froze over for the first time in forty years, and the ferries stayed in port for the whole week."
SECOND_PARAGRAPH = "Fishermen walked out to their boats across the ice, while the council argued about the cost of a breaker."
ARTICLE = f"<h1>Harbour freezes</h1><p>{FIRST_PARAGRAPH}</p><h2>On the ice</h2><p>{SECOND_PARAGRAPH}</p>"
MAIN_TEXT = f"Harbour freezes\n\n{FIRST_PARAGRAPH}\n\nOn the ice\n\n{SECOND_PARAGRAPH}"
NAV_LINKS = '<ul><li><a href="/">Home</a><li><a href="/news">News</a><li><a href="/sport">Sport</a></ul>'
READER_COMMENT = "<p>I remember the last time that this happened, when my father took us all skating out to the lighthouse.</p>"
LAYOUTS = {
    "semantic": f"""<header><h1>The Gazette</h1><nav>{NAV_LINKS}</nav></header><main><article>{ARTICLE}</article>
        <section id="comments"><h3>2 comments</h3><article>{READER_COMMENT}</article>{READER_COMMENT}</section></main>
        <aside><h3>About us</h3>{READER_COMMENT}</aside><footer><p>All rights reserved.</p></footer>""",
    "classes": f"""<body class="sidebar-left"><div class="cookieNotice"><p>We use cookies on this site.</p></div>
        <div id="menu">{NAV_LINKS}</div><div class="post has-comments">{ARTICLE}</div>
        <div class="comment-list"><div>{READER_COMMENT}</div></div><div class="site-footer">Imprint</div>""",
    "intrusions": f"""<article>{ARTICLE.replace("<h2>", f'<div class="ad">{READER_COMMENT}</div><h2>')}
        <form><label>Your e-mail</label><input><button>Send</button></form><footer>Filed in news</footer></article>""",
    "one form": f"<form><nav>{NAV_LINKS}</nav><article>{ARTICLE}</article><aside><article>{READER_COMMENT}</article></aside>",
    "anonymous": f"<div>{NAV_LINKS}</div><div>{ARTICLE}</div><div><h4>More</h4>{NAV_LINKS}</div><div>Printed in 2024</div>",
    "comments open": f'<nav>{NAV_LINKS}</nav><article class="post comments-open">{ARTICLE}</article><footer>Hi</footer>',
    "legal": f'<nav>{NAV_LINKS}</nav><article class="legal">{ARTICLE}</article><footer>Imprint</footer>',
    "trending": f'<nav>{NAV_LINKS}</nav><article class="story trending">{ARTICLE}</article><footer>Imprint</footer>',
    "wrapped": f'<div class="content-sidebar-wrap"><article>{ARTICLE}</article><aside>{READER_COMMENT}</aside></div>',
    "foreign comments": f'<nav>{NAV_LINKS}</nav><article>{ARTICLE}</article><div id="kommentare">{READER_COMMENT * 2}</div>',
    "feedback": f'<main><article>{ARTICLE}</article><section class="feedback"><h3>Views</h3>{READER_COMMENT}</section></main>',
    "feedback inside": f'<article>{ARTICLE}<section class="feedback"><div>{READER_COMMENT}</div><div>{READER_COMMENT}</div></article>',
    "all foreign": f"""<div id="kopf">{NAV_LINKS}</div><div class="beitrag">{ARTICLE}</div>
        <div id="leserbriefe"><div class="brief"><h4>Ida</h4>{READER_COMMENT}</div></div><div id="fuss">Impressum</div>""",
    "foreign body": f'<nav>{NAV_LINKS}</nav><article>{ARTICLE.replace("</h1>", "</h1><div class=texto>")}</div></article>',
}


@pytest.fixture(scope="module")
def labeller(spark, corpus) -> BiLstm:
    return train_labeller(sample_pages(load(spark, corpus, "pages")))


def test_report_contains_article_text_for_each_page(spark, data_root):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
                    for block in blocks
                ),
            )
        )

    pages = collect_sql_rows("FROM pages", data_root / "sf0.1")
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    ]
    assert collect_rows(queries.main_texts(spark, data_root / "sf0.1")) == expected


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_main_text_across_layouts(labeller, layout):
    assert extract_texts(pa.array([LAYOUTS[layout]]), labeller).to_pylist() == [
        MAIN_TEXT
    ]


def test_accuracy_on_held_out_layouts_with_unseen_words(labeller):
    rng = random.Random(99)
    pages, labels = zip(
        *(generate_synthetic_page(generate_words(rng, 50), rng) for _ in range(200)),
        strict=True,
    )
    predicted = (
        labeller.log_odds(build_block_features(pages), np.array(list(map(len, pages))))
        > 0
    )
    assert (predicted == np.concatenate(labels)).mean() > 0.98


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        (
            "<p>a <b>bo</b>ld\n&amp;lt; &#x41;&eacute;<br>next<p>second",
            ["a bold &lt; Aé next", "second"],
        ),
        (
            '<title>t</title><script>x = "</p>"</script><!-- <p>no --><style>p{}</STYLE>1 < 2',
            ["1 < 2"],
        ),
        (
            '<div title="a > b">x<div hidden>y</div>z<svg/>!</div></b></div>end<a href="cut',
            ["x", "z!", "end"],
        ),
        ("<ul><li hidden>a<li>b</ul><p>&nbsp;</p><select><option>c</select>", ["b"]),
    ],
)
def test_parses_blocks_from_malformed_html(page, texts):
    assert [block.text for block in read_blocks(page)] == texts


@given(
    st.lists(
        st.sampled_from(
            [*"<>/=\"' &;x", "<p>", "</p>", "<li>", "<a ", "<!--", "<script>", "</div>"]
        )
    )
)
@settings(deadline=None)
def test_extraction_handles_arbitrary_markup(labeller, fragments):
    assert len(extract_texts(pa.array(["".join(fragments)]), labeller)) == 1


def test_gradient_matches_finite_differences_and_context_is_bidirectional():
    rng = np.random.default_rng(1)
    network = BiLstm(
        *(10 * weights.astype(float) for weights in BiLstm.random(3, 2, rng))
    )
    inputs = rng.normal(size=(8, 3))
    lengths = np.array([3, 0, 5])
    labels = rng.random(8) < 0.5

    def compute_loss(model: BiLstm) -> float:
        log_odds = model.log_odds(inputs, lengths)
        return np.mean(np.logaddexp(0, log_odds) - labels * log_odds)

    for name, gradient in network.gradient(inputs, lengths, labels)._asdict().items():
        perturbation = 1e-7 * rng.normal(size=gradient.shape)
        perturbed = network._replace(**{name: getattr(network, name) + perturbation})
        assert compute_loss(perturbed) - compute_loss(network) == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )
    output_delta = network.log_odds(
        inputs + (np.arange(8) == 5)[:, None], lengths
    ) - network.log_odds(inputs, lengths)
    assert (abs(output_delta) > 1e-12).tolist() == [False] * 3 + [True] * 5


def test_batched_log_odds_match_per_page_reference_lstm():
    rng = np.random.default_rng(2)
    network = BiLstm(
        *(10 * weights.astype(float) for weights in BiLstm.random(3, 2, rng))
    )
    pages = [rng.normal(size=(length, 3)) for length in (4, 1, 0, 7, 4)]

    def run_lstm(blocks: np.ndarray, direction: int) -> list[float]:
        input_weights, recurrent_weights, bias, readout, readout_bias = (
            weights[direction] for weights in network
        )
        hidden = np.zeros(2)
        cell = np.zeros(2)
        outputs = []
        for block in blocks:
            input_gate, forget_gate, output_gate, candidate = np.split(
                block @ input_weights + hidden @ recurrent_weights + bias[0], 4
            )
            cell = cell / (1 + np.exp(-forget_gate)) + np.tanh(candidate / 2) / (
                1 + np.exp(-input_gate)
            )
            hidden = np.tanh(cell) / (1 + np.exp(-output_gate))
            outputs.append((hidden @ readout + readout_bias).item())
        return outputs

    expected = np.concatenate(
        [np.add(run_lstm(page, 0), run_lstm(page[::-1], 1)[::-1]) for page in pages]
    )
    assert network.log_odds(
        np.concatenate(pages), np.array(list(map(len, pages)))
    ) == pytest.approx(expected)


def test_excludes_blocks_with_zero_log_odds(labeller):
    zero_weight_model = BiLstm(*map(np.zeros_like, labeller))
    assert extract_texts(
        pa.array([LAYOUTS["semantic"]]), zero_weight_model
    ).to_pylist() == [""]


def test_misleading_wrapper_on_every_page_does_not_affect_extraction(corpus, labeller):
    pages = [page for (page,) in collect_sql_rows("SELECT html FROM pages", corpus)]
    wrapped = [
        page.replace("<body>", '<body><div class="content-sidebar-wrap">')
        for page in pages
    ]
    assert extract_texts(pa.array(wrapped), train_labeller(wrapped)) == extract_texts(
        pa.array(pages), labeller
    )


def test_trains_on_size_limited_sample_of_large_pages(spark):
    large_pages = [
        f"<nav>{NAV_LINKS}</nav><article><h1>Part {n}</h1>{f'<p>{FIRST_PARAGRAPH}' * 2000}</article>"
        for n in range(6)
    ]
    sample = sample_pages(
        documents(spark, enumerate(large_pages)), "text", max_bytes=500_000
    )
    assert (
        len(sample) == 3
        and set(sample) < set(large_pages)
        and min(map(len, large_pages)) > 200_000
    )
    extracted = extract_texts(
        pa.array(large_pages[:1]), train_labeller(sample, n_layouts=0)
    )
    assert extracted.to_pylist() == ["\n\n".join(["Part 0", *[FIRST_PARAGRAPH] * 2000])]


def test_edge_case_rows(spark, labeller):
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{NAV_LINKS}</nav><footer>Imprint</footer>", ""),
        (LAYOUTS["semantic"], MAIN_TEXT),
        (LAYOUTS["semantic"], MAIN_TEXT),
        (
            "<article>" + f"<p>{FIRST_PARAGRAPH}" * 5000,
            "\n\n".join([FIRST_PARAGRAPH] * 5000),
        ),
        ("<div>" * 20_000 + f"<article>{ARTICLE}", MAIN_TEXT),
    ]
    pages_df = documents(spark, enumerate(page for page, _ in cases)).toDF(
        "page_id", "html"
    )
    extracted_df = with_main_text(with_clashing_columns(pages_df, "text"), labeller)
    expected = [(page_id, text, len(text)) for page_id, (_, text) in enumerate(cases)]
    assert collect_rows(extracted_df, "page_id", "text", "n_chars") == expected
    assert_clashing_columns_are_intact(extracted_df.toArrow().to_pylist())


def test_empty_input(spark):
    assert (
        collect_rows(with_main_text(documents(spark, []).toDF("page_id", "html"))) == []
    )
