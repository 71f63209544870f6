"""Tests for main-text extraction from HTML. All pages are synthetic."""

import random
import time
from itertools import product

import numpy as np
import pytest

from starloom.llm import tree_crf
from starloom.llm.dom import parse_blocks
from starloom.llm.main_text import extract_main_text, train_extraction_model
from tests.llm.corpus import prose
from tests.support import create_df, sort_rows, collect_sorted


def blocks(page):
    return [node.text for node in parse_blocks(page) if node.text]


def labelled_page(seed):
    rng = random.Random(seed)

    def generate_text(max_words):
        return prose(rng.random(), rng.randint(1, max_words))

    lines = [
        generate_text(8),
        *(generate_text(rng.choice([2, 80])) for _ in range(rng.randint(1, 6))),
    ]
    paragraphs = [f"<p>{line}</p>" for line in lines[1:]]
    paragraphs.insert(
        rng.randrange(3),
        f"<div class='advert'><p>{generate_text(30)}</div>" * rng.randrange(2),
    )
    container = rng.choice(
        ["<article>{}</article>", "<div id=story>{}</div>", "<div><div>{}</div></div>"]
    )
    article = container.format(f"<h1>{lines[0]}</h1>{''.join(paragraphs)}")
    headers = [
        f"<ul><li><a href=/>{generate_text(2)}<li><a href=/>{generate_text(2)}</ul>",
        f"<header>{generate_text(5)}</header>",
        "",
    ]
    footers = [
        f"<div id=comments><p>{generate_text(200)}</div>",
        f"<footer>{generate_text(20)}</footer>",
        f"<div>{generate_text(9)}</div>",
        "",
    ]
    return "".join(
        [*rng.sample(headers, 2), article, *rng.sample(footers, 2)]
    ), "\n".join(lines)


@pytest.fixture(scope="module")
def model(spark):
    pages = [*map(labelled_page, range(150)), (None, "x"), ("<p>x", None), ("", "")]
    return train_extraction_model(
        create_df(spark, "html string, main_text string", pages)
    )


@pytest.mark.parametrize(
    "page, expected",
    [
        (
            "<p>a <b>b</b>c\n\t&amp;lt; &#x41;&nbsp;&eacute;<P>d<br>e",
            ["a bc &lt; A é", "d", "e"],
        ),
        (
            "<title>t</title><script>'</p>x'</script><style>p{}</style><!-- <p>c -->a<svg><text>s</text></svg>",
            ["a"],
        ),
        (
            "<div title='a>b'>1 < 2 <![if x]></div></div></table>tail<script>unclosed",
            ["1 < 2", "tail"],
        ),
        (
            "<table><tr><td>a<td>b<tr><td><ul><li>c<li>d</table><h1>e</h2>f<a href=",
            list("abcdef"),
        ),
        (f"&#{'9' * 5000};&#000000000065;", ["�A"]),
    ],
)
def test_parses_markup_into_text_blocks(page, expected):
    assert blocks(page) == expected


@pytest.mark.parametrize(
    "piece",
    ["<div>x", "<a href='", "<!--", "<", "<button>x", "<li><div>", "</p", '<a b=" c'],
)
def test_parses_pathological_markup_in_linear_time(piece):
    start_time = time.process_time()
    parse_blocks(piece * 50_000)
    assert time.process_time() - start_time < 10


def test_message_passing_marginals_match_brute_force():
    parents = [-1, 0, 1, 1, 0]
    forest = tree_crf.Forest.of(
        [([-1], [0], [[0]]), (parents, [0, 1, 2, 2, 1], [[1], [2], [3], [4], [5]])]
    )
    weights = np.random.default_rng(3).normal(0, 2, (6, 3, 3))
    expected = np.zeros((5, 3))
    for states in product(range(3), repeat=5):
        parent_states = [(*states, 0)[parent] for parent in parents]
        expected[range(5), states] += np.exp(
            weights[range(1, 6), parent_states, states].sum()
        )
    assert tree_crf.compute_marginals(weights, forest)[1:] == pytest.approx(
        expected / expected[0].sum()
    )


def test_extracts_exact_main_text_from_held_out_pages(spark, model):
    pages_df = create_df(
        spark,
        "html string, main_text string",
        list(map(labelled_page, range(1000, 1200))),
    )
    assert extract_main_text(pages_df, model).filter("text = main_text").count() >= 196


def test_handles_edge_case_pages(spark, model):
    lines = [prose(seed, 12) for seed in range(8000)]
    long_page = f"<nav>Home</nav><article><h1>{'<p>'.join(lines)}</article>"
    cases = [
        (None, ""),
        ("", ""),
        ("<footer>Only this</footer>", ""),
        *[labelled_page(1)] * 2,
    ]
    cases.append((long_page, "\n".join(lines)))
    pages_df = create_df(
        spark,
        "html string, text string, url string",
        [(page, "old", None) for page, _ in cases],
    )
    assert collect_sorted(extract_main_text(pages_df, model)) == sort_rows(
        (*case, None) for case in cases
    )
    assert extract_main_text(pages_df.limit(0), model).collect() == []


def test_training_requires_a_labelled_page(spark):
    with pytest.raises(ValueError, match="no labelled page"):
        train_extraction_model(create_df(spark, "html string, main_text string", []))
