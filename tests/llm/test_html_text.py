"""Blocks of odd pages, and a labeller trained on made-up layouts tried on others."""

import random

import numpy as np
import pytest

from lodestar.llm import html_text as ht


def test_blocks():
    page = ("<html><head><title>T</title><script>x('</p>')</script></head><body><ul><li>Menu<li>More</ul>"
            "<p>One&nbsp;&amp; <b>bo</b>ld<br>line<p>Two\n <i>words<div>x</div><style>p{}</style>tail <a hre")
    assert [t for _, t in ht.leaf_blocks(page)] == ["Menu", "More", "One & bold line", "Two words", "x", "tail"]
    assert ht.leaf_blocks(None) == ht.leaf_blocks("") == [] and ht.leaf_blocks("plain") == [("", "plain")]


@pytest.fixture(scope="module")
def model():
    pool, rng = ["Some words of text here.", "A longer line, with more words in it than the first.", "Short"], random.Random(1)
    return ht.fit_labeller([ht.made_up_page(pool, rng) for _ in range(600)])


def test_unseen_layouts(model):
    pool, rng, wrong, total = ["Other words are used in this one.", "Brief", "Nothing here was seen in training."], random.Random(2), 0, 0
    for _ in range(100):
        x, y = ht.made_up_page(pool, rng)
        found = model.probabilities(*ht.padded([x]))[:, 0] > 0.5
        wrong, total = wrong + (found != y).sum(), total + len(y)
    assert wrong < 0.03 * total


def test_gradients_match_differences():
    model, rng = ht.Labeller.fresh(), np.random.default_rng(0)
    x, mask = ht.padded([rng.normal(size=(n, ht.WIDTH)) for n in (4, 2)])
    y = (rng.random(mask.shape) > 0.5).astype(float)

    def loss():
        p = model.probabilities(x, mask)
        return -(np.log(np.where(y > 0, p, 1 - p)) * mask).sum() / mask.sum()

    for weights, gradient in zip((model.inputs, model.states, model.output), model.gradients(x, mask, y)):
        for at in [tuple(rng.integers(0, s) for s in weights.shape) for _ in range(5)]:
            weights[at] += 1e-5
            up = loss()
            weights[at] -= 2e-5
            assert abs((up - loss()) / 2e-5 - gradient[at]) < 1e-6
            weights[at] += 1e-5


def test_rows(spark, model):
    page = "<body><nav><a>Home</a></nav><article><h1>Title</h1><p>Body text is here.</article><footer>Bye</footer>"
    df = spark.createDataFrame([(1, "u", page), (2, None, None), (2, "u", "")], "page_id long, url string, html string")
    got = sorted((r["page_id"], r["text"]) for r in ht.main_text(df, model).collect())
    assert got == [(1, "Title\nBody text is here."), (2, ""), (2, "")]
    assert ht.main_text(df.limit(0), model).count() == 0
