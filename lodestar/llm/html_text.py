"""Main text of web pages from a recurrent block labeller.

A page is cut into leaf blocks, the runs of text between block-level tags. A
bidirectional LSTM reads the whole sequence, each block as a vector of its tag path
(tags, classes and ids) and of its hashed words, and labels every block as article
or not, so the rest of the page counts in each decision.

The labeller is trained on a bounded sample of the pages themselves. Where tags name
their purpose they give the labels; further training pages set the same texts in
made-up layouts with the menus, notices, forms and comments that a small sample may
lack.
"""

from __future__ import annotations

import random
import re
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm import texts
from lodestar.session import table_path

TRAIN_PAGES = 400
PATH_SLOTS, WORD_SLOTS, HIDDEN = 96, 24, 16
WIDTH = PATH_SLOTS + WORD_SLOTS + 3

INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
             "strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = set("head script style noscript template title iframe svg object select textarea".split())
LEFTOVER = re.compile(r"<[a-zA-Z/!?][^<>]*$")

#: Words in tags, classes and ids that say a block is not part of the article.
ASIDE = ("nav menu header masthead footer aside sidebar widget ad ads advert banner promo sponsored cookie notice alert consent "
         "popup form newsletter subscribe signup login search comment comments reply discussion share social related "
         "breadcrumb pagination copyright").split()


class Blocks(HTMLParser):
    """Collects (tag path, text) of every leaf block; path items are tags with their class and id words."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, str]] = []
        self.found: list[tuple[str, str]] = []
        self.parts: list[str] = []
        self.path = ""

    def finish(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.found.append((self.path, text))
        self.parts = []

    def leave(self, depth: int) -> None:
        if any(tag not in INLINE for tag, _ in self.open[depth:]):
            self.finish()
        del self.open[depth:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.finish()
            tags = [t for t, _ in self.open]
            if "head" in tags and tag == "body":
                self.leave(tags.index("head"))
            elif "p" in tags:  # a block ends an open paragraph, and what is open inside it
                self.leave(len(tags) - 1 - tags[::-1].index("p"))
            elif tag in ("li", "td", "th", "tr", "dt", "dd", "option") and tags and tags[-1] == tag:
                self.leave(len(tags) - 1)
        if tag == "br":
            self.parts.append(" ")
        if tag not in VOID:
            named = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
            self.open.append((tag, f"{tag} {named}".strip().lower()))

    def handle_endtag(self, tag: str) -> None:
        for depth in range(len(self.open) - 1, -1, -1):
            if self.open[depth][0] == tag:
                self.leave(depth)
                return

    def handle_data(self, data: str) -> None:
        if not any(tag in UNSEEN for tag, _ in self.open):
            if not self.parts:
                self.path = ">".join(named for _, named in self.open)
            self.parts.append(data)


def leaf_blocks(html: str | None) -> list[tuple[str, str]]:
    """(tag path, text) of the blocks of a page, in page order, character references decoded, white space single."""
    parser = Blocks()
    parser.feed(LEFTOVER.sub("", html or ""))
    parser.close()
    parser.finish()
    return parser.found


@lru_cache(100_000)
def path_vector(path: str) -> np.ndarray:
    """Hashed words of a tag path; the innermost elements count again on their own."""
    out, items = np.zeros(PATH_SLOTS), [re.findall(r"[a-z0-9]+", item) for item in path.split(">")]
    for depth, words in enumerate(reversed(items)):
        for word in words:
            out[crc32(word.encode()) % PATH_SLOTS] = 1
            if depth < 2:
                out[crc32(f"{depth} {word}".encode()) % PATH_SLOTS] = 1
    return out


def block_vectors(blocks: list[tuple[str, str]]) -> np.ndarray:
    """One row per block: tag path, hashed words in proportion, length and closing punctuation."""
    out = np.zeros((len(blocks), WIDTH))
    for row, (path, text) in zip(out, blocks):
        words = text.split()
        row[:PATH_SLOTS] = path_vector(path)
        slots = np.fromiter((crc32(w.encode(errors="replace")) % WORD_SLOTS for w in words), np.int64, len(words))
        row[PATH_SLOTS:-3] = np.bincount(slots, minlength=WORD_SLOTS) / len(words)
        row[-3:] = min(len(words), 100) / 100, text[-1] in ".!?", 1
    return out


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Labeller:
    """Two LSTMs, one per direction, and a logistic output over both states."""

    inputs: np.ndarray  # (2, WIDTH, 4 * HIDDEN): input, forget and output gates, candidate
    states: np.ndarray  # (2, HIDDEN, 4 * HIDDEN)
    output: np.ndarray  # (2 * HIDDEN + 1,)

    @classmethod
    def fresh(cls, seed: int = 7) -> Labeller:
        rng = np.random.default_rng(seed)
        return cls(rng.normal(size=(2, WIDTH, 4 * HIDDEN)) * 0.15, rng.normal(size=(2, HIDDEN, 4 * HIDDEN)) * 0.15,
                   rng.normal(size=2 * HIDDEN + 1) * 0.15)

    def read(self, x: np.ndarray, mask: np.ndarray, way: int) -> tuple[np.ndarray, list]:
        """States (time, page, HIDDEN) of one direction, and what the backward pass needs."""
        steps, pages, _ = x.shape
        h, c = np.zeros((pages, HIDDEN)), np.zeros((pages, HIDDEN))
        out, kept, driven = np.zeros((steps, pages, HIDDEN)), [None] * steps, x @ self.inputs[way]
        for t in range(steps) if way == 0 else range(steps - 1, -1, -1):
            gates = driven[t] + h @ self.states[way]
            i, f, o = (sigmoid(gates[:, k * HIDDEN:(k + 1) * HIDDEN] + (k == 1)) for k in range(3))
            g, m = np.tanh(gates[:, 3 * HIDDEN:]), mask[t][:, None]
            new = f * c + i * g
            kept[t] = (h, c, i, f, o, g, np.tanh(new))
            c, h = np.where(m, new, c), np.where(m, o * kept[t][-1], h)
            out[t] = h
        return out, kept

    def probabilities(self, x: np.ndarray, mask: np.ndarray) -> np.ndarray:
        both = np.concatenate([self.read(x, mask, way)[0] for way in (0, 1)], axis=2)
        return sigmoid(both @ self.output[:-1] + self.output[-1])

    def gradients(self, x: np.ndarray, mask: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
        """Of the mean logistic loss over all blocks, by backpropagation through time."""
        runs = [self.read(x, mask, way) for way in (0, 1)]
        both = np.concatenate([run[0] for run in runs], axis=2)
        error = np.where(mask, sigmoid(both @ self.output[:-1] + self.output[-1]) - y, 0) / mask.sum()
        d_output = np.append(np.einsum("tp,tph->h", error, both), error.sum())
        d_inputs, d_states = np.zeros_like(self.inputs), np.zeros_like(self.states)
        for way, (_, kept) in enumerate(runs):
            above = error[:, :, None] * self.output[way * HIDDEN:(way + 1) * HIDDEN]
            dh, dc = np.zeros_like(above[0]), np.zeros_like(above[0])
            for t in range(len(x) - 1, -1, -1) if way == 0 else range(len(x)):
                h, c, i, f, o, g, squashed = kept[t]
                m, dh = mask[t][:, None], dh + above[t]
                inner = dc + dh * o * (1 - squashed ** 2)
                gates = np.concatenate([inner * g * i * (1 - i), inner * c * f * (1 - f), dh * squashed * o * (1 - o),
                                        inner * i * (1 - g ** 2)], axis=1) * m
                d_inputs[way] += x[t].T @ gates
                d_states[way] += h.T @ gates
                dh, dc = np.where(m, gates @ self.states[way].T, dh), np.where(m, inner * f, dc)
        return [d_inputs, d_states, d_output]


def padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """(time, page, WIDTH) vectors with a mask of the blocks that exist."""
    x = np.zeros((max(map(len, pages)), len(pages), WIDTH))
    mask = np.zeros(x.shape[:2], bool)
    for p, page in enumerate(pages):
        x[:len(page), p], mask[:len(page), p] = page, True
    return x, mask


def fit_labeller(pages: list[tuple[np.ndarray, np.ndarray]], passes: int = 12, batch: int = 32,
                 rate: float = 0.01) -> Labeller:
    """Adam over shuffled batches of (block vectors, labels)."""
    model, rng = Labeller.fresh(), random.Random(11)
    pages = [p for p in pages if len(p[0])]
    weights = [model.inputs, model.states, model.output]
    mean, square, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for _ in range(passes):
        rng.shuffle(pages)
        for start in range(0, len(pages), batch):
            some = pages[start:start + batch]
            x, mask = padded([p[0] for p in some])
            y = np.zeros(mask.shape)
            for p, (_, labels) in enumerate(some):
                y[:len(labels), p] = labels
            step += 1
            for w, g, m, v in zip(weights, model.gradients(x, mask, y), mean, square):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return model


def named_label(path: str) -> int:
    """Whether the tags' own names put a block in the article."""
    return int(not set(re.findall(r"[a-z]+", path)) & set(ASIDE))


def made_up_page(pool: list[str], rng: random.Random) -> tuple[np.ndarray, np.ndarray]:
    """Vectors and labels of texts from ``pool`` in a random layout around one article."""
    def some(low: int, high: int, cut: int | None = None) -> list[str]:
        return [" ".join(rng.choice(pool).split()[:cut and rng.randint(1, cut)]) for _ in range(rng.randint(low, high))]

    def aside() -> list[tuple[str, str, int]]:
        word = rng.choice(ASIDE)
        tag = word if word in ("nav", "header", "footer", "aside", "form") else rng.choice(["div", "section", "ul", "aside"])
        named = tag if word == tag and rng.random() < 0.7 else f"{tag} {word}" + rng.choice(["", "-box", " wide", "-list"])
        inner = rng.choice(["", ">p", ">ul>li", ">div>p", ">ul>li>a", ">h3"])
        return [(named + inner, t, 0) for t in some(1, 6, rng.choice([3, 12, None]))]

    root = "html>body" + rng.choice(["", "", ">div", ">div wrapper", ">div page"])
    main = rng.choice(["article", "article", "main", "main>article", "div content", "div post", "div entry-content", "div",
                       "section", "div article-body", "div main"])
    body = [(f"{main}>{rng.choice(['h1', 'header>h1', 'h1 title', 'h2']) if main != 'div' else 'h1'}", t, 1) for t in some(0, 1, 12)]
    body += [(f"{main}>{rng.choice(['p', 'p', 'p', 'p>b', 'h2', 'ul>li', 'blockquote', 'div', 'pre', 'table>tr>td'])}", t, 1)
             for t in some(1, 12, rng.choice([None, None, 40]))]
    after = [block for _ in range(rng.randint(0, 4)) for block in aside()]
    if rng.random() < 0.4:  # the article's end tag is missing, or the aside stands inside it
        after = [(f"{main}>{path}", t, y) for path, t, y in after]
    blocks = [block for _ in range(rng.randint(0, 4)) for block in aside()] + body + after
    blocks = [(f"{root}>{path}", t, y) for path, t, y in blocks if t]
    return block_vectors([b[:2] for b in blocks]), np.array([b[2] for b in blocks], float)


def train_labeller(pages: DataFrame, html: str = "html", rows: int = TRAIN_PAGES) -> Labeller:
    """Fits the labeller on at most ``rows`` pages, picked by a hash, and three times as many made-up layouts."""
    drawn = pages.filter(F.col(html).isNotNull()).select(html).orderBy(F.xxhash64(html), html).limit(rows).toPandas()
    found = [leaf_blocks(page) for page in drawn[html]]
    real = [(block_vectors(b), np.array([named_label(path) for path, _ in b], float)) for b in found]
    pool, rng = [text for b in found for _, text in b] or ["text"], random.Random(3)
    return fit_labeller(real + [made_up_page(pool, rng) for _ in range(3 * rows)])


def main_text(df: DataFrame, model: Labeller, html: str = "html", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """The ``keep`` columns of every row with ``text``, its article's blocks joined by line feeds; null gives no text."""
    def extract(batch: pa.RecordBatch) -> dict[str, object]:
        found = [leaf_blocks(page) for page in batch.column(html).to_pylist()]
        out = [""] * len(found)
        order = sorted((i for i in range(len(found)) if found[i]), key=lambda i: len(found[i]))
        for start in range(0, len(order), 100):  # pages of like length together
            some = order[start:start + 100]
            chosen = model.probabilities(*padded([block_vectors(found[i]) for i in some])) > 0.5
            for p, i in enumerate(some):
                out[i] = "\n".join(text for (_, text), yes in zip(found[i], chosen[:, p]) if yes)
        return {"text": out}

    return texts.map_batches(df.select(*dict.fromkeys([*keep, html])), extract, "text string", keep)


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    pages = spark.read.parquet(table_path(base_dir, "pages")).select("page_id", "url", "html")
    return main_text(pages, train_labeller(pages)).withColumn("n_chars", F.length("text").cast("long"))
