"""Text scores from a class-based bigram model (Brown classes by exchange clustering).

A token's probability is that of its class after the previous token, times that of the
word within its class. Word counts cover the whole training corpus, and every word has
a class learned from its own neighbours.

Tasks hold the ``FREQUENT`` most frequent words and the most frequent endings; as a
neighbour, any other word counts by its ending. Texts are encoded by these codes once.
Clustering starts from the most frequent words and the endings, exchanged one by one.
Sweeps over all codes follow: each counts the classes beside every code and moves it to
the class that makes them likeliest. Last, every other word takes the class that makes
it likeliest after the words before it; a 62-bit hash stands for the word until then.

Scoring takes a text's other words out, joins them with the vocabulary and puts their
counts and classes back in place. Words unseen in training take their ending's class.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from hashlib import blake2b
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm import texts
from lodestar.llm.quality_model import is_held_out
from lodestar.session import materialize

FREQUENT, CLUSTERED, ENDINGS, CLASSES = 65_536, 1_500, 500, 64
ENDING = 2  # characters that name a word's group
PRIOR = 0.1  # added to every word count
BACKOFF = 20.0  # weight of the class frequencies against the observed transitions
HELD_WORDS = 500_000  # distinct words a task counts before it hands them on
SWEEPS = 4  # over all codes, at most
RARE_KEY = 1 << 62  # from where on the keys of words that are not frequent lie
CODES = 64  # whose neighbours' counts travel in one record
END, OTHER = 0, 1  # symbols of a text's end and of words with a rare ending


def count_words(docs: DataFrame, text: str) -> DataFrame:
    """(word, n): how often each word occurs, A-Z as lower case."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for raw in texts.utf8(batch.column(0)):
                counts.update(raw.lower().split())
                if len(counts) > HELD_WORDS:
                    yield rows(counts)
                    counts = Counter()
        yield rows(counts)

    def rows(counts: Counter) -> pa.RecordBatch:
        words = pa.array(list(counts), pa.binary()).cast(pa.string())
        return pa.RecordBatch.from_arrays([words, pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    return docs.select(text).mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class Lexicon:
    """What tasks know of the vocabulary: the frequent words' counts, and symbols of words and of endings."""

    total: int
    distinct: int
    words: dict[bytes, int]
    counts: np.ndarray
    symbols: np.ndarray
    endings: dict[str, int]
    size: int
    types: np.ndarray = field(default_factory=lambda: np.zeros(0))  # distinct words per symbol

    def places(self, words: list[bytes]) -> np.ndarray:
        """Place in ``words`` of each word, -1 if it is not frequent."""
        return np.fromiter(map(self.words.get, words, repeat(-1)), np.int64, len(words))

    def ending_symbols(self, words: list[bytes]) -> list[int]:
        return [self.endings.get(w.decode(errors="replace")[-ENDING:], OTHER) for w in words]

    def code_symbols(self) -> np.ndarray:
        return np.append(self.symbols[:-1], np.arange(2 + len(self.endings)))


def rare_keys(words: list[bytes]) -> np.ndarray:
    """A hash from ``RARE_KEY`` on for each word."""
    digests = b"".join([blake2b(w, digest_size=8).digest() for w in words])
    return (np.frombuffer(digests, ">u8") >> 2).astype(np.int64) | RARE_KEY


def read_lexicon(vocabulary: DataFrame, texts_seen: int) -> Lexicon:
    """Totals, the most frequent words and the most frequent endings; all bounded in number."""
    total, distinct = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    top = vocabulary.orderBy(F.desc("n"), "word").limit(FREQUENT).toArrow().to_pandas()
    named = top["word"].tolist()[:CLUSTERED]
    groups = (vocabulary.filter(~F.col("word").isin(named)).groupBy(F.right("word", F.lit(ENDING)).alias("ending"))
              .agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("types")))
    common = groups.orderBy(F.desc("n"), "ending").limit(ENDINGS).toArrow().to_pandas()
    endings = {e: i for i, e in enumerate(common["ending"], 2)}
    first = 2 + len(endings)
    words = {w.encode(): i for i, w in enumerate(top["word"])}
    symbols = [first + i if i < CLUSTERED else endings.get(w[-ENDING:], OTHER) for i, w in enumerate(top["word"])]
    types = np.ones(first + len(named))
    types[2:first] = common["types"]
    types[OTHER] = distinct - len(named) - common["types"].sum()
    return Lexicon(total + texts_seen, distinct + (texts_seen > 0), words, np.append(top["n"].to_numpy(np.int64), 0),
                   np.array([*symbols, OTHER]), endings, len(types), types)


def encode_texts(docs: DataFrame, text: str, lexicon: Lexicon) -> DataFrame:
    """(codes, others): the codes of many texts in a row, an end around each, and the keys of those that are not frequent."""
    first_rare = len(lexicon.words)

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in texts.pieces(whole, 5000):
                end = np.array([first_rare + END])
                parts, rare = [end], []
                for raw in texts.utf8(batch.column(0)):
                    words = raw.lower().split()
                    at = lexicon.places(words)
                    parts += [at, end]
                    rare += [words[i] for i in np.flatnonzero(at < 0).tolist()]
                codes = np.concatenate(parts)
                codes[codes < 0] = first_rare + np.array(lexicon.ending_symbols(rare), np.int64)
                yield pa.RecordBatch.from_arrays([pa.array([codes.astype(np.int32).tobytes()], pa.binary()),
                                                  pa.array([rare_keys(rare).tobytes()], pa.binary())], ["codes", "others"])

    return docs.select(text).mapInArrow(make, "codes binary, others binary")


def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The encoded texts of each row, and the keys of their other words."""
    for batch in batches:
        for codes, others in zip(*batch.columns):
            yield np.frombuffer(codes.as_py(), np.int32).astype(np.int64), np.frombuffer(others.as_py(), np.int64)


def nonzero_cells(counts: np.ndarray, width: int) -> Iterator[pa.RecordBatch]:
    """(key, k, n): row, column and value of what is not zero in a table laid out flat."""
    at = np.flatnonzero(counts)
    for some in np.array_split(at, len(at) // 500_000 + 1):
        yield cell_rows(some // width, some % width, counts[some])


def cell_rows(*columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], ["key", "k", "n"])


def count_transitions(encoded: DataFrame, lexicon: Lexicon) -> np.ndarray:
    """Symbol bigrams over all texts, each text between two ends."""
    size, symbols = lexicon.size, lexicon.code_symbols()

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size * size, np.int64)
        for codes, _ in lines(batches):
            line = symbols[codes]
            np.add.at(counts, line[:-1] * size + line[1:], 1)
        yield from nonzero_cells(counts, size)

    return square(encoded.mapInArrow(make, "key long, k long, n long"), size)  # at most the square of the number of symbols


def square(cells: DataFrame, size: int) -> np.ndarray:
    """Sums of ``n`` by ``key`` and ``k``, both under ``size``."""
    got = cells.groupBy("key", "k").agg(F.sum("n").alias("n")).toArrow().to_pandas()
    out = np.zeros((size, size))
    out[got["key"].to_numpy(np.int64), got["k"].to_numpy(np.int64)] = got["n"]
    return out


def exchange_classes(pairs: np.ndarray, classes: int = CLASSES, sweeps: int = 8) -> np.ndarray:
    """A class per symbol: each in turn moves to the class that makes the bigrams likeliest, until none moves.

    The text end keeps a class of its own.
    """
    def f(x: np.ndarray) -> np.ndarray:
        return x * np.log(np.maximum(x, 1))

    n = len(pairs)
    order = np.argsort(-pairs.sum(1), kind="stable")
    order = order[order != END]
    label = np.zeros(n, np.int64)
    label[order] = 1 + np.arange(n - 1) % (classes - 1)
    member = np.zeros((n, classes))
    member[np.arange(n), label] = 1
    joint = member.T @ pairs @ member
    after, before = pairs @ member, (member.T @ pairs).T  # by class, for each symbol
    out_all, in_all = pairs.sum(1), pairs.sum(0)
    diagonal = np.arange(classes)
    for _ in range(sweeps):
        moved = 0
        for w in order.tolist():
            a, s = label[w], pairs[w, w]
            r, l = after[w].copy(), before[w].copy()
            r[a] -= s
            l[a] -= s
            joint[a] -= r
            joint[:, a] -= l
            joint[a, a] -= s
            rows, columns = joint.sum(1), joint.sum(0)
            gain = (f(joint + r) - f(joint)).sum(1) + (f(joint.T + l) - f(joint.T)).sum(1)
            own = joint[diagonal, diagonal]
            gain += f(own + r + l + s) - f(own + r) - f(own + l) + f(own)
            gain -= f(rows + out_all[w]) - f(rows) + f(columns + in_all[w]) - f(columns)
            gain[0] = -np.inf
            b = int(gain.argmax()) if gain.max() > gain[a] + 1e-9 else a
            joint[b] += r
            joint[:, b] += l
            joint[b, b] += s
            if b != a:
                moved += 1
                label[w] = b
                after[:, a] -= pairs[:, w]
                after[:, b] += pairs[:, w]
                before[:, a] -= pairs[w]
                before[:, b] += pairs[w]
        if not moved:
            break
    return label


@dataclass
class ClassModel:
    """Smoothed class transitions, and the size of each class for the words in it."""

    transition: np.ndarray  # log10, [previous class, class]
    tokens: np.ndarray
    types: np.ndarray

    def emission(self, count: np.ndarray, c: np.ndarray) -> np.ndarray:
        """log10 probability of words within their classes, given their training counts."""
        return np.log10((count + PRIOR) / (self.tokens[c] + PRIOR * (self.types[c] + 1)))


def fit_model(joint: np.ndarray, types: np.ndarray) -> ClassModel:
    tokens = joint.sum(0)
    prior = (tokens + PRIOR) / (tokens + PRIOR).sum()
    transition = (joint + BACKOFF * prior) / (joint.sum(1, keepdims=True) + BACKOFF)
    return ClassModel(np.log10(transition), tokens, types)


def pack_counts(counts: np.ndarray) -> pa.RecordBatch:
    """(block, places, n): what is not zero in a table of ``2 * CLASSES`` columns, ``CODES`` of its rows in a record."""
    size = CODES * 2 * CLASSES
    records = []
    for block in range(-(-len(counts) // size)):
        part = counts[block * size:(block + 1) * size]
        at = np.flatnonzero(part)
        if len(at):
            records.append((block, at.astype(np.uint16).tobytes(), part[at].tobytes()))
    columns = zip(*records) if records else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, (pa.int64(), pa.binary(), pa.binary()))],
                                      ["block", "places", "n"])


def add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, beside, times): the sums of packed tables, a row for each of their rows that is not empty."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, places, n in zip(*batch.columns):
            total = sums.setdefault(block.as_py(), np.zeros(CODES * 2 * CLASSES, np.int64))
            total[np.frombuffer(places.as_buffer(), np.uint16)] += np.frombuffer(n.as_buffer(), np.int32)
    for block, total in sums.items():
        at = np.flatnonzero(total)
        key, starts = np.unique(at // (2 * CLASSES), return_index=True)
        offsets = pa.array(np.append(starts, len(at)), pa.int32())
        yield pa.RecordBatch.from_arrays(
            [pa.array(block * CODES + key), *(pa.ListArray.from_arrays(offsets, pa.array(x)) for x in (at % (2 * CLASSES), total[at]))],
            ["key", "beside", "times"])


def neighbour_classes(encoded: DataFrame, label: np.ndarray) -> DataFrame:
    """For each code the classes after it and, from ``CLASSES`` on, before it."""
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, one = np.zeros(len(label) * 2 * CLASSES, np.int32), np.int32(1)  # numpy adds fast only within one type
        for line, _ in lines(batches):
            c, place = label[line], line * 2 * CLASSES
            np.add.at(counts, place[:-1] + c[1:], one)
            np.add.at(counts, place[1:] + CLASSES + c[:-1], one)
        yield pack_counts(counts)

    return (encoded.mapInArrow(make, "block long, places binary, n binary").repartition("block")
            .mapInArrow(add_counts, "key long, beside array<long>, times array<long>"))


def class_pairs(beside: DataFrame, label: np.ndarray) -> np.ndarray:
    """How often each class comes before each other, from the classes after every code."""
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        joint = np.zeros(CLASSES * 2 * CLASSES, np.int64)
        for batch in batches:
            key, near, times = batch.columns
            own = np.repeat(label[key.to_numpy()], near.value_lengths().to_numpy())
            np.add.at(joint, own * 2 * CLASSES + near.flatten().to_numpy(), times.flatten().to_numpy())
        yield from nonzero_cells(joint, 2 * CLASSES)

    return square(beside.select("key", "beside", "times").mapInArrow(make, "key long, k long, n long")
                  .filter(F.col("k") < CLASSES), CLASSES)


def classes_before(encoded: DataFrame, label: np.ndarray, frequent: int) -> DataFrame:
    """For each other word the classes before it, from ``CLASSES`` on; the words and ends that tasks know are summed by class.

    A class may be listed several times, each with a part of its count.
    """
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.zeros(CLASSES * 2 * CLASSES, np.int64)
        for line, others in lines(batches):
            c, rare = label[line], line[1:] > frequent + END
            np.add.at(known, (c[1:] * 2 * CLASSES + CLASSES + c[:-1])[~rare], 1)
            keys, word = np.unique(others, return_inverse=True)
            pair, n = np.unique(word * CLASSES + c[:-1][rare], return_counts=True)
            yield cell_rows(keys[pair // CLASSES], CLASSES + pair % CLASSES, n)
        yield from nonzero_cells(known, 2 * CLASSES)

    return (encoded.mapInArrow(make, "key long, k long, n long").groupBy("key").agg(F.collect_list(F.struct("k", "n")).alias("_b"))
            .select("key", F.col("_b.k").alias("beside"), F.col("_b.n").alias("times")))


def likelihood(joint: np.ndarray) -> float:
    """Log-likelihood of the training texts under their classes, up to what no exchange changes."""
    return sum(sign * (x * np.log(np.maximum(x, 1))).sum() for sign, x in ((1, joint), (-1, joint.sum(0)), (-1, joint.sum(1))))


def learn_classes(encoded: DataFrame, label: np.ndarray, end: int) -> tuple[np.ndarray, ClassModel]:
    """Moves every code to its likeliest class, sweep by sweep, for as long as the texts get likelier."""
    best = beside = None
    for sweep in range(SWEEPS + 1):
        beside = materialize(neighbour_classes(encoded, label), "classes", beside)
        joint = class_pairs(beside, label)
        if best and likelihood(joint) <= best[0]:
            break
        best = likelihood(joint), label, fit_model(joint, np.zeros(CLASSES))
        if sweep < SWEEPS:
            moved = texts.map_batches(beside, likeliest_class(best[2]), "c long", ["key"], 20_000).toArrow().to_pandas()
            label = label.copy()
            label[moved["key"].to_numpy(np.int64)] = moved["c"]
            label[end] = END
    return best[1:]


def likeliest_class(model: ClassModel) -> Callable[[pa.RecordBatch], dict[str, object]]:
    """The class that makes the classes beside each key likeliest; that of text ends is never taken."""
    weights = np.concatenate([model.transition.T, model.transition - np.log10(model.tokens + PRIOR)])

    def move(batch: pa.RecordBatch) -> dict[str, object]:
        beside, times = batch.column("beside"), batch.column("times")
        row = np.repeat(np.arange(batch.num_rows), beside.value_lengths().to_numpy())
        counts = np.bincount(row * 2 * CLASSES + beside.flatten().to_numpy(), times.flatten().to_numpy(),
                             batch.num_rows * 2 * CLASSES)
        gain = counts.reshape(-1, 2 * CLASSES) @ weights
        gain[:, END] = -np.inf
        return {"c": gain.argmax(1)}

    return move


def place_others(encoded: DataFrame, label: np.ndarray, frequent: int, model: ClassModel) -> tuple[DataFrame, ClassModel]:
    """(key, c): the likeliest class of every other word, and the model of all words in their classes."""
    likeliest = likeliest_class(model)

    def place(batch: pa.RecordBatch) -> dict[str, object]:
        key = batch.column("key").to_numpy()
        return {"c": np.where(key < CLASSES, key, likeliest(batch)["c"])}

    placed = materialize(texts.map_batches(classes_before(encoded, label, frequent), place, "c long", ["key", "beside", "times"],
                                           20_000), "classes")
    joint = square(placed.select(F.explode(F.arrays_zip("beside", "times")).alias("_b"), F.col("c").alias("k"))
                   .select((F.col("_b.beside") - CLASSES).alias("key"), "k", F.col("_b.times").alias("n")), CLASSES)
    types = np.bincount(label[:frequent], minlength=CLASSES).astype(float)
    for c, n in placed.filter(F.col("key") >= RARE_KEY).groupBy("c").count().collect():
        types[c] += n
    return placed.select("key", "c"), fit_model(joint, types)


def score_texts(df: DataFrame, train: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns of every row of ``df`` with its scores under a model of ``train``'s texts.

    ``base_score`` is the log10 probability under word frequencies alone and ``score``
    that of the class model; ``n_tokens`` counts the text's end too, ``n_known`` the
    tokens seen in training. Null and empty texts hold just their end.
    """
    vocabulary = materialize(count_words(train, text), "vocabulary")
    lexicon = read_lexicon(vocabulary, train.count())
    encoded = materialize(encode_texts(train, text, lexicon), "codes")
    start = exchange_classes(count_transitions(encoded, lexicon))
    frequent = len(lexicon.words)
    label, model = learn_classes(encoded, start[lexicon.code_symbols()], frequent + END)
    classes, model = place_others(encoded, label, frequent, model)
    own_class = np.append(label[:frequent], 0).astype(np.uint8)
    scale = lexicon.total + PRIOR * (lexicon.distinct + 1)
    ends = float(model.tokens[END])
    base_log = np.log10((lexicon.counts + PRIOR) / scale)
    own_log = model.emission(lexicon.counts, own_class)
    end_log = float(np.log10((ends + PRIOR) / scale))
    results = "n_tokens long, n_known long, train_tokens long, base_score double, score double"
    kept = [c for c in keep if c not in ("n_tokens", "n_known", "train_tokens", "base_score", "score")]

    def frequent_part(batch: pa.RecordBatch) -> dict[str, object]:
        rows = []
        for raw in texts.utf8(batch.column(text)):
            words = raw.lower().split()
            at = lexicon.places(words)
            spots = np.flatnonzero(at < 0)
            others: dict[bytes, int] = {}
            which = [others.setdefault(words[i], len(others)) for i in spots.tolist()]
            guess = label[frequent + np.array(lexicon.ending_symbols(list(others)), np.int64)].astype(np.uint8)
            seen = at[at >= 0]
            rows.append((len(seen) + (ends > 0), base_log[seen].sum() + end_log, own_log[seen].sum(), own_class[at].tobytes(),
                         spots.astype(np.int32), np.array(which, np.int32), guess.tobytes(), [w.decode(errors="replace") for w in others]))
        return dict(zip(("_known", "_base", "_own", "_path", "_spots", "_which", "_guess", "_words"), map(list, zip(*rows))))

    part = materialize(texts.map_batches(
        df.select(*dict.fromkeys([*kept, text])).withColumn("_row", F.monotonically_increasing_id()), frequent_part,
        "_known long, _base double, _own double, _path binary, _spots array<int>, _which array<int>, _guess binary, "
        "_words array<string>", [*kept, "_row"]), "scores")

    def keyed(batch: pa.RecordBatch) -> dict[str, object]:
        words = texts.utf8(batch.column("word"))
        return {"key": np.where(lexicon.places(words) < 0, rare_keys(words), 0)}

    rare = (texts.map_batches(vocabulary, keyed, "key long", ["word", "n"], 50_000).filter(F.col("key") >= RARE_KEY)
            .join(classes, "key").select("word", "n", "c"))
    more = (part.select("_row", F.posexplode("_words").alias("_i", "word")).join(rare, "word")
            .groupBy("_row").agg(F.collect_list(F.struct("_i", "n", "c")).alias("_m"))
            .select("_row", *(F.col(f"_m.{c}").alias(f"_m{c}") for c in ("_i", "n", "c"))))

    def whole(batch: pa.RecordBatch) -> dict[str, object]:
        def arrays(name: str) -> Iterator[np.ndarray]:
            return (np.asarray(x.values, np.int64) if x.is_valid else np.zeros(0, np.int64) for x in batch.column(name))

        rows = []
        for known, base, own, path, guess, spots, which, i, n, c in zip(
                *(batch.column(x).to_pylist() for x in ("_known", "_base", "_own", "_path", "_guess")),
                *map(arrays, ("_spots", "_which", "_m_i", "_mn", "_mc"))):
            beside = np.frombuffer(guess, np.uint8).astype(np.int64)  # the class a word has as a neighbour
            own_c, count = beside.copy(), np.zeros(len(guess))
            own_c[i], count[i] = c, n
            line = np.zeros(len(path) + 2, np.int64)  # between two ends
            line[1:-1] = np.frombuffer(path, np.uint8)
            before = line[:-1].copy()
            line[1 + spots], before[1 + spots] = own_c[which], beside[which]
            rows.append((len(path) + 1, known + int((count[which] > 0).sum()), int(lexicon.total),
                         base + np.log10((count[which] + PRIOR) / scale).sum(),
                         own + model.emission(count, own_c)[which].sum() + model.transition[before, line[1:]].sum()))
        return dict(zip(("n_tokens", "n_known", "train_tokens", "base_score", "score"), map(list, zip(*rows))))

    return texts.map_batches(part.drop("_words").join(more, "_row", "left"), whole, results, kept).select(
        *kept, "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores of every document under a model of nine folds in ten."""
    docs = texts.documents(spark, base_dir).withColumn("held_out", is_held_out("doc_id", 10))
    return score_texts(docs, docs.filter("NOT held_out"), keep=("doc_id", "held_out"))
