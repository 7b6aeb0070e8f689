"""Removed spans against a direct scan of every string."""

import random

from lodestar.llm import suffix_array as sa


def plain(rows, length):
    """{(id, text): removed byte flags}, taking documents in id order, null last."""
    seen, out = set(), {}
    for i, text in sorted(set(rows), key=lambda r: (r[0] is None, r[0] or 0)):
        raw = (text or "").encode()
        flags = [False] * len(raw)
        for start in range(len(raw) - length + 1):
            string = raw[start:start + length]
            if string in seen:
                flags[start:start + length] = [True] * length
            seen.add(string)
        out[i, text] = flags
    return out


def check(spark, rows, length=100):
    df = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, removed string")
    want = plain(rows, length)
    got = sa.remove_repeats(df, length=length).collect()
    assert len(got) == len(rows)
    for r in got:
        raw, flags = (r["text"] or "").encode(), want[r["doc_id"], r["text"]]
        have = [any(s["since"] <= b < s["upto"] for s in r["removed"]) for b in range(len(raw))]
        assert have == flags, (r["doc_id"], len(raw))
        assert bytes(r["kept_bytes"]) == bytes(b for b, gone in zip(raw, flags) if not gone)


def make_rows(seed):
    rng = random.Random(seed)  # made-up documents with shared passages, copies, periodic text and odd rows
    words = ["ab", "the", "né", "of", "xyz", "q\x00", "tion", "日本"]
    text = lambda n: " ".join(rng.choice(words) + str(rng.randrange(9)) for _ in range(n))
    passages = [text(30) for _ in range(4)]
    rows = [(1, None), (2, ""), (3, "short"), (4, "a" * 400), (5, "a" * 99), (6, "ha " * 120), (7, ("twenty letters, say: " * 7)[:130]),
            (None, passages[0])]
    for i in range(10, 60):
        rows.append((i * 7 % 101 + 10, text(rng.randrange(40)) + rng.choice(passages)[rng.randrange(30):] + text(rng.randrange(40))))
    rows += [(500, rows[10][1]), (500, rows[10][1]), (501, rows[10][1][:-1] + "!")]
    return rows


def test_matches_direct_scan(spark):
    check(spark, make_rows(1))


def test_common_anchor_over_many_shards(spark, monkeypatch):
    monkeypatch.setattr(sa, "COMMON", 5)
    monkeypatch.setattr(sa, "SHARD_PIECES", 30)
    check(spark, make_rows(2))


def test_no_rows(spark):
    assert sa.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
