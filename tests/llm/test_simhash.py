"""Fingerprints and groups against a direct computation over all pairs."""

import random

import xxhash

from lodestar.llm import simhash


def plain_fingerprint(text):
    words = [w for w in (text or "").encode().lower().replace(b"\n", b" ").split(b" ") if w]
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, bits):
    label = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            for j in prints:
                if (prints[i] ^ prints[j]).bit_count() <= bits and label[j] < label[i]:
                    label[i], changed = label[j], True
    return label


def test_groups_match_all_pairs(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    texts = {1: None, 2: "", 3: " \n ", 4: "One", 5: "one", 6: "A b", 7: "é ü É"}
    for i in range(10, 90):  # made-up documents, some of them edited copies
        base = [rng.choice(words) for _ in range(150)]
        texts[i * 10] = " ".join(base)
        if i % 3 == 0:
            base[rng.randrange(150)] = "edited"
            texts[i * 10 + 1] = "\n".join(base)
            texts[i * 10 + 2] = " ".join(base).upper()
    docs = spark.createDataFrame([(k, t, 0) for k, t in texts.items()], "doc_id long, text string, fingerprint int")
    got = {r["doc_id"]: r for r in simhash.near_duplicates(docs).collect()}
    prints = {k: plain_fingerprint(t) for k, t in texts.items()}
    assert {k: r["fingerprint"] % 2 ** 64 for k, r in got.items()} == prints
    assert {k: r["component_id"] for k, r in got.items()} == plain_groups(prints, 2)


def test_every_close_pair_meets_across_leaves(spark):
    rng = random.Random(9)
    points = {rng.getrandbits(64) for _ in range(300)}
    for p in list(points):
        points.add(p ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)))
    centre = rng.getrandbits(64)
    points |= {centre ^ (1 << i) ^ (1 << j) for i in range(20) for j in range(i)}  # one dense group
    signed = [p - 2 ** 64 if p >> 63 else p for p in points]
    df = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    links = simhash.close_fingerprints(df, 2, sample=300, leaf=60).collect()
    assert len(links) < 20 * len(points)
    index = {p: i for i, p in enumerate(sorted(signed))}
    want = plain_groups({i: p % 2 ** 64 for p, i in index.items()}, 2)
    label = dict(zip(want, want))
    for _ in range(len(links)):
        before = dict(label)
        for src, dst in links:
            assert ((src ^ dst) % 2 ** 64).bit_count() >= 1
            low = min(label[index[src]], label[index[dst]])
            label[index[src]] = label[index[dst]] = low
        if label == before:
            break
    assert label == want


def test_no_rows(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
