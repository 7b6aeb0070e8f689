"""Links and groups against a full cosine matrix."""

import numpy as np

from lodestar.llm import embeddings


def test_matches_all_pairs(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(60, 8))
    rows = [*base, *(base[:30] + rng.normal(size=(30, 8)) * 0.15), *([base[5]] * 4), base[7] * 3]
    rows += [base[9] + rng.normal(size=8) * 0.05 for _ in range(80)]  # one dense group
    rows = [list(map(float, r)) for r in rows] + [None, [], [0.0] * 8, [1.0, None] * 4, [float("nan")] * 8, [1.0, 0.0]]
    ids = rng.permutation(len(rows)).tolist()
    df = spark.createDataFrame([(i, v, 1) for i, v in zip(ids, rows)], "vec_id long, embedding array<double>, n_links int")
    got = {r["vec_id"]: r for r in embeddings.near_embeddings(df, centres=4, block=20).collect()}
    x = np.array(rows[:-6])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= 0.9
    label = np.array(ids[:-6])
    for _ in label:
        label = np.where(near, label[None, :], 10 ** 9).min(1)
    assert len(got) == len(rows)
    for i, v in enumerate(ids):
        links, component = (near[i].sum() - 1, label[i]) if i < len(x) else (0, v)
        assert (got[v]["n_links"], got[v]["component_id"], got[v]["kept"]) == (links, component, v == component), i


def test_no_rows(spark):
    assert embeddings.near_embeddings(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
