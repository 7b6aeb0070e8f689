import pytest
from pyspark.sql import functions as F

from lodestar.operators.models import fit_matrix, seeded_permutations
from lodestar.plans import growth as G
from tests.duckdb_check import duck_rows
from lodestar.plans import restaurants as R


def test_feature_table_rows_are_the_inner_join(spark, sf001):
    table = G.restaurant_feature_table(spark, sf001)
    assert table.columns == G.FEATURE_COLUMNS
    ids = {r.restaurant_id for r in table.collect()}
    _, fact = duck_rows(R.RESTAURANT_FACT_SQL, sf001)
    assert ids <= {r[0] for r in fact}
    assert len(ids) == table.count() > 0


def test_matrix_is_fitted_on_training_rows(spark, sf001):
    table, fitted = G.model_inputs(spark, sf001)
    train = table.filter(F.col("split") == "train").toPandas()
    assert fitted.medians["average_rating"] == pytest.approx(train.average_rating.dropna().median())
    levels = fitted.levels["address_district"]
    assert levels == sorted(set(train.address_district.dropna())) or levels[0] is None
    m = G.restaurant_model_matrix(spark, sf001).collect()
    width = 13 + sum(len(v) for v in fitted.levels.values())
    assert all(len(r.features) == width for r in m)
    for r in m:
        assert sum(r.features[13:13 + len(levels)]) <= 1


def test_missing_prices_take_the_training_median(spark):
    row = {c: 1.0 for c in G.SPEC.numeric_order} | {c: True for c in G.SPEC.flag_cols} | {"address_district": "D", "contract_type": 1}
    prices = ["dish_avg_price", "dish_min_price", "dish_max_price"]
    rows = [row | {c: v for c in prices} for v in (10.0, 20.0, 40.0, 90.0, None)]
    table = spark.createDataFrame(rows, ", ".join(
        f"{c} {'boolean' if c in G.SPEC.flag_cols else 'double'}" for c in G.SPEC.numeric_order)
        + ", address_district string, contract_type int")
    features = [r[0] for r in table.select(fit_matrix(table, G.SPEC).features()).collect()]
    at = [G.SPEC.numeric_order.index(c) for c in prices]
    assert [[f[i] for i in at] for f in features if None in f] == []
    assert sorted(f[at[0]] for f in features) == [10.0, 20.0, 30.0, 40.0, 90.0]


def test_permutations_use_every_row_once(spark):
    df = spark.createDataFrame([(i * i,) for i in range(60)], "id long")
    rows = seeded_permutations(df, "id", 4, 1).collect()
    by_rep = {rep: {r.id: r.donor for r in rows if r.rep == rep} for rep in range(4)}
    for one in by_rep.values():
        assert sorted(one) == sorted(one.values()) == [i * i for i in range(60)]
    assert len({tuple(sorted(one.items())) for one in by_rep.values()}) == 4
    assert seeded_permutations(df.limit(0), "id", 4, 1).count() == 0


def test_grid_search_scores_every_setting(spark, sf001):
    rows = G.boosting_grid_search(spark, sf001, trees=4).collect()
    assert sorted((r.loss, r.alpha) for r in rows) == [(loss, a) for loss in ("huber", "squared") for a in G.ALPHAS]
    assert len({(r.mape, r.rmsle) for r in rows if r.loss == "squared"}) == 1
    for best, value in (("best_mape", "mape"), ("best_rmsle", "rmsle")):
        low = min(r[value] for r in rows)
        assert {r[best] for r in rows if r[value] == low} == {True} and not any(r[best] for r in rows if r[value] > low)


def test_growth_model_beats_mean_and_importance_law(spark, sf001):
    rows = {r.split: r for r in G.order_growth_model(spark, sf001).collect()}
    assert rows["validation"].rmse < rows["validation"].baseline_rmse
    imp = {r.column_name: r for r in G.permutation_importance(spark, sf001).collect()}
    assert set(imp) == set(G.SPEC.numeric_order) | set(G.SPEC.onehot_cols)
    valid = G.model_inputs(spark, sf001)[0].filter(F.col("split") == "validation").toPandas()
    for c, r in imp.items():
        if valid[c].astype(object).nunique(dropna=False) == 1:
            assert r.importance_mean == 0.0 and r.importance_std == 0.0
