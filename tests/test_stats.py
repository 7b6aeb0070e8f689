import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from lodestar.operators.stats import exact_percentiles, nice_bin_width
from lodestar.plans import cars, meters
from tests.duckdb_check import assert_same, duck_rows

CASES = [
    (meters, "meter_readings_typed", meters.METER_READINGS_TYPED_SQL),
    (meters, "meter_describe", meters.METER_DESCRIBE_SQL),
    (meters, "voltage_histogram_by_meter", meters.VOLTAGE_HISTOGRAM_BY_METER_SQL),
    (cars, "car_price_histogram", cars.CAR_PRICE_HISTOGRAM_SQL),
    (cars, "car_correlation_matrix", cars.CAR_CORRELATION_MATRIX_SQL),
    (cars, "car_price_trend_lines", cars.CAR_PRICE_TREND_LINES_SQL),
]


@pytest.mark.parametrize("mod,name,sql", CASES, ids=[c[1] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, mod, name, sql, folder):
    base = f"{data_root}/{folder}"
    assert_same(getattr(mod, name)(spark, base), sql, base)


def test_nice_bin_width_rounds_to_1_2_25_5():
    assert nice_bin_width(0, 100) == 10
    assert nice_bin_width(0, 230) == 25      # raw 23: 25 is nearer than 20
    assert nice_bin_width(0, 210) == 20      # raw 21
    assert nice_bin_width(0, 150) == 20      # raw 15: 10 and 20 tie, the larger wins
    assert nice_bin_width(0, 40) == 5        # raw 4: 5 is nearer than 2.5
    assert nice_bin_width(0, 35) == 2        # raw 3: 2.5, truncated to 2
    assert nice_bin_width(3, 5) == 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quantiles_within_rank_bound(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    got = meters.meter_quantiles_approx(spark, base).collect()
    assert len(got) == 49
    con = duckdb.connect()
    con.execute(f"CREATE VIEW meter_readings AS SELECT * FROM '{base}/meter_readings.parquet'")
    typed = con.sql(meters.METER_READINGS_TYPED_SQL).df()
    for r in got:
        vals = np.sort(typed[r.measure].dropna().to_numpy())
        if len(vals) == 0:
            assert r.value is None
            continue
        lo = np.searchsorted(vals, r.value, "left")
        hi = np.searchsorted(vals, r.value, "right") - 1
        target = r.p * len(vals)
        assert hi >= lo, (r, "value not in data")
        assert lo - 0.001 * len(vals) - 1 <= target <= hi + 0.001 * len(vals) + 1, r


def test_linear_model_beats_half_the_baseline_and_matches_least_squares(spark, sf001):
    got = {r.split: r for r in cars.car_price_linear_model(spark, sf001).collect()}
    assert got["validation"].rmse < 0.5 * got["validation"].baseline_rmse
    frame = cars.model_frame(spark.read.parquet(f"{sf001}/used_cars.parquet")).toPandas()
    train = frame[frame.split == "train"]
    x = np.column_stack([np.ones(len(train))] + [train[c].astype(float) for c in cars.MODEL_FEATURES])
    beta, *_ = np.linalg.lstsq(x, train.price.astype(float), rcond=None)
    rmse = float(np.sqrt(np.mean((x @ beta - train.price) ** 2)))
    assert got["train"].rmse == pytest.approx(rmse, rel=1e-6)
    assert got["train"].rows + got["validation"].rows == len(frame)


def test_exact_percentiles_narrow_brackets(spark):
    """Few rows may be held at a time, so brackets shrink; half of one column is a single value."""
    rng = np.random.default_rng(3)
    table = {"x": rng.normal(size=30_000), "ties": np.where(rng.random(30_000) < 0.5, 7.0, rng.normal(7, 3, 30_000)),
             "few": np.where(np.arange(30_000) < 3, np.arange(30_000), np.nan), "none": np.full(30_000, np.nan)}
    df = spark.createDataFrame(pd.DataFrame(table)).select(*(F.when(~F.isnan(c), F.col(c)).alias(c) for c in table))
    probs = [0.0, 0.25, 0.5, 0.9, 1.0]
    got = exact_percentiles(df, list(table), probs, few=500)
    for c, values in table.items():
        held = values[~np.isnan(values)]
        assert got[c] == (pytest.approx(np.quantile(held, probs).tolist()) if len(held) else [None] * 5), c
