import datetime as dt

from pyspark.sql import functions as F

from lodestar.operators.history import value_until

T0 = dt.datetime(2024, 1, 1, 10)


def at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def test_values_until_an_instant_equal_a_full_comparison(spark):
    events = [("a", at(m), m) for m in (-90, -60, -1, 0, 0, 1, 59, 60, 200)] + [("b", at(5), 7), (None, at(5), 1), ("a", None, 9)]
    points = [(k, at(m)) for k in ("a", "b", "c") for m in (-1000, -60, 0, 1, 60, 61, 1000)] + [(None, at(5)), ("a", None), ("a", at(0))]
    log = spark.createDataFrame(events, "k string, ts timestamp_ntz, v int")
    asked = spark.createDataFrame(points, "k string, at timestamp_ntz")
    for inclusive in (False, True):
        for combine, plain in ((F.sum, sum), (F.max, max)):
            out = value_until(asked, log, key="k", at="at", ts="ts", measure=F.col("v"), combine=combine,
                              inclusive=inclusive, name="value")
            want = {}
            for k, t in {p for p in points if None not in p}:
                seen = [v for key, ts, v in events if key == k and ts and (ts < t or inclusive and ts == t)]
                want[k, t] = plain(seen) if seen else None
            rows = out.collect()
            assert {(r.k, r["at"]): r.value for r in rows} == want and len(rows) == len(want)
