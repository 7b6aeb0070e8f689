"""Household power readings: typing, summaries, sketches and per-meter histograms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.operators.stats import approx_quantiles, describe, equal_width_histogram
from lodestar.sources.tables import read_table

TEXT_MEASURES = ["global_active_power", "global_reactive_power", "voltage", "global_intensity",
                 "sub_metering_1", "sub_metering_2"]
MEASURES = TEXT_MEASURES + ["sub_metering_3"]
QUANTILES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def type_readings(raw: DataFrame) -> DataFrame:
    """Timestamp from day-first date and time text; text measures to doubles, '?' and other text to NULL."""
    ts = F.try_to_timestamp(F.concat_ws(" ", "date", "time"), F.lit("d/M/yyyy HH:mm:ss")).cast("timestamp_ntz")
    return raw.select("meter_id", ts.alias("reading_time"),
                      *[F.col(c).try_cast("double").alias(c) for c in TEXT_MEASURES],
                      F.col("sub_metering_3").cast("double").alias("sub_metering_3"))


def meter_readings_typed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed readings, one per raw row."""
    return type_readings(read_table(spark, base_dir, "meter_readings"))


def meter_describe(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of each measure."""
    return describe(meter_readings_typed(spark, base_dir), MEASURES)


def meter_quantiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sketch-based percentiles of each measure with rank error well under 0.1% of n."""
    return approx_quantiles(meter_readings_typed(spark, base_dir), MEASURES, QUANTILES)


def voltage_histogram_by_meter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per meter, voltage counts in ten equal-width bins between its min and max."""
    typed = meter_readings_typed(spark, base_dir).select("meter_id", "voltage")
    return equal_width_histogram(typed, "meter_id", "voltage", 10)


def meter_daily_energy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Energy per meter and day, the minutes measured and the longest run of minutes without a measurement."""
    readings = (meter_readings_typed(spark, base_dir).filter(F.col("reading_time").isNotNull())
                .dropDuplicates(["meter_id", "reading_time"]))
    parts = ["sub_metering_1", "sub_metering_2", "sub_metering_3"]
    measured = F.col("global_active_power").isNotNull()
    minute = F.hour("reading_time") * 60 + F.minute("reading_time")
    days = readings.groupBy("meter_id", F.to_date("reading_time").alias("day")).agg(
        (F.sum("global_active_power") / 60).alias("energy_kwh"),
        (F.sum(F.when(F.coalesce(*parts).isNotNull(), sum(F.coalesce(F.col(c), F.lit(0.0)) for c in parts))) / 1000)
        .alias("submetered_kwh"),
        F.count_if(measured).alias("measured_minutes"),
        F.sort_array(F.collect_set(F.when(measured, minute))).alias("_at"))  # 1,440 minutes at most
    ends = F.concat(F.array(F.lit(-1)), F.col("_at"), F.array(F.lit(1440)))
    gaps = F.zip_with(F.slice(ends, 2, F.size(ends) - 1), F.slice(ends, 1, F.size(ends) - 1), lambda b, a: b - a - 1)
    return days.withColumn("longest_gap_minutes", F.array_max(gaps).cast("long")).drop("_at")


_TYPED_SQL = """
typed AS (
  SELECT meter_id, try_strptime(date || ' ' || time, '%d/%m/%Y %H:%M:%S') AS reading_time,
         TRY_CAST(global_active_power AS DOUBLE) AS global_active_power,
         TRY_CAST(global_reactive_power AS DOUBLE) AS global_reactive_power,
         TRY_CAST(voltage AS DOUBLE) AS voltage, TRY_CAST(global_intensity AS DOUBLE) AS global_intensity,
         TRY_CAST(sub_metering_1 AS DOUBLE) AS sub_metering_1, TRY_CAST(sub_metering_2 AS DOUBLE) AS sub_metering_2,
         sub_metering_3
  FROM meter_readings
)"""

METER_READINGS_TYPED_SQL = "WITH " + _TYPED_SQL + " SELECT * FROM typed"

METER_DESCRIBE_SQL = "WITH " + _TYPED_SQL + " " + " UNION ALL ".join(
    f"""SELECT '{m}' AS measure, count({m}) AS count, avg({m}) AS mean, stddev_samp({m}) AS std,
       min({m}) AS min, quantile_cont({m}, 0.25) AS p25, quantile_cont({m}, 0.5) AS p50,
       quantile_cont({m}, 0.75) AS p75, max({m}) AS max FROM typed""" for m in MEASURES)

VOLTAGE_HISTOGRAM_BY_METER_SQL = "WITH " + _TYPED_SQL + """,
stats AS (
  SELECT meter_id, min(voltage) AS lo, max(voltage) AS hi, (max(voltage) - min(voltage)) / 10 AS w
  FROM typed WHERE voltage IS NOT NULL GROUP BY meter_id
), binned AS (
  SELECT t.meter_id, CASE WHEN s.w = 0 THEN 0 ELSE least(floor((t.voltage - s.lo) / s.w), 9) END AS bin,
         count(*) AS n
  FROM typed t JOIN stats s USING (meter_id) WHERE t.voltage IS NOT NULL GROUP BY 1, 2
)
SELECT s.meter_id, CAST(b.bin AS INTEGER) AS bin, s.lo + b.bin * s.w AS lower, s.lo + (b.bin + 1) * s.w AS upper,
       CAST(coalesce(x.n, 0) AS BIGINT) AS count
FROM stats s CROSS JOIN range(0, 10) b(bin)
LEFT JOIN binned x ON x.meter_id = s.meter_id AND x.bin = b.bin
"""

METER_DAILY_ENERGY_SQL = "WITH " + _TYPED_SQL + """,
r AS (SELECT DISTINCT ON (meter_id, reading_time) *, CAST(reading_time AS DATE) AS day FROM typed WHERE reading_time IS NOT NULL),
minutes AS (SELECT meter_id, day, hour(reading_time) * 60 + minute(reading_time) AS m FROM r WHERE global_active_power IS NOT NULL
      UNION SELECT meter_id, day, unnest([-1, 1440]) FROM r),
g AS (SELECT meter_id, day, m - lag(m) OVER (PARTITION BY meter_id, day ORDER BY m) - 1 AS gap FROM minutes)
SELECT meter_id, day, sum(global_active_power) / 60 AS energy_kwh,
       sum(CASE WHEN coalesce(sub_metering_1, sub_metering_2, sub_metering_3) IS NOT NULL THEN coalesce(sub_metering_1, 0)
           + coalesce(sub_metering_2, 0) + coalesce(sub_metering_3, 0) END) / 1000 AS submetered_kwh,
       count(global_active_power) AS measured_minutes,
       (SELECT max(gap) FROM g WHERE g.meter_id = r.meter_id AND g.day = r.day) AS longest_gap_minutes
FROM r GROUP BY meter_id, day
"""
