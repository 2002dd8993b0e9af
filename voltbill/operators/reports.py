"""Consumption and data-quality reports over typed readings and costed lines.

Every report is a grouped aggregate with partial (map-side) aggregation, so
a subscriber holding a large share of all readings is reduced before any
shuffle.  Order-dependent outputs (series numbering, subscriber positions,
top-k) avoid single-partition windows over the whole table:

* series numbers come from per-day counts turned into offsets, so the
  numbering window only ever sees one unit-day;
* subscriber positions come from a range-partitioned sort plus per-partition
  offsets;
* top-k uses Spark's partial top-k (``orderBy().limit()``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltbill.operators import billing as B
from voltbill.operators import tariffs as T
from voltbill.operators.billing import UNIT_BILLS_SQL
from voltbill.operators.readings import TYPED_READINGS_SQL
from voltbill.operators.settlement import (
    JOIN_HOURLY_PRICES_SQL,
    SETTLE_SPOT_SQL,
    SPOT_LINE_COST_SQL,
)
from voltbill.session import stage

UNIT = ["batch", "subscriber_id"]
KWH_SUM = "decimal(28,6)"

# Theta sketch size (log2 of nominal entries): exact below 16,384 distinct
# values, about 0.8% relative standard error above.
THETA_LG_ENTRIES = 14
# Rank accuracy of percentile sketches: rank error at most 1/10,000 of n.
QUANTILE_ACCURACY = 10_000


def _kwh_total(c: str = "kwh") -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast(KWH_SUM)


def daily_consumption(typed: DataFrame) -> DataFrame:
    """Per unit and date: summed kWh, readings and distinct hours."""
    return (
        typed.where(F.col("subscriber_id").isNotNull() & F.col("reading_date").isNotNull())
        .groupBy("batch", "subscriber_id", "reading_date")
        .agg(
            _kwh_total().alias("kwh"),
            F.count(F.lit(1)).alias("n_readings"),
            F.count_distinct("hour").alias("n_hours"),
        )
    )


def hourly_load_profile(typed: DataFrame) -> DataFrame:
    """Mean kWh by hour of day per subscriber, over all batches."""
    return (
        typed.where(
            F.col("subscriber_id").isNotNull() & F.col("kwh").isNotNull()
            & F.col("hour").between(0, 23)
        )
        .groupBy("subscriber_id", "hour")
        .agg(
            F.count(F.lit(1)).alias("n_readings"),
            (F.sum("kwh").cast("double") / F.count(F.lit(1))).alias("mean_kwh"),
        )
    )


def peak_hour_demand(typed: DataFrame) -> DataFrame:
    """Each unit's greatest reading, earliest date, hour and id on ties."""
    rows = typed.where(
        F.col("subscriber_id").isNotNull() & F.col("kwh").isNotNull()
        & F.col("reading_date").isNotNull()
    )
    order = F.struct(-F.col("kwh"), F.col("reading_date"), F.col("hour"), F.col("reading_id"))
    best = F.min_by(F.struct("kwh", "reading_date", "hour", "reading_id"), order)
    return rows.groupBy(*UNIT).agg(best.alias("b")).select(
        *UNIT,
        F.col("b.kwh").alias("peak_kwh"),
        F.col("b.reading_date").alias("peak_date"),
        F.col("b.hour").alias("peak_hour"),
        F.col("b.reading_id").alias("reading_id"),
    )


def top_consumers(typed: DataFrame, k: int = 20) -> DataFrame:
    """The k subscribers with the greatest total kWh, ranked from 1."""
    totals = (
        typed.where(F.col("subscriber_id").isNotNull())
        .groupBy("subscriber_id")
        .agg(_kwh_total().alias("total_kwh"))
    )
    top = totals.orderBy(F.col("total_kwh").desc(), F.col("subscriber_id").asc()).limit(k)
    w = Window.orderBy(F.col("total_kwh").desc(), F.col("subscriber_id").asc())
    return top.select("subscriber_id", "total_kwh", F.row_number().over(w).cast("int").alias("rank"))


def _hour_index(date: str = "reading_date", hour: str = "hour") -> Column:
    return F.unix_date(F.col(date)).cast("bigint") * 24 + F.col(hour)


def _time_of_index(idx: Column) -> Column:
    day = F.date_from_unix_date(F.floor(idx / 24).cast("int"))
    return F.make_timestamp_ntz(
        F.year(day), F.month(day), F.dayofmonth(day), F.pmod(idx, F.lit(24)).cast("int"),
        F.lit(0), F.lit(0),
    )


def missing_reading_hours(typed: DataFrame) -> DataFrame:
    """Per unit: hours expected between first and last reading, and missing."""
    rows = typed.where(
        F.col("subscriber_id").isNotNull() & F.col("reading_date").isNotNull()
        & F.col("hour").between(0, 23)
    ).select(*UNIT, _hour_index().alias("idx"))
    g = rows.groupBy(*UNIT).agg(
        F.min("idx").alias("i0"), F.max("idx").alias("i1"),
        F.count_distinct("idx").alias("n_present"),
    )
    return g.select(
        *UNIT,
        _time_of_index(F.col("i0")).alias("first_time"),
        _time_of_index(F.col("i1")).alias("last_time"),
        (F.col("i1") - F.col("i0") + 1).alias("n_expected"),
        "n_present",
        (F.col("i1") - F.col("i0") + 1 - F.col("n_present")).alias("n_missing"),
    )


def duplicate_readings(typed: DataFrame) -> DataFrame:
    """Hours a unit reports more than once, with how far the values disagree."""
    return (
        typed.where(F.col("subscriber_id").isNotNull() & F.col("reading_date").isNotNull())
        .groupBy("batch", "subscriber_id", "reading_date", "hour")
        .agg(
            F.count(F.lit(1)).alias("n_readings"),
            F.count_distinct("kwh").alias("n_distinct_kwh"),
            _kwh_total().alias("total_kwh"),
        )
        .where(F.col("n_readings") >= 2)
    )


def late_readings(typed: DataFrame, lag_days: int = 30) -> DataFrame:
    """Readings loaded on or after their month's deadline (month end + lag)."""
    month_end = F.add_months(F.trunc("reading_date", "month"), 1)
    deadline = F.timestamp_add(
        "DAY", F.lit(int(lag_days)), month_end.cast("timestamp_ntz")
    )
    rows = typed.where(F.col("reading_date").isNotNull()).select(
        "reading_id", "batch", "reading_date", deadline.alias("deadline"),
        F.col("loaded_at").cast("timestamp_ntz").alias("loaded_at"),
    )
    return rows.where(F.col("loaded_at") >= F.col("deadline")).withColumn(
        "days_late", F.timestamp_diff("DAY", F.col("deadline"), F.col("loaded_at")).cast("int")
    )


def redelivery_revisions(typed: DataFrame) -> DataFrame:
    """Subscriber hours delivered in several batches, and whether values changed.

    Readings travel packed by file and day, and only days that occur in several
    batches are unpacked again.
    """
    per_file = (
        typed.where(F.col("subscriber_id").isNotNull() & F.col("reading_date").isNotNull())
        .groupBy("batch", "source", "subscriber_id", "reading_date")
        .agg(F.collect_list(F.struct("hour", "kwh")).alias("readings"))
    )
    of_day = Window.partitionBy("subscriber_id", "reading_date")
    several = per_file.withColumn("_first", F.min("batch").over(of_day)).withColumn(
        "_last", F.max("batch").over(of_day)
    ).where(F.col("_first") != F.col("_last"))
    return (
        several.select("batch", "subscriber_id", "reading_date", F.inline("readings"))
        .groupBy("subscriber_id", "reading_date", "hour")
        .agg(
            F.count_distinct("batch").alias("n_batches"),
            F.count(F.lit(1)).alias("n_readings"),
            F.min("kwh").alias("min_kwh"),
            F.max("kwh").alias("max_kwh"),
            F.coalesce(F.min("kwh") != F.max("kwh"), F.lit(False)).alias("revised"),
        )
        .where(F.col("n_batches") >= 2)
    )


def batch_overview(raw: DataFrame, typed: DataFrame) -> DataFrame:
    """Per batch: files, subscribers, readings, repeats, issues, date and load ranges."""
    loaded_rows = raw.groupBy("batch").agg(F.count(F.lit(1)).alias("n_loaded"))
    g = typed.groupBy("batch").agg(
        F.count_distinct("source").alias("n_sources"),
        F.count_distinct("subscriber_id").alias("n_subscribers"),
        F.count(F.lit(1)).alias("n_readings"),
        F.sum(F.when(F.size("issues") > 0, 1).otherwise(0)).cast("bigint").alias("n_with_issues"),
        F.min("reading_date").alias("first_date"),
        F.max("reading_date").alias("last_date"),
        F.min(F.col("loaded_at").cast("timestamp_ntz")).alias("first_loaded"),
        F.max(F.col("loaded_at").cast("timestamp_ntz")).alias("last_loaded"),
    )
    return g.join(loaded_rows, "batch").select(
        "batch", "n_sources", "n_subscribers", "n_readings",
        (F.col("n_loaded") - F.col("n_readings")).alias("n_repeated"),
        "n_with_issues", "first_date", "last_date", "first_loaded", "last_loaded",
    )


def approx_distinct_subscribers(raw: DataFrame, typed: DataFrame) -> DataFrame:
    """Per batch: distinct subscribers from a theta sketch, and exact readings.

    The sketch is merged from per-partition partial sketches, so its cost
    does not grow with the number of subscribers; it is exact while a batch
    has fewer distinct subscribers than the sketch's nominal size.
    """
    est = raw.where(F.col("subscriber_id").isNotNull()).groupBy("batch").agg(
        F.theta_sketch_estimate(
            F.theta_sketch_agg("subscriber_id", THETA_LG_ENTRIES)
        ).alias("n_subscribers")
    )
    rows = typed.groupBy("batch").agg(F.count(F.lit(1)).alias("n_rows"))
    return rows.join(est, "batch", "left").select(
        "batch", F.coalesce("n_subscribers", F.lit(0)).cast("bigint").alias("n_subscribers"),
        "n_rows",
    )


def approx_consumption_quantiles(typed: DataFrame) -> DataFrame:
    """Per subscriber: exact reading count and approximate median and p95 kWh."""
    rows = typed.where(F.col("subscriber_id").isNotNull() & F.col("kwh").isNotNull())
    q = F.percentile_approx("kwh", [0.5, 0.95], QUANTILE_ACCURACY)
    return rows.groupBy("subscriber_id").agg(
        F.count(F.lit(1)).alias("n_readings"), q.alias("q")
    ).select(
        "subscriber_id", "n_readings",
        F.col("q")[0].cast("decimal(18,6)").alias("p50_kwh"),
        F.col("q")[1].cast("decimal(18,6)").alias("p95_kwh"),
    )


def consumption_kpis(lines: DataFrame) -> DataFrame:
    """Per unit: total kWh, market cost and time-of-use cost of its lines."""
    costed = T.tou_line_cost(lines)
    return costed.groupBy(*UNIT).agg(
        _kwh_total().alias("total_kwh"),
        F.coalesce(F.sum("line_cost"), F.lit(0)).cast("decimal(28,2)").alias("spot_cost"),
        F.coalesce(F.sum("tou_cost"), F.lit(0)).cast("decimal(28,8)").alias("tou_cost"),
    )


def spot_vs_tou(lines: DataFrame) -> DataFrame:
    """Each billed unit's market bill against its time-of-use cost."""
    bills = B.unit_bills(lines).select(*UNIT, "amount")
    tou = T.tou_line_cost(lines).groupBy(*UNIT).agg(
        F.bround(F.coalesce(F.sum("tou_cost"), F.lit(0)), 2).cast("decimal(28,2)").alias("tou_cost")
    )
    j = bills.join(tou, UNIT, "left")
    diff = (F.col("tou_cost") - F.col("amount")).cast("decimal(28,2)")
    return j.select(
        *UNIT, "amount", "tou_cost", diff.alias("difference"),
        F.when(diff > 0, "spot").when(diff < 0, "tou").otherwise("equal").alias("cheaper"),
    )


def consumption_series(typed: DataFrame) -> DataFrame:
    """Each unit's readings numbered in date, hour, source, row order.

    Numbering a whole unit in one window would put a very large subscriber
    in one task.  Instead each hour of a unit is numbered on its own and
    shifted by the number of the unit's readings in earlier hours (readings
    without a date come last), computed from a table of hourly counts, whose
    size per unit is bounded by the calendar.  The typed readings are stored
    first, as counting and numbering would each type them again.
    """
    rows = typed.where(F.col("subscriber_id").isNotNull()).select(
        "reading_id", *UNIT, "reading_date", "hour", "kwh", "source", "row_no"
    )
    day_key = F.coalesce(F.unix_date("reading_date"), F.lit(2**31 - 1))
    rows = stage(rows, "series-readings")
    rows = rows.withColumn("_day", day_key).withColumn("_hour", F.coalesce("hour", F.lit(-1)))
    slot = [*UNIT, "_day", "_hour"]
    per_hour = rows.groupBy(*slot).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*UNIT).orderBy("_day", "_hour").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = per_hour.select(
        *slot, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    within = Window.partitionBy(*slot).orderBy("source", "row_no", "reading_id")
    numbered = rows.withColumn("_rn", F.row_number().over(within))
    return numbered.join(offsets, slot).select(
        "reading_id", *UNIT, (F.col("_offset") + F.col("_rn")).cast("bigint").alias("seq"),
        "reading_date", "hour", "kwh",
    )


def ordered_positions(df: DataFrame, order_col: str) -> DataFrame:
    """Add ``position`` (1-based rank by ``order_col``, values distinct).

    A range-partitioned sort spreads the values over many tasks; each row's
    position is its partition's offset plus its place inside the partition.
    The sorted frame is staged first so the offsets and the rows agree.
    """
    sorted_df = stage(
        df.orderBy(order_col).select(
            "*", F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mid")
        ),
        "positions",
    )
    counts = sorted_df.groupBy("_pid").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first")
    )
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_pid", "_first", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset")
    )
    return sorted_df.join(F.broadcast(offsets), "_pid").select(
        *df.columns,
        (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).cast("bigint").alias("position"),
    )


def subscriber_index(raw: DataFrame) -> DataFrame:
    """Distinct subscribers in code-point order, with their batch counts."""
    subs = (
        raw.where(F.col("subscriber_id").isNotNull())
        .groupBy("subscriber_id")
        .agg(F.count_distinct("batch").alias("n_batches"))
    )
    return ordered_positions(subs, "subscriber_id").select("subscriber_id", "position", "n_batches")


def partition_names(raw: DataFrame) -> DataFrame:
    """Export key of every subscriber id and whether another id shares it."""
    subs = raw.where(F.col("subscriber_id").isNotNull()).select("subscriber_id").distinct()
    keyed = subs.withColumn("export_key", F.translate("subscriber_id", "/", "_"))
    n = keyed.groupBy("export_key").agg(F.count(F.lit(1)).alias("_n"))
    return keyed.join(n, "export_key").select(
        "subscriber_id", "export_key", (F.col("_n") > 1).alias("collides")
    )


# Reference SQL (DuckDB dialect) over the stored tables; tests compare the
# Spark jobs with these.  Approximate reports have none: they are checked
# against exact answers within their error bounds instead.

_R = f"({TYPED_READINGS_SQL})"

DAILY_CONSUMPTION_SQL = f"""
SELECT batch, subscriber_id, reading_date, CAST(coalesce(sum(kwh), 0) AS DECIMAL(28,6)) AS kwh,
       count(*) AS n_readings, count(DISTINCT hour) AS n_hours
FROM {_R} WHERE subscriber_id IS NOT NULL AND reading_date IS NOT NULL
GROUP BY batch, subscriber_id, reading_date
"""

HOURLY_LOAD_PROFILE_SQL = f"""
SELECT subscriber_id, hour, count(*) AS n_readings, CAST(sum(kwh) AS DOUBLE) / count(*) AS mean_kwh
FROM {_R} WHERE subscriber_id IS NOT NULL AND kwh IS NOT NULL AND hour BETWEEN 0 AND 23
GROUP BY subscriber_id, hour
"""

PEAK_HOUR_DEMAND_SQL = f"""
SELECT batch, subscriber_id, max(kwh) AS peak_kwh,
  first(reading_date ORDER BY kwh DESC, reading_date, hour, reading_id) AS peak_date,
  first(hour ORDER BY kwh DESC, reading_date, hour, reading_id) AS peak_hour,
  first(reading_id ORDER BY kwh DESC, reading_date, hour, reading_id) AS reading_id
FROM {_R} WHERE subscriber_id IS NOT NULL AND kwh IS NOT NULL AND reading_date IS NOT NULL
GROUP BY batch, subscriber_id
"""

TOP_CONSUMERS_SQL = f"""
SELECT subscriber_id, total_kwh,
       CAST(row_number() OVER (ORDER BY total_kwh DESC, subscriber_id) AS INTEGER) AS rank
FROM (SELECT subscriber_id, CAST(coalesce(sum(kwh), 0) AS DECIMAL(28,6)) AS total_kwh
      FROM {_R} WHERE subscriber_id IS NOT NULL GROUP BY subscriber_id)
QUALIFY rank <= 20
"""

MISSING_READING_HOURS_SQL = f"""
SELECT batch, subscriber_id,
  CAST(min(t) AS TIMESTAMP) AS first_time, CAST(max(t) AS TIMESTAMP) AS last_time,
  CAST(date_diff('hour', min(t), max(t)) + 1 AS BIGINT) AS n_expected,
  count(DISTINCT t) AS n_present,
  CAST(date_diff('hour', min(t), max(t)) + 1 - count(DISTINCT t) AS BIGINT) AS n_missing
FROM (SELECT batch, subscriber_id, CAST(reading_date AS TIMESTAMP) + to_hours(hour) AS t
      FROM {_R} WHERE subscriber_id IS NOT NULL AND reading_date IS NOT NULL
        AND hour BETWEEN 0 AND 23)
GROUP BY batch, subscriber_id
"""

DUPLICATE_READINGS_SQL = f"""
SELECT batch, subscriber_id, reading_date, hour, count(*) AS n_readings,
       count(DISTINCT kwh) AS n_distinct_kwh, CAST(coalesce(sum(kwh), 0) AS DECIMAL(28,6)) AS total_kwh
FROM {_R} WHERE subscriber_id IS NOT NULL AND reading_date IS NOT NULL
GROUP BY batch, subscriber_id, reading_date, hour HAVING count(*) >= 2
"""

LATE_READINGS_SQL = f"""
SELECT reading_id, batch, reading_date, deadline, loaded_at,
       CAST(floor(epoch(loaded_at - deadline) / 86400) AS INTEGER) AS days_late
FROM (SELECT reading_id, batch, reading_date, CAST(loaded_at AS TIMESTAMP) AS loaded_at,
             CAST(date_trunc('month', reading_date) + INTERVAL 1 MONTH AS TIMESTAMP)
               + INTERVAL 30 DAY AS deadline
      FROM {_R} WHERE reading_date IS NOT NULL)
WHERE loaded_at >= deadline
"""

REDELIVERY_REVISIONS_SQL = f"""
SELECT subscriber_id, reading_date, hour, count(DISTINCT batch) AS n_batches, count(*) AS n_readings,
       min(kwh) AS min_kwh, max(kwh) AS max_kwh, count(DISTINCT kwh) > 1 AS revised
FROM {_R} WHERE subscriber_id IS NOT NULL AND reading_date IS NOT NULL
GROUP BY subscriber_id, reading_date, hour HAVING count(DISTINCT batch) >= 2
"""

BATCH_OVERVIEW_SQL = f"""
SELECT r.batch, count(DISTINCT source) AS n_sources, count(DISTINCT subscriber_id) AS n_subscribers,
  count(*) AS n_readings, any_value(l.n_loaded) - count(*) AS n_repeated,
  count(CASE WHEN len(issues) > 0 THEN 1 END) AS n_with_issues,
  min(reading_date) AS first_date, max(reading_date) AS last_date,
  min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
FROM {_R} r JOIN (SELECT batch, count(*) AS n_loaded FROM meter_readings GROUP BY batch) l
  ON r.batch = l.batch
GROUP BY r.batch
"""

CONSUMPTION_KPIS_SQL = f"""
SELECT batch, subscriber_id, CAST(coalesce(sum(kwh), 0) AS DECIMAL(28,6)) AS total_kwh,
  CAST(coalesce(sum(line_cost), 0) AS DECIMAL(28,2)) AS spot_cost,
  CAST(coalesce(sum(kwh * CASE WHEN hour BETWEEN 17 AND 21 THEN 2.50
                               WHEN hour BETWEEN 6 AND 16 THEN 1.50 ELSE 0.80 END), 0)
       AS DECIMAL(28,8)) AS tou_cost
FROM ({SETTLE_SPOT_SQL}) GROUP BY batch, subscriber_id
"""

SPOT_VS_TOU_SQL = f"""
SELECT b.batch, b.subscriber_id, b.amount, t.tou_cost,
  CAST(t.tou_cost - b.amount AS DECIMAL(28,2)) AS difference,
  CASE WHEN t.tou_cost > b.amount THEN 'spot' WHEN t.tou_cost < b.amount THEN 'tou' ELSE 'equal' END
    AS cheaper
FROM ({UNIT_BILLS_SQL}) b JOIN (
  SELECT batch, subscriber_id,
    CAST(round_even(coalesce(sum(kwh * CASE WHEN hour BETWEEN 17 AND 21 THEN 2.50
         WHEN hour BETWEEN 6 AND 16 THEN 1.50 ELSE 0.80 END), 0), 2) AS DECIMAL(28,2)) AS tou_cost
  FROM ({SETTLE_SPOT_SQL}) GROUP BY batch, subscriber_id
) t USING (batch, subscriber_id)
"""

CONSUMPTION_SERIES_SQL = f"""
SELECT reading_id, batch, subscriber_id,
  row_number() OVER (PARTITION BY batch, subscriber_id
                     ORDER BY reading_date NULLS LAST, hour, source, row_no, reading_id) AS seq,
  reading_date, hour, kwh
FROM {_R} WHERE subscriber_id IS NOT NULL
"""

SUBSCRIBER_INDEX_SQL = """
SELECT subscriber_id, row_number() OVER (ORDER BY subscriber_id) AS position, n_batches
FROM (SELECT subscriber_id, count(DISTINCT batch) AS n_batches FROM meter_readings
      WHERE subscriber_id IS NOT NULL GROUP BY subscriber_id)
"""

PARTITION_NAMES_SQL = """
SELECT subscriber_id, export_key, count(*) OVER (PARTITION BY export_key) > 1 AS collides
FROM (SELECT DISTINCT subscriber_id, replace(subscriber_id, '/', '_') AS export_key
      FROM meter_readings WHERE subscriber_id IS NOT NULL)
"""

TOU_UNIT_PRICE_SQL = f"""
SELECT reading_id, hour,
  CASE WHEN hour BETWEEN 17 AND 21 THEN 'peak' WHEN hour BETWEEN 6 AND 16 THEN 'day' ELSE 'night' END
    AS band,
  CAST(CASE WHEN hour BETWEEN 17 AND 21 THEN 2.50 WHEN hour BETWEEN 6 AND 16 THEN 1.50 ELSE 0.80 END
       AS DECIMAL(14,6)) AS rate
FROM {_R}
"""

TOU_LINE_COST_SQL = f"""
SELECT reading_id, rate AS unit_price, CAST(kwh * rate AS DECIMAL(28,8)) AS tou_cost
FROM (SELECT reading_id, kwh, CAST(CASE WHEN hour BETWEEN 17 AND 21 THEN 2.50
        WHEN hour BETWEEN 6 AND 16 THEN 1.50 ELSE 0.80 END AS DECIMAL(14,6)) AS rate FROM {_R})
"""

TOU_SUBSCRIBER_COSTS_SQL = f"""
SELECT batch, subscriber_id,
  CAST(coalesce(sum(CASE WHEN hour BETWEEN 6 AND 16 THEN kwh END), 0) AS DECIMAL(28,6)) AS day_kwh,
  CAST(coalesce(sum(CASE WHEN hour BETWEEN 17 AND 21 THEN kwh END), 0) AS DECIMAL(28,6)) AS peak_kwh,
  CAST(coalesce(sum(CASE WHEN NOT (hour BETWEEN 6 AND 21) THEN kwh END), 0) AS DECIMAL(28,6))
    AS night_kwh,
  CAST(round_even(coalesce(sum(kwh * CASE WHEN hour BETWEEN 17 AND 21 THEN 2.50
       WHEN hour BETWEEN 6 AND 16 THEN 1.50 ELSE 0.80 END), 0), 2) AS DECIMAL(28,2)) AS tou_cost
FROM {_R} WHERE subscriber_id IS NOT NULL GROUP BY batch, subscriber_id
"""

STREAM_DAILY_CONSUMPTION_SQL = f"""
SELECT batch, subscriber_id, reading_date, CAST(coalesce(sum(kwh), 0) AS DECIMAL(28,6)) AS kwh,
       count(*) AS n_readings, count(DISTINCT hour) AS n_hours
FROM {_R} WHERE subscriber_id IS NOT NULL AND reading_date IS NOT NULL
  AND loaded_at < CAST(reading_date AS TIMESTAMP) + INTERVAL 41 DAY
GROUP BY batch, subscriber_id, reading_date
"""

STREAM_UNIT_TOTALS_SQL = f"""
SELECT r.batch, r.subscriber_id, count(*) AS n_readings,
  CAST(coalesce(sum(r.kwh), 0) AS DECIMAL(28,6)) AS total_kwh,
  CAST(coalesce(sum(s.line_cost), 0) AS DECIMAL(28,2)) AS total_cost
FROM {_R} r JOIN ({SPOT_LINE_COST_SQL}) s USING (reading_id)
WHERE r.subscriber_id IS NOT NULL GROUP BY r.batch, r.subscriber_id
"""

STREAM_COSTED_LINES_SQL = f"""
SELECT j.reading_id, j.price, s.mwh, s.line_cost
FROM ({JOIN_HOURLY_PRICES_SQL}) j JOIN ({SPOT_LINE_COST_SQL}) s USING (reading_id)
"""

SPLIT_BY_SUBSCRIBER_SQL = f"""
SELECT batch, subscriber_id, count(*) AS n_rows, count(DISTINCT source) AS n_sources,
       first(row_no ORDER BY source, row_no) AS first_row_no,
       first(row_no ORDER BY source DESC, row_no DESC) AS last_row_no
FROM {_R} WHERE subscriber_id IS NOT NULL GROUP BY batch, subscriber_id
"""
