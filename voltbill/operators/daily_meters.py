"""Bills for meters that deliver one total a day.

Such files have no hours, so they can't be settled hour by hour.  Their days are
priced as if their energy had been used like that of all hourly meters together.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltbill.operators import prices as PR
from voltbill.operators.billing import DEFAULT_LEVY, DEFAULT_MARGIN, UNIT
from voltbill.operators.prices import DEFAULT_SET_SQL, PRICE_LIBRARY_SQL, newest_set_sql
from voltbill.operators.readings import TYPED_READINGS_SQL
from voltbill.session import bounded_broadcast, stage


def daily_and_hourly_energy(typed: DataFrame) -> DataFrame:
    """Energy of daily meters by unit and date, and of all others by date and hour.

    A daily file has dates, but neither hours nor times after midnight's hour.
    Both sums come from one pass over the readings: ``daily`` tells the rows apart,
    and the columns that don't apply are null.  Of the other files only readings
    without issues and with energy at hours 0 to 23 count.
    """
    of_file = Window.partitionBy("batch", "source")
    daily = (
        ~F.col("file_has_hour") & (F.count("reading_date").over(of_file) > 0)
        & (F.coalesce(F.max("time_hour").over(of_file), F.lit(0)) <= 0)
    )
    measured = (F.size("issues") == 0) & F.col("hour").between(0, 23) & (F.col("kwh") > 0)
    own = [F.when(F.col("daily"), F.col(c)).alias(c) for c in UNIT]
    return (
        typed.withColumn("daily", daily)
        .where((F.col("daily") & F.col("subscriber_id").isNotNull()) | (~F.col("daily") & measured))
        .groupBy("daily", *own, "reading_date", F.when(~F.col("daily"), F.col("hour")).alias("hour"))
        .agg(
            F.sum("kwh").cast("decimal(24,6)").alias("kwh"),
            F.bool_or(F.array_contains("issues", "bad_number")).alias("bad_number"),
        )
    )


def profiled_prices(profile: DataFrame, library: DataFrame, price_set: str | None = None) -> DataFrame:
    """One price for each date: the mean over its hours, weighted by ``profile``'s energy.

    Without any energy at the priced hours of a date, it is their plain mean.
    """
    hourly = PR.select_price_set(library, price_set).where(F.col("price").isNotNull() & F.col("hour").between(0, 23))
    weight = F.coalesce("kwh", F.lit(0)).cast("decimal(24,6)")
    sums = (
        hourly.select("reading_date", "hour", "price").join(profile.select("reading_date", "hour", "kwh"), ["reading_date", "hour"], "left")
        .groupBy("reading_date").agg(
            F.sum(F.col("price") * weight).cast("double").alias("weighted"), F.sum(weight).cast("double").alias("weights"),
            F.sum("price").cast("double").alias("plain"), F.count("price").alias("n"),
        )
    )
    price = F.when(F.col("weights") > 0, F.try_divide("weighted", "weights")).otherwise(F.col("plain") / F.col("n"))
    return sums.select("reading_date", price.alias("day_price"))


def bill_daily_meters(typed: DataFrame, library: DataFrame, price_set: str | None = None,
                      levy: Decimal = DEFAULT_LEVY, margin: Decimal = DEFAULT_MARGIN) -> DataFrame:
    """A bill for each unit of the daily meters, at the load-weighted price of its days.

    Units with an unreadable number, without a priced date or without energy get none.
    """
    energy = stage(daily_and_hourly_energy(typed), "daily-energy")
    prices = profiled_prices(energy.where("not daily"), library, price_set)
    mwh = F.col("kwh").cast("double") / 1000
    units = (
        energy.where("daily").join(bounded_broadcast(prices, PR.MAX_PRICE_SET_ROWS), "reading_date", "left")
        .groupBy(*UNIT).agg(
            F.count("reading_date").alias("n_days"),
            (F.sum("kwh").cast("decimal(25,6)") * F.lit(Decimal("0.001"))).cast("decimal(28,9)").alias("total_mwh"),
            F.coalesce(F.sum(mwh * F.col("day_price")), F.lit(0.0)).alias("market_cost"),
            F.bool_or("bad_number").alias("bad_number"), F.count("day_price").alias("n_priced"),
        )
        .where(~F.col("bad_number") & (F.col("n_priced") > 0) & (F.col("total_mwh") != 0))
    )
    before_margin = F.col("market_cost") + F.col("total_mwh").cast("double") * float(levy)
    return units.select(*UNIT, "n_days", "total_mwh", "market_cost", (before_margin * float(1 + margin)).alias("amount"))


# Reference SQL (DuckDB dialect), for the price set of the newest import.
BILL_DAILY_METERS_SQL = newest_set_sql(f"""
WITH typed AS (
  SELECT *, NOT file_has_hour AND count(reading_date) OVER w > 0 AND coalesce(max(time_hour) OVER w, 0) = 0 AS daily
  FROM ({TYPED_READINGS_SQL}) WINDOW w AS (PARTITION BY batch, source)
), profile AS (
  SELECT reading_date, hour, sum(kwh) AS kwh FROM typed
  WHERE NOT daily AND len(issues) = 0 AND hour BETWEEN 0 AND 23 AND kwh > 0 GROUP BY ALL
), day_prices AS (
  SELECT reading_date, CASE WHEN sum(kwh) > 0
      THEN CAST(sum(price * CAST(kwh AS DOUBLE)) / sum(CAST(CASE WHEN price IS NOT NULL THEN kwh END AS DOUBLE)) AS DOUBLE)
      ELSE avg(price) END AS day_price
  FROM ({PRICE_LIBRARY_SQL}) LEFT JOIN profile USING (reading_date, hour)
  WHERE price_set = {DEFAULT_SET_SQL} AND price IS NOT NULL AND hour BETWEEN 0 AND 23 GROUP BY reading_date
)
SELECT batch, subscriber_id, count(DISTINCT reading_date) AS n_days, CAST(sum(kwh) * 0.001 AS DECIMAL(28,9)) AS total_mwh,
  coalesce(sum(CAST(kwh AS DOUBLE) / 1000 * day_price), 0) AS market_cost,
  (coalesce(sum(CAST(kwh AS DOUBLE) / 1000 * day_price), 0) + CAST(sum(kwh) AS DOUBLE) / 1000 * 284.87) * 1.019 AS amount
FROM typed LEFT JOIN day_prices USING (reading_date)
WHERE daily AND subscriber_id IS NOT NULL GROUP BY batch, subscriber_id
HAVING NOT bool_or(list_contains(issues, 'bad_number')) AND count(day_price) > 0 AND sum(kwh) <> 0
""")
