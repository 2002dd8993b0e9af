"""Why a subscriber's bill differs from the month before.

The change of a bill is split into three effects that add up to it: other energy
at last month's price, another market level for this month's energy, and what is
left, which comes from using energy at dearer or cheaper hours.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltbill.operators import prices as PR
from voltbill.operators.billing import DEFAULT_LEVY, DEFAULT_MARGIN
from voltbill.operators.deliveries import LATEST_DELIVERIES_SQL
from voltbill.operators.prices import DEFAULT_SET_SQL, PRICE_LIBRARY_SQL, newest_set_sql
from voltbill.operators.settlement import SETTLE_SPOT_SQL
from voltbill.session import bounded_broadcast

AMOUNTS = ["previous_amount", "amount", "energy_effect", "market_effect", "timing_effect"]


def monthly_use(lines: DataFrame, library: DataFrame, price_set: str | None = None) -> DataFrame:
    """Energy and market cost of each subscriber and month, with the month's market prices.

    The prices come as their sum and number, which keeps their mean exact.
    Months without energy, or without any price, are left out.
    """
    month = F.trunc("reading_date", "month").alias("month")
    level = (
        PR.select_price_set(library, price_set).where(F.col("price").isNotNull())
        .groupBy(month).agg(F.sum("price").alias("price_sum"), F.count("price").alias("n_prices"))
    )
    used = (
        lines.where(F.col("reading_date").isNotNull()).groupBy("subscriber_id", month)
        .agg(F.sum("mwh").alias("mwh"), F.coalesce(F.sum("line_cost"), F.lit(0)).alias("cost"))
        .where(F.col("mwh") > 0)
    )
    return used.join(bounded_broadcast(level, PR.MAX_PRICE_SET_ROWS), "month")


def bill_change_drivers(monthly: DataFrame, levy: Decimal = DEFAULT_LEVY, margin: Decimal = DEFAULT_MARGIN) -> DataFrame:
    """Both amounts and the three effects for each month whose preceding month is there too.

    Takes the rows of :func:`monthly_use`.  The products of energies, costs and
    prices outgrow Spark's 38 digits, so these few rows are computed as fractions.
    """
    figures = ["mwh", "cost", "price_sum", "n_prices"]
    in_order = Window.partitionBy("subscriber_id").orderBy("month")
    before = F.lag(F.struct("month", *figures)).over(in_order)
    pairs = monthly.withColumn("before", before).where(F.col("before.month") == F.add_months("month", -1)).select(
        "subscriber_id", F.date_format("month", "yyyy-MM").alias("month"), *figures,
        *[F.col(f"before.{c}").alias(f"{c}_before") for c in figures],
    )

    def explain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = zip(*(column.to_pylist() for column in batch.columns[2:]), strict=True)
            rows = [[_to_cents(x) for x in change_effects(*map(Fraction, row), Fraction(levy), Fraction(margin))] for row in values]
            cells = [pa.array(c, pa.decimal128(28, 2)) for c in (zip(*rows) if rows else [()] * len(AMOUNTS))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *cells], names=["subscriber_id", "month", *AMOUNTS])

    amounts = ", ".join(f"{c} decimal(28,2)" for c in AMOUNTS)
    return pairs.mapInArrow(explain, f"subscriber_id string, month string, {amounts}")


def change_effects(mwh, cost, price_sum, n_prices, mwh_0, cost_0, price_sum_0, n_prices_0, levy, margin) -> tuple:
    """The amounts of the month before and of this month, then the effects of energy, market and timing."""
    level, level_0 = price_sum / n_prices, price_sum_0 / n_prices_0
    paid, paid_0 = cost / mwh, cost_0 / mwh_0
    effects = (
        mwh_0 * (paid_0 + levy),
        mwh * (paid + levy),
        (mwh - mwh_0) * (paid_0 + levy),
        mwh * (level - level_0),
        mwh * ((paid - level) - (paid_0 - level_0)),
    )
    return tuple(x * (1 + margin) for x in effects)


def _to_cents(value: Fraction) -> Decimal:
    """Rounded half to even."""
    return Decimal(round(value * 100)).scaleb(-2)


# Reference SQL (DuckDB dialect), for the price set of the newest import.
BILL_CHANGE_DRIVERS_SQL = newest_set_sql(f"""
WITH level AS (
  SELECT date_trunc('month', reading_date) AS month, CAST(sum(price) AS DOUBLE) / count(price) AS m
  FROM ({PRICE_LIBRARY_SQL}) WHERE price_set = {DEFAULT_SET_SQL} AND price IS NOT NULL GROUP BY 1
), used AS (
  SELECT subscriber_id, date_trunc('month', reading_date) AS month,
    CAST(sum(mwh) AS DOUBLE) AS e, CAST(coalesce(sum(line_cost), 0) AS DOUBLE) AS c
  FROM ({SETTLE_SPOT_SQL.replace("FROM meter_readings", f"FROM ({LATEST_DELIVERIES_SQL})")})
  WHERE reading_date IS NOT NULL GROUP BY 1, 2 HAVING sum(mwh) > 0
), monthly AS (SELECT * FROM used JOIN level USING (month))
SELECT a.subscriber_id, strftime(a.month, '%Y-%m') AS month,
  round_even((b.c + b.e * 284.87) * 1.019, 2) AS previous_amount,
  round_even((a.c + a.e * 284.87) * 1.019, 2) AS amount,
  round_even((a.e - b.e) * (b.c / b.e + 284.87) * 1.019, 2) AS energy_effect,
  round_even(a.e * (a.m - b.m) * 1.019, 2) AS market_effect,
  round_even(a.e * (a.c / a.e - a.m - b.c / b.e + b.m) * 1.019, 2) AS timing_effect
FROM monthly a JOIN monthly b ON a.subscriber_id = b.subscriber_id AND b.month = a.month - INTERVAL 1 MONTH
""")
