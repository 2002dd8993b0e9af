"""Which tariff suits a subscriber: offers compared over all of its energy.

Lines are reduced to one row per unit, then one per subscriber, before any plan
or rate is applied, so a subscriber with very many readings never meets in one
task.  Energy is summed by time-of-use band, which makes every cost exact.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltbill.operators import billing as B
from voltbill.operators import tariffs as T
from voltbill.operators.prices import newest_set_sql
from voltbill.operators.settlement import SETTLE_SPOT_SQL
from voltbill.session import bounded_broadcast

BANDS = ("day", "peak", "night")
# Above this many tariff plans, the plans are no longer sent to every task.
MAX_PLANS = 100_000


def unit_energy(lines: DataFrame) -> DataFrame:
    """Sums of every billed unit: energy, market cost, and kWh by band."""
    band = T.tou_band()
    return lines.groupBy(*B.UNIT).agg(
        F.coalesce(F.sum("mwh"), F.lit(0)).cast("decimal(20,9)").alias("sum_mwh"),
        F.coalesce(F.sum("line_cost"), F.lit(0)).cast("decimal(20,2)").alias("sum_cost"),
        *[
            F.coalesce(F.sum(F.when(band == b, F.col("kwh"))), F.lit(0)).cast("decimal(19,6)").alias(f"{b}_kwh")
            for b in BANDS
        ],
    ).where(F.col("sum_mwh") != 0)


def tou_cost(rates: dict[str, Column]) -> Column:
    """Energy by band times the band's rate (TL/kWh), to 2 places."""
    parts = [
        (F.col(f"{b}_kwh").cast("decimal(19,6)") * rates[b].cast("decimal(18,8)")).cast("decimal(34,14)")
        for b in BANDS
    ]
    return F.bround(parts[0] + parts[1] + parts[2], 2).cast("decimal(28,2)")


def recommend_tariff(lines: DataFrame, plans: DataFrame) -> DataFrame:
    """Each subscriber's cheapest offer among all plans, and what it would save.

    A plan offers its market price terms (``spot``) and its time-of-use rates
    (``tou``).  Of equal costs the first plan id wins, then ``spot``.  The
    saving is against the market price at the default levy and margin.
    """
    sums = ["sum_mwh", "sum_cost", *[f"{b}_kwh" for b in BANDS]]
    units = unit_energy(lines)
    energy = units.groupBy("subscriber_id").agg(*[F.sum(c).cast(units.schema[c].dataType).alias(c) for c in sums])
    now = B.price_bill(energy, F.lit(B.DEFAULT_LEVY), F.lit(B.DEFAULT_MARGIN)).select(
        "subscriber_id", *sums, F.col("amount").cast("decimal(28,2)").alias("current_cost")
    )
    terms = plans.select("plan_id", *BANDS, "yekdem_tahmini", "ilave_katsayi")
    offered = B.price_bill(
        now.crossJoin(bounded_broadcast(terms, MAX_PLANS)), F.col("yekdem_tahmini"), F.col("ilave_katsayi")
    )

    def offer(name: str, cost: Column) -> Column:
        return F.struct(cost.cast("decimal(28,2)").alias("cost"), "plan_id", F.lit(name).alias("offer"))

    cheaper = F.least(offer("spot", F.col("amount")), offer("tou", tou_cost({b: F.col(b) for b in BANDS})))
    best = offered.groupBy("subscriber_id", "current_cost").agg(F.min(cheaper).alias("best"))
    return best.select(
        "subscriber_id", "best.plan_id", "best.offer", "best.cost", "current_cost",
        (F.col("current_cost") - F.col("best.cost")).cast("decimal(28,2)").alias("saving"),
    )


def tou_band_shift(lines: DataFrame, rates: dict[str, Decimal] = T.DEFAULT_RATES) -> DataFrame:
    """The energy each subscriber would have to move from peak to day hours.

    Any shift beyond ``shift_kwh`` makes the time-of-use tariff cheaper than the
    subscriber's market bill.  ``status`` is ``already`` if it's cheaper now, and
    ``impossible`` if even moving all peak energy wouldn't be enough.
    """
    units = B.price_bill(unit_energy(lines), F.lit(B.DEFAULT_LEVY), F.lit(B.DEFAULT_MARGIN))
    cost = tou_cost({b: F.lit(rates[b]) for b in BANDS})
    total = F.col("day_kwh") + F.col("peak_kwh") + F.col("night_kwh")
    each = units.select("subscriber_id", total.alias("kwh"), "peak_kwh", "amount", cost.alias("cost"))
    sums = each.groupBy("subscriber_id").agg(
        F.sum("kwh").cast("decimal(28,6)").alias("total_kwh"),
        F.sum("peak_kwh").cast("decimal(28,6)").alias("peak_kwh"),
        F.sum("amount").cast("decimal(28,2)").alias("spot_amount"),
        F.sum("cost").cast("decimal(28,2)").alias("tou_cost"),
    )
    saved = Decimal(rates["peak"]) - Decimal(rates["day"])
    needed = (F.col("tou_cost") - F.col("spot_amount")).cast("decimal(20,2)")
    possible = F.lit(False)
    shift = F.lit(None).cast("decimal(28,6)")
    if saved > 0:
        per_kwh = F.lit(saved).cast("decimal(10,8)")
        quotient = needed / per_kwh
        possible = quotient < F.col("peak_kwh")
        shift = F.bround(quotient, 6).cast("decimal(28,6)")
    status = F.when(needed < 0, "already").when(possible, "possible").otherwise("impossible")
    moved = F.when(F.col("status") == "already", F.lit(0)).when(F.col("status") == "possible", shift)
    found = sums.withColumn("status", status).withColumn("shift_kwh", moved.cast("decimal(28,6)"))
    share = F.col("shift_kwh").cast("double") / F.col("total_kwh").cast("double")
    return found.select(
        "subscriber_id", "total_kwh", "peak_kwh", "spot_amount", "tou_cost", "shift_kwh",
        F.when(F.col("total_kwh") > 0, share).alias("share"), "status",
    )


# Reference SQL (DuckDB dialect) over the stored tables, for the price set of the
# newest import; tests compare the Spark jobs with these.
_UNIT_ENERGY_SQL = f"""
SELECT batch, subscriber_id, coalesce(sum(mwh), 0) AS mwh, coalesce(sum(line_cost), 0) AS cost,
  coalesce(sum(kwh) FILTER (hour BETWEEN 6 AND 16), 0) AS day_kwh,
  coalesce(sum(kwh) FILTER (hour BETWEEN 17 AND 21), 0) AS peak_kwh,
  coalesce(sum(kwh) FILTER (hour NOT BETWEEN 6 AND 21), 0) AS night_kwh
FROM ({newest_set_sql(SETTLE_SPOT_SQL)}) GROUP BY batch, subscriber_id HAVING coalesce(sum(mwh), 0) <> 0
"""

RECOMMEND_TARIFF_SQL = f"""
WITH e AS (
  SELECT subscriber_id, CAST(sum(mwh) AS DECIMAL(20,9)) AS mwh, CAST(sum(cost) AS DECIMAL(20,2)) AS cost,
    CAST(sum(day_kwh) AS DECIMAL(20,6)) AS day_kwh, CAST(sum(peak_kwh) AS DECIMAL(20,6)) AS peak_kwh,
    CAST(sum(night_kwh) AS DECIMAL(20,6)) AS night_kwh
  FROM ({_UNIT_ENERGY_SQL}) GROUP BY subscriber_id
), p AS (
  SELECT plan_id, day, peak, night, yekdem_tahmini AS levy, CAST(1 + ilave_katsayi AS DECIMAL(9,8)) AS factor
  FROM ({T.UPDATE_TARIFF_PLANS_SQL})
), offers AS (
  SELECT subscriber_id, plan_id, 'spot' AS offer,
    round_even(CAST(cost + mwh * CAST(levy AS DECIMAL(12,8)) AS DECIMAL(28,17)) * factor, 2) AS price FROM e, p
  UNION ALL
  SELECT subscriber_id, plan_id, 'tou', round_even(day_kwh * day + peak_kwh * peak + night_kwh * night, 2) FROM e, p
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY subscriber_id ORDER BY price, plan_id, offer) AS place FROM offers
)
SELECT subscriber_id, plan_id, offer, CAST(price AS DECIMAL(28,2)) AS cost,
  CAST(round_even((e.cost + e.mwh * 284.87) * 1.019, 2) AS DECIMAL(28,2)) AS current_cost,
  CAST(round_even((e.cost + e.mwh * 284.87) * 1.019, 2) - price AS DECIMAL(28,2)) AS saving
FROM ranked JOIN e USING (subscriber_id) WHERE place = 1
"""

TOU_BAND_SHIFT_SQL = f"""
WITH u AS (
  SELECT subscriber_id, day_kwh + peak_kwh + night_kwh AS kwh, peak_kwh,
    round_even((cost + mwh * 284.87) * 1.019, 2) AS amount,
    round_even(day_kwh * 1.50 + peak_kwh * 2.50 + night_kwh * 0.80, 2) AS tou
  FROM ({_UNIT_ENERGY_SQL})
), s AS (
  SELECT subscriber_id, sum(kwh) AS total_kwh, sum(peak_kwh) AS peak_kwh, sum(amount) AS spot_amount,
    sum(tou) AS tou_cost
  FROM u GROUP BY subscriber_id
), t AS (
  SELECT *, CASE WHEN tou_cost < spot_amount THEN 'already'
                 WHEN tou_cost - spot_amount < peak_kwh THEN 'possible' ELSE 'impossible' END AS status,
    CASE status WHEN 'already' THEN 0 WHEN 'possible' THEN tou_cost - spot_amount END AS shift_kwh
  FROM s
)
SELECT subscriber_id, total_kwh, peak_kwh, spot_amount, tou_cost, shift_kwh,
  CASE WHEN total_kwh > 0 THEN CAST(shift_kwh AS DOUBLE) / CAST(total_kwh AS DOUBLE) END AS share, status
FROM t
"""
