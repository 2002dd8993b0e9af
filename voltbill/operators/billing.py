"""Supply bills from costed lines.

Per billing unit ``(batch, subscriber_id)``::

    total_mwh  = sum(mwh)                              unit omitted when 0
    avg_price  = sum(line_cost) / total_mwh
    unit_price = (avg_price + levy) * (1 + margin)
    amount     = total_mwh * unit_price  = (sum(line_cost) + total_mwh * levy) * (1 + margin)

All arithmetic is exact decimal; rounding (half to even) happens once, on
output.  The sums are partial aggregates computed map-side, so a unit's rows
are never gathered in one task; after the sums a unit is a single row.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltbill.functions import sql_parsing as Q
from voltbill.operators.price_sheets import PRICE_SHEET_ROWS_SQL
from voltbill.operators.prices import newest_set_sql
from voltbill.operators.readings import TYPED_READINGS_SQL
from voltbill.operators.settlement import SETTLE_SPOT_SQL
from voltbill.operators.sheets import IMPORT_AND_SPLIT_SQL
from voltbill.operators.tariffs import LOAD_TARIFF_PLANS_SQL

DEFAULT_LEVY = Decimal("284.87")  # renewable support levy (YEKDEM), TL/MWh
DEFAULT_MARGIN = Decimal("0.019")  # supply margin, a fraction
UNKNOWN_NAME = "Bilinmiyor"  # bill name when the unit has none
TOTAL_ID = "TOPLAM"  # subscriber id of a batch's total row
TOTAL_NAME = "-"  # subscriber name of a batch's total row

BILL_COLUMNS = [
    "batch", "subscriber_id", "subscriber_name", "total_mwh", "avg_price",
    "levy", "margin_label", "unit_price", "amount", "is_total",
]

UNIT = ["batch", "subscriber_id"]


def subscriber_totals(lines: DataFrame) -> DataFrame:
    """Exact sums of energy and rounded line costs per unit, with counts."""
    return lines.groupBy(*UNIT).agg(
        F.coalesce(F.sum("mwh"), F.lit(0)).cast("decimal(28,9)").alias("total_mwh"),
        F.coalesce(F.sum("line_cost"), F.lit(0)).cast("decimal(28,2)").alias("total_cost"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count("price").alias("n_priced"),
    )


NAME_ORDER = ("source", "row_no", "reading_id")


def first_name(order_cols=NAME_ORDER) -> Column:
    """The name on a unit's first row (even NULL there), or the unknown label."""
    first = F.min_by("subscriber_name", F.struct(*order_cols))
    return F.when(F.count("subscriber_name") == 0, F.lit(UNKNOWN_NAME)).otherwise(first)


def subscriber_identity(readings: DataFrame) -> DataFrame:
    """Bill name of each unit and how many distinct names its rows carry."""
    return (
        readings.where(F.col("subscriber_id").isNotNull())
        .groupBy(*UNIT)
        .agg(
            first_name().alias("subscriber_name"),
            F.count_distinct("subscriber_name").alias("n_names"),
        )
    )


def _unit_sums(lines: DataFrame, name_order=NAME_ORDER) -> DataFrame:
    return lines.groupBy(*UNIT).agg(
        F.coalesce(F.sum("mwh"), F.lit(0)).cast("decimal(20,9)").alias("sum_mwh"),
        F.coalesce(F.sum("line_cost"), F.lit(0)).cast("decimal(20,2)").alias("sum_cost"),
        first_name(name_order).alias("subscriber_name"),
    )


def price_bill(sums: DataFrame, levy: Column, margin: Column) -> DataFrame:
    """Bill figures from exact unit sums; levy and margin may be columns.

    Types are narrowed before each product so that every intermediate value
    stays exact within Spark's 38-digit decimals.
    """
    levy = levy.cast("decimal(16,8)")
    one_plus = (F.lit(1).cast("decimal(1,0)") + margin.cast("decimal(16,8)")).cast(
        "decimal(17,8)"
    )
    sum_mwh = F.col("sum_mwh")
    sum_cost = F.col("sum_cost")
    avg = (sum_cost / sum_mwh).cast("decimal(38,16)")
    unit_price = ((avg + levy).cast("decimal(30,16)") * one_plus)
    base = (sum_cost + (sum_mwh * levy)).cast("decimal(30,17)")
    amount = base * one_plus
    return sums.select(
        "*",
        F.bround(sum_mwh, 4).cast("decimal(18,4)").alias("total_mwh"),
        F.bround(avg, 2).cast("decimal(18,2)").alias("avg_price"),
        F.bround(unit_price, 2).cast("decimal(18,2)").alias("unit_price"),
        F.bround(amount, 2).cast("decimal(18,2)").alias("amount"),
    )


def margin_label(margin: Column) -> Column:
    """Margin shown as a percentage with 2 decimals, e.g. ``%1.90``."""
    pct = F.bround(margin.cast("decimal(18,8)") * 100, 2).cast("decimal(20,2)")
    return F.concat(F.lit("%"), pct.cast("string"))


def unit_bills(lines: DataFrame, levy=DEFAULT_LEVY, margin=DEFAULT_MARGIN, name_order=NAME_ORDER) -> DataFrame:
    """One bill per unit whose energy sum is not zero (no total rows)."""
    levy_c = F.lit(levy).cast("decimal(16,8)")
    margin_c = F.lit(margin).cast("decimal(16,8)")
    sums = _unit_sums(lines, name_order).where(F.col("sum_mwh") != 0)
    b = price_bill(sums, levy_c, margin_c)
    return b.select(
        "batch", "subscriber_id", "subscriber_name", "total_mwh", "avg_price",
        levy_c.cast("decimal(12,4)").alias("levy"),
        margin_label(margin_c).alias("margin_label"),
        "unit_price", "amount", F.lit(False).alias("is_total"),
    )


def batch_totals(bills: DataFrame) -> DataFrame:
    """Per batch: number of bills and sums of the rounded energy and amounts."""
    return bills.where(~F.col("is_total")).groupBy("batch").agg(
        F.count(F.lit(1)).alias("n_bills"),
        F.sum("total_mwh").cast("decimal(18,4)").alias("total_mwh"),
        F.sum("amount").cast("decimal(18,2)").alias("amount"),
    )


def with_total_rows(bills: DataFrame) -> DataFrame:
    """Append one total row per batch, summing the rounded unit values.

    Each unit's bill gives two rows: itself, and its share of its batch's
    total row.  One grouped sum then adds the shares up before they are
    shuffled, so a large batch is never gathered in one task, and the bills
    are computed once.
    """
    constant = {
        "subscriber_id": F.lit(TOTAL_ID), "subscriber_name": F.lit(TOTAL_NAME), "is_total": F.lit(True),
        **{c: F.lit(None) for c in ("avg_price", "levy", "margin_label", "unit_price")},
    }
    types = {f.name: f.dataType for f in bills.select(*BILL_COLUMNS).schema}
    unit_row = F.struct(*[F.col(c).alias(c) for c in BILL_COLUMNS])
    total_row = F.struct(
        *[constant.get(c, F.col(c)).cast(types[c]).alias(c) for c in BILL_COLUMNS]
    )
    rows = bills.select(F.explode(F.array(unit_row, total_row)).alias("r")).select("r.*")
    keys = [*UNIT, "is_total"]
    sums = {"total_mwh": "decimal(18,4)", "amount": "decimal(18,2)"}
    return rows.groupBy(*keys).agg(
        *[F.sum(c).cast(t).alias(c) for c, t in sums.items()],
        *[F.max(c).alias(c) for c in BILL_COLUMNS if c not in keys and c not in sums],
    ).select(*BILL_COLUMNS)


def subscriber_bills(lines: DataFrame, levy=DEFAULT_LEVY, margin=DEFAULT_MARGIN) -> DataFrame:
    """Bills of every unit plus one total row per batch."""
    return with_total_rows(unit_bills(lines, levy, margin))


def price_true_up(provisional: DataFrame, final: DataFrame, levy=DEFAULT_LEVY, margin=DEFAULT_MARGIN) -> DataFrame:
    """What each unit billed at provisional prices owes, or gets back, at final ones.

    Takes the costed lines of both settlements.  A unit without a final bill
    has no adjustment.
    """
    bills = unit_bills(provisional, levy, margin).select(*UNIT, "total_mwh", F.col("amount").alias("provisional_amount"))
    finals = unit_bills(final, levy, margin).select(*UNIT, F.col("amount").alias("final_amount"))
    owed = (F.col("final_amount") - F.col("provisional_amount")).cast("decimal(18,2)")
    return bills.join(finals, UNIT, "left").withColumn("adjustment", owed)


def monthly_summary(lines: DataFrame, levy=DEFAULT_LEVY, margin=DEFAULT_MARGIN) -> DataFrame:
    """What all bills of a month bring in: energy, market cost, levy and margin.

    The month is the start of the batch's name, NULL where that is no month.
    Revenues come from exact sums and are rounded once.
    """
    levy_c, margin_c = F.lit(levy).cast("decimal(12,4)"), F.lit(margin).cast("decimal(5,4)")
    bills = price_bill(_unit_sums(lines).where(F.col("sum_mwh") != 0), levy_c, margin_c)
    start = F.regexp_extract("batch", r"^([0-9]{4}-(0[1-9]|1[0-2]))", 1)
    sums = bills.groupBy(F.when(start != "", start).alias("month")).agg(
        F.count(F.lit(1)).alias("n_bills"), F.sum("sum_mwh").alias("mwh"),
        F.sum("sum_cost").cast("decimal(28,2)").alias("market_cost"),
        F.sum("amount").cast("decimal(28,2)").alias("amount"),
    )
    levied = F.col("mwh").cast("decimal(19,9)") * levy_c
    before_margin = (F.col("market_cost").cast("decimal(20,2)") + levied).cast("decimal(32,13)")
    return sums.select(
        "month", "n_bills", F.col("mwh").cast("decimal(28,9)").alias("total_mwh"), "market_cost",
        F.bround(levied, 2).cast("decimal(28,2)").alias("levy_revenue"),
        F.bround(before_margin * margin_c, 2).cast("decimal(28,2)").alias("margin_revenue"),
        "amount",
    )


def grand_total(lines: DataFrame, levy=DEFAULT_LEVY, margin=DEFAULT_MARGIN) -> DataFrame:
    """Per batch: bill count and sums of the rounded energy and amounts."""
    return batch_totals(unit_bills(lines, levy, margin))


def bills_under_plans(lines: DataFrame, plans: DataFrame) -> DataFrame:
    """Every unit billed under every plan's levy and margin, to compare plans.

    The result has one row per unit and plan, so each unit's single sum row
    meets every plan; the readings themselves are reduced before that.
    """
    terms = plans.select(
        "plan_id",
        F.col("yekdem_tahmini").cast("decimal(18,8)").alias("levy"),
        F.col("ilave_katsayi").cast("decimal(18,8)").alias("margin"),
    )
    per_plan = _unit_sums(lines).where(F.col("sum_mwh") != 0).crossJoin(terms)
    b = price_bill(per_plan, F.col("levy"), F.col("margin"))
    return b.select(
        "plan_id", "batch", "subscriber_id", "total_mwh", "avg_price",
        "levy", "margin", "unit_price", "amount",
    )


# Reference SQL (DuckDB dialect) over the stored tables with the default
# price set, levy and margin; tests compare the Spark jobs with these.
# DuckDB divides decimals in floating point, so the average and unit price
# are computed there as exact integer ratios rounded half to even.
SUBSCRIBER_TOTALS_SQL = f"""
SELECT batch, subscriber_id, CAST(coalesce(sum(mwh), 0) AS DECIMAL(28,9)) AS total_mwh,
       CAST(coalesce(sum(line_cost), 0) AS DECIMAL(28,2)) AS total_cost,
       count(*) AS n_lines, count(price) AS n_priced
FROM ({SETTLE_SPOT_SQL}) GROUP BY batch, subscriber_id
"""

SUBSCRIBER_IDENTITY_SQL = f"""
SELECT batch, subscriber_id,
  CASE WHEN count(subscriber_name) = 0 THEN 'Bilinmiyor'
       ELSE first(subscriber_name ORDER BY source, row_no, reading_id) END AS subscriber_name,
  count(DISTINCT subscriber_name) AS n_names
FROM ({TYPED_READINGS_SQL}) WHERE subscriber_id IS NOT NULL
GROUP BY batch, subscriber_id
"""


def _unit_bills_sql(lines_sql: str, levy: str = "284.87", margin: str = "0.019") -> str:
    return f"""
SELECT batch, subscriber_id, subscriber_name,
  CAST(round_even(sum_mwh, 4) AS DECIMAL(18,4)) AS total_mwh,
  CAST({Q.div_round_even("sum_cost * 100 * 1000000000", "sum_mwh * 1000000000")} / 100
       AS DECIMAL(18,2)) AS avg_price,
  CAST({levy} AS DECIMAL(12,4)) AS levy,
  '%' || CAST(CAST(round_even(CAST({margin} AS DECIMAL(18,8)) * 100, 2) AS DECIMAL(20,2)) AS VARCHAR)
    AS margin_label,
  CAST({Q.div_round_even(
      f"(CAST(sum_cost * 100 AS HUGEINT) * 1000000000000000 + CAST(sum_mwh * 1000000000 AS HUGEINT)"
      f" * CAST(CAST({levy} AS DECIMAL(38,8)) * 100000000 AS HUGEINT))"
      f" * (100000000 + CAST(CAST({margin} AS DECIMAL(38,8)) * 100000000 AS HUGEINT))",
      "CAST(100000000000000 AS HUGEINT) * CAST(sum_mwh * 1000000000 AS HUGEINT)")} / 100
       AS DECIMAL(18,2)) AS unit_price,
  CAST(round_even((sum_cost + sum_mwh * CAST({levy} AS DECIMAL(16,8)))
       * (1 + CAST({margin} AS DECIMAL(16,8))), 2) AS DECIMAL(18,2)) AS amount,
  false AS is_total
FROM (
  SELECT batch, subscriber_id,
    CAST(coalesce(sum(mwh), 0) AS DECIMAL(20,9)) AS sum_mwh,
    CAST(coalesce(sum(line_cost), 0) AS DECIMAL(20,2)) AS sum_cost,
    CASE WHEN count(subscriber_name) = 0 THEN 'Bilinmiyor'
         ELSE first(subscriber_name ORDER BY source, row_no, reading_id) END AS subscriber_name
  FROM ({lines_sql}) GROUP BY batch, subscriber_id
) WHERE sum_mwh <> 0
"""


UNIT_BILLS_SQL = _unit_bills_sql(SETTLE_SPOT_SQL)

SUBSCRIBER_BILLS_SQL = f"""
WITH b AS ({UNIT_BILLS_SQL})
SELECT * FROM b
UNION ALL
SELECT batch, 'TOPLAM', '-', CAST(sum(total_mwh) AS DECIMAL(18,4)), NULL, NULL, NULL, NULL,
       CAST(sum(amount) AS DECIMAL(18,2)), true
FROM b GROUP BY batch
"""

# Over the imported rows of raw workbooks: a file for each subscriber of a workbook.
BILL_WORKBOOKS_SQL = f"""
WITH meter_readings AS (
  SELECT row_number() OVER () AS reading_id, batch, source || chr(1) || subscriber_id AS source, row_no,
         subscriber_id, subscriber_name, date_text, hour_text, kwh_text, NULL::TIMESTAMP AS loaded_at
  FROM ({IMPORT_AND_SPLIT_SQL})
),
price_rows AS (
  SELECT * REPLACE (dense_rank() OVER (ORDER BY price_set) AS import_id) FROM ({PRICE_SHEET_ROWS_SQL})
)
SELECT * FROM ({SUBSCRIBER_BILLS_SQL})
"""

# From the second newest price set to the newest.
PRICE_TRUE_UP_SQL = f"""
SELECT p.batch, p.subscriber_id, p.total_mwh, p.amount AS provisional_amount, f.amount AS final_amount,
  CAST(f.amount - p.amount AS DECIMAL(18,2)) AS adjustment
FROM ({newest_set_sql(UNIT_BILLS_SQL, 2)}) p LEFT JOIN ({newest_set_sql(UNIT_BILLS_SQL)}) f USING (batch, subscriber_id)
"""

GRAND_TOTAL_SQL = f"""
SELECT batch, count(*) AS n_bills, CAST(sum(total_mwh) AS DECIMAL(18,4)) AS total_mwh,
       CAST(sum(amount) AS DECIMAL(18,2)) AS amount
FROM ({UNIT_BILLS_SQL}) GROUP BY batch
"""


BILLS_UNDER_PLANS_SQL = f"""
WITH sums AS (
  SELECT batch, subscriber_id,
    CAST(coalesce(sum(mwh), 0) AS DECIMAL(20,9)) AS sum_mwh,
    CAST(coalesce(sum(line_cost), 0) AS DECIMAL(20,2)) AS sum_cost
  FROM ({SETTLE_SPOT_SQL}) GROUP BY batch, subscriber_id
), plans AS (
  SELECT plan_id, yekdem_tahmini AS levy, ilave_katsayi AS margin FROM ({LOAD_TARIFF_PLANS_SQL})
)
SELECT p.plan_id, s.batch, s.subscriber_id,
  CAST(round_even(s.sum_mwh, 4) AS DECIMAL(18,4)) AS total_mwh,
  CAST({Q.div_round_even("s.sum_cost * 100 * 1000000000", "s.sum_mwh * 1000000000")} / 100
       AS DECIMAL(18,2)) AS avg_price,
  p.levy, p.margin,
  CAST({Q.div_round_even(
      "(CAST(s.sum_cost * 100 AS HUGEINT) * 1000000000000000 + CAST(s.sum_mwh * 1000000000 AS HUGEINT)"
      " * CAST(CAST(p.levy AS DECIMAL(38,8)) * 100000000 AS HUGEINT))"
      " * (100000000 + CAST(CAST(p.margin AS DECIMAL(38,8)) * 100000000 AS HUGEINT))",
      "CAST(100000000000000 AS HUGEINT) * CAST(s.sum_mwh * 1000000000 AS HUGEINT)")} / 100
       AS DECIMAL(18,2)) AS unit_price,
  CAST({Q.div_round_even(
      "(CAST(s.sum_cost * 100 AS HUGEINT) * 1000000000000000 + CAST(s.sum_mwh * 1000000000 AS HUGEINT)"
      " * CAST(CAST(p.levy AS DECIMAL(38,8)) * 100000000 AS HUGEINT))"
      " * (100000000 + CAST(CAST(p.margin AS DECIMAL(38,8)) * 100000000 AS HUGEINT))",
      "CAST(100000000000000000000000 AS HUGEINT)")} / 100
       AS DECIMAL(18,2)) AS amount
FROM sums s CROSS JOIN plans p WHERE s.sum_mwh <> 0
"""


# Headings of the summary report, in column order, as the report shows them:
# subscriber no, name, total consumption (MWh), weighted average market price
# (TL/MWh), renewable levy (TL/MWh), supply margin, supply unit price (TL/MWh)
# and amount due (TL).
REPORT_HEADINGS = [
    "Abone No", "Ünvan", "Toplam Tüketim (MWh)", "Ağırlıklı Ort. PTF (TL/MWh)",
    "YEKDEM (TL/MWh)", "SKT Kar Marjı", "SKT Birim Fiyat (TL/MWh)", "Toplam Tutar (TL)",
]
REPORT_FILE_NAME = "SKT_Genel_Ozet_Raporu"

# What the report's cells hold, in column order.
REPORT_FIELDS = {
    "subscriber_id": "string", "subscriber_name": "string", "total_mwh": "decimal(18,4)",
    "avg_price": "decimal(18,2)", "levy": "decimal(12,4)", "margin_label": "string",
    "unit_price": "decimal(18,2)", "amount": "decimal(18,2)",
}


def summary_report(bills: DataFrame) -> DataFrame:
    """Bills as report rows: the eight headings, values as shown, total last.

    Prices and amounts show 2 decimals and energy 4; blank cells are NULL.
    ``row_no`` orders each batch's rows: units by subscriber id, then the
    total row.
    """
    order = Window.partitionBy("batch").orderBy(F.col("is_total"), F.col("subscriber_id"))
    levy_text = F.col("levy").cast("decimal(18,2)").cast("string")
    values = F.array(
        F.col("subscriber_id"), F.col("subscriber_name"),
        F.col("total_mwh").cast("string"), F.col("avg_price").cast("string"),
        F.when(F.col("levy").isNotNull(), levy_text), F.col("margin_label"),
        F.col("unit_price").cast("string"), F.col("amount").cast("string"),
    )
    return bills.select(
        "batch", F.row_number().over(order).alias("row_no"),
        F.array(*[F.lit(h) for h in REPORT_HEADINGS]).alias("header"),
        values.alias("values"),
    )
