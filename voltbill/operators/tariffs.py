"""Tariff plans and the time-of-use tariff.

A plan carries three time-of-use rates (TL/kWh) and nine parameters.  Stored
plans are JSON documents; each key overlays a default.  Time-of-use costing
is a column expression over every reading, with the plan's rates attached
by a broadcast of the (small, size-checked) plans table.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltbill.functions import parsing as P
from voltbill.functions import sql_parsing as Q

# Default rates in TL/kWh, by time-of-use band.
DEFAULT_RATES = {"day": Decimal("1.50"), "peak": Decimal("2.50"), "night": Decimal("0.80")}
# Default plan parameters: levy estimate (TL/MWh) and fractions.
DEFAULT_PARAMS = {
    "yekdem_tahmini": Decimal("284.87"),
    "ilave_katsayi": Decimal("0.019"),
    "dengesizlik_orani": Decimal("0.0"),
    "dagitim_bedeli": Decimal("0.895372"),
    "btv": Decimal("0.01"),
    "trt": Decimal("0.0"),
    "enerji_fonu": Decimal("0.0"),
    "kdv": Decimal("0.20"),
    "profil_maliye": Decimal("3.35269"),
}
# Parameters entered as percentages in plan changes; stored as fractions.
PERCENT_KEYS = ("ilave_katsayi", "btv", "trt", "enerji_fonu", "kdv")
PLAN_KEYS = list(DEFAULT_RATES) + list(DEFAULT_PARAMS)
PLAN_VALUE_TYPE = "decimal(18,8)"
RATE_TYPE = "decimal(14,6)"

# Time-of-use bands: peak [17:00, 22:00), day [06:00, 17:00), otherwise night.
PEAK_HOURS = (17, 21)
DAY_HOURS = (6, 16)

_NUMERIC_VARIANT = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"


def load_tariff_plans(stored: DataFrame) -> DataFrame:
    """Overlay each stored document's rates and parameters on the defaults.

    Keys are matched exactly and only numeric values count; a NULL,
    unparseable or non-object document keeps every default and is flagged
    ``settings_ok`` false.
    """
    v = F.try_parse_json("settings")
    ok = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))

    def value(section: str, key: str, default: Decimal) -> Column:
        x = F.try_variant_get(v, f"$.{section}.{key}", "variant")
        numeric = F.coalesce(F.schema_of_variant(x).rlike(_NUMERIC_VARIANT), F.lit(False))
        got = F.try_variant_get(x, "$", PLAN_VALUE_TYPE)
        return (
            F.when(ok & numeric & got.isNotNull(), got)
            .otherwise(F.lit(default).cast(PLAN_VALUE_TYPE))
            .alias(key)
        )

    cols = [value("rates", k, d) for k, d in DEFAULT_RATES.items()]
    cols += [value("params", k, d) for k, d in DEFAULT_PARAMS.items()]
    return stored.select("plan_id", *cols, ok.alias("settings_ok"))


def update_tariff_plans(plans: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the latest readable change of each plan key; count keys changed.

    A change counts when it names an existing plan and one of the twelve
    keys exactly and its value reads as a number (comma decimals allowed);
    percentage keys are divided by 100.  A number too large to store doesn't
    count.
    """
    number = P.decimal_comma("value_text", 28, 10)
    value = F.when(
        F.col("field").isin(*PERCENT_KEYS), number / F.lit(100)
    ).otherwise(number).try_cast(PLAN_VALUE_TYPE)
    counted = (
        changes.where(F.col("field").isin(*PLAN_KEYS) & value.isNotNull())
        .join(plans.select("plan_id"), "plan_id", "left_semi")
        .select("plan_id", "field", "changed_at", "change_id", value.alias("value"))
    )
    latest = counted.groupBy("plan_id").pivot("field", PLAN_KEYS).agg(
        F.max_by("value", F.struct("changed_at", "change_id"))
    )
    j = plans.join(latest.select("plan_id", *[F.col(k).alias(f"new_{k}") for k in PLAN_KEYS]),
                   "plan_id", "left")
    n_applied = sum(F.when(F.col(f"new_{k}").isNotNull(), 1).otherwise(0) for k in PLAN_KEYS)
    return j.select(
        "plan_id",
        *[F.coalesce(F.col(f"new_{k}"), F.col(k)).cast(PLAN_VALUE_TYPE).alias(k) for k in PLAN_KEYS],
        n_applied.cast("int").alias("n_applied"),
    )


def tou_band(hour: str = "hour") -> Column:
    """'peak' for 17-21, 'day' for 6-16, 'night' for any other hour."""
    h = F.col(hour)
    return (
        F.when(h.between(*PEAK_HOURS), "peak")
        .when(h.between(*DAY_HOURS), "day")
        .otherwise("night")
    )


def _rate_for_band(day: Column, peak: Column, night: Column) -> Column:
    band = tou_band()
    return (
        F.when(band == "peak", peak).when(band == "day", day).otherwise(night)
    ).cast(RATE_TYPE)


def with_tou_rate(readings: DataFrame, plans: DataFrame | None = None,
                  plan_id: str | None = None) -> DataFrame:
    """Add ``band`` and ``rate`` (TL/kWh) to readings.

    Without a plan the default rates are literals; with a plan its three
    rates are looked up once (one row) and applied as literals as well.
    """
    if plan_id is None or plans is None:
        day, peak, night = (F.lit(DEFAULT_RATES[k]) for k in ("day", "peak", "night"))
    else:
        row = plans.where(F.col("plan_id") == plan_id).select("day", "peak", "night").first()
        if row is None:
            raise ValueError(f"unknown plan {plan_id!r}")
        day, peak, night = (F.lit(row[k]) for k in ("day", "peak", "night"))
    return readings.withColumn("band", tou_band()).withColumn(
        "rate", _rate_for_band(day, peak, night)
    )


def tou_line_cost(readings: DataFrame, plans: DataFrame | None = None,
                  plan_id: str | None = None) -> DataFrame:
    """Add ``unit_price`` (the rate) and ``tou_cost`` = kWh x rate, unrounded."""
    r = with_tou_rate(readings, plans, plan_id)
    return r.withColumn("unit_price", F.col("rate")).withColumn(
        "tou_cost", (F.col("kwh") * F.col("rate")).cast("decimal(28,8)")
    )


def tou_subscriber_costs(readings: DataFrame) -> DataFrame:
    """Per unit: kWh in each band and the time-of-use cost to 2 places."""
    r = tou_line_cost(readings.where(F.col("subscriber_id").isNotNull()))

    def band_sum(b: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("band") == b, F.col("kwh"))), F.lit(0)).cast(
            "decimal(28,6)"
        )

    return r.groupBy("batch", "subscriber_id").agg(
        band_sum("day").alias("day_kwh"),
        band_sum("peak").alias("peak_kwh"),
        band_sum("night").alias("night_kwh"),
        F.bround(F.coalesce(F.sum("tou_cost"), F.lit(0)), 2).cast("decimal(28,2)").alias("tou_cost"),
    )


# Reference SQL (DuckDB dialect) over the stored plans and changes; tests
# compare the Spark jobs with these.
def _plan_value_sql(section: str, key: str, default) -> str:
    x = f"json_extract(j, '$.{section}.{key}')"
    return (f"CASE WHEN ok AND json_type({x}) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') "
            f"AND TRY_CAST(json_extract_string(j, '$.{section}.{key}') AS DECIMAL(18,8)) IS NOT NULL "
            f"THEN TRY_CAST(json_extract_string(j, '$.{section}.{key}') AS DECIMAL(18,8)) "
            f"ELSE CAST({default} AS DECIMAL(18,8)) END AS {key}")


LOAD_TARIFF_PLANS_SQL = f"""
SELECT plan_id,
  {', '.join(_plan_value_sql('rates', k, v) for k, v in DEFAULT_RATES.items())},
  {', '.join(_plan_value_sql('params', k, v) for k, v in DEFAULT_PARAMS.items())},
  ok AS settings_ok
FROM (
  SELECT plan_id, j, coalesce(json_type(j) = 'OBJECT', false) AS ok
  FROM (SELECT plan_id, CASE WHEN json_valid(settings) THEN CAST(settings AS JSON) END AS j
        FROM tariff_plans)
)
"""

UPDATE_TARIFF_PLANS_SQL = f"""
WITH plans AS ({LOAD_TARIFF_PLANS_SQL}),
c AS (
  SELECT plan_id, field, changed_at, change_id,
    CAST(CASE WHEN field IN ({', '.join(repr(k) for k in PERCENT_KEYS)}) THEN v * 0.01 ELSE v END
         AS DECIMAL(18,8)) AS value
  FROM (SELECT *, {Q.decimal_comma("value_text", 28, 10)} AS v FROM plan_changes)
  WHERE field IN ({', '.join(repr(k) for k in PLAN_KEYS)}) AND v IS NOT NULL
    AND plan_id IN (SELECT plan_id FROM plans)
),
latest AS (
  SELECT plan_id, field, value FROM (
    SELECT *, row_number() OVER (PARTITION BY plan_id, field
                                 ORDER BY changed_at DESC, change_id DESC) AS rn FROM c
  ) WHERE rn = 1
),
wide AS (
  SELECT plan_id, {', '.join(f"max(CASE WHEN field = '{k}' THEN value END) AS new_{k}" for k in PLAN_KEYS)},
         count(*) AS n_applied
  FROM latest GROUP BY plan_id
)
SELECT p.plan_id, {', '.join(f"coalesce(w.new_{k}, p.{k}) AS {k}" for k in PLAN_KEYS)},
       CAST(coalesce(w.n_applied, 0) AS INTEGER) AS n_applied
FROM plans p LEFT JOIN wide w USING (plan_id)
"""
