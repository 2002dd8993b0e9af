"""Stored responses of the daily market-price service.

A response body is JSON text: a list of hourly objects with a ``price``, the
same list wrapped as ``{"items": [...]}``, or a list of error strings.  Bodies
are parsed with Spark's variant type, so malformed text becomes NULL instead
of failing the job, and every step is a column expression over all stored
responses at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltbill.functions import sql_parsing as Q
from voltbill.operators.prices import band_means
from voltbill.operators.tariffs import LOAD_TARIFF_PLANS_SQL

API_ERROR_PREFIX = "API Error: "
NO_PRICES_MESSAGE = "No valid price data found"
WRONG_COUNT_MESSAGE = "Expected 24 hours of data, got "
HOURS_PER_DAY = 24


def _vtype(v: Column) -> Column:
    return F.schema_of_variant(v)


def _entries(body: str = "body") -> tuple[Column, Column]:
    """(parsed body, list of entries or NULL when there is no list)."""
    v = F.try_parse_json(F.col(body))
    items = F.try_variant_get(v, "$.items", "variant")
    is_obj = _vtype(v).startswith("OBJECT")
    listed = F.when(is_obj & items.isNotNull(), items).otherwise(v)
    return v, F.try_variant_get(listed, "$", "array<variant>")


def _first_is_text(arr: Column) -> Column:
    return F.coalesce(_vtype(F.get(arr, 0)) == "STRING", F.lit(False))


def kept_prices(body: str = "body") -> Column:
    """Usable entries in order: objects whose ``price`` is present and not NULL.

    A list whose first entry is a string is an error report and yields none.
    """
    _, arr = _entries(body)

    def usable(e: Column) -> Column:
        p = F.try_variant_get(e, "$.price", "variant")
        return _vtype(e).startswith("OBJECT") & p.isNotNull() & ~F.is_variant_null(p)

    kept = F.filter(arr, usable)
    return F.when(_first_is_text(arr), F.array()).otherwise(kept)


def price_payload_items(payloads: DataFrame) -> DataFrame:
    """One row per usable entry; the hour is its position among usable entries."""
    return payloads.select(
        "payload_id", "price_date", F.posexplode(kept_prices()).alias("hour", "e")
    ).select(
        "payload_id", "price_date", F.col("hour").cast("int"),
        F.try_variant_get("e", "$.price", "decimal(12,4)").alias("price"),
    )


def price_payload_status(payloads: DataFrame) -> DataFrame:
    """Classify each response: api_error, no_prices, wrong_count or valid."""
    v, arr = _entries()
    bare_array = _vtype(v).startswith("ARRAY")
    api_error = bare_array & _first_is_text(arr)
    n = F.coalesce(F.size(kept_prices()), F.lit(0))
    first_five = F.transform(F.slice(arr, 1, 5), lambda e: F.try_variant_get(e, "$", "string"))
    status = (
        F.when(api_error, "api_error")
        .when(n == 0, "no_prices")
        .when(n != HOURS_PER_DAY, "wrong_count")
        .otherwise("valid")
    )
    message = (
        F.when(api_error, F.concat(F.lit(API_ERROR_PREFIX), F.array_join(first_five, ", ")))
        .when(n == 0, F.lit(NO_PRICES_MESSAGE))
        .when(n != HOURS_PER_DAY, F.concat(F.lit(WRONG_COUNT_MESSAGE), n.cast("string")))
    )
    return payloads.select(
        "payload_id", "price_date", status.alias("status"), message.alias("message"),
        F.when(api_error, 0).otherwise(n).cast("int").alias("n_prices"),
    )


def valid_payloads(payloads: DataFrame) -> DataFrame:
    """Payloads classified valid, with their fetch time."""
    st = price_payload_status(payloads).where(F.col("status") == "valid").select("payload_id")
    return payloads.join(st, "payload_id", "left_semi")


def band_averages(payloads: DataFrame) -> DataFrame:
    """Day, peak and night means (TL/MWh) of every valid response."""
    items = price_payload_items(valid_payloads(payloads))
    return band_means(items, ["payload_id", "price_date"])


def latest_payload_per_day(payloads: DataFrame) -> DataFrame:
    """The deciding response of each day: latest fetch, then greatest id."""
    order = F.struct("fetched_at", "payload_id")
    return payloads.groupBy("price_date").agg(F.max_by("payload_id", order).alias("payload_id"))


def market_rates(payloads: DataFrame, day: Column) -> DataFrame:
    """One row: the deciding response of ``day`` and its rates in TL/kWh.

    Rates are the band means rounded to 2 places, then times 0.001; they are
    NULL when the deciding response is not valid, and the frame is empty when
    the day has no response.
    """
    deciding = latest_payload_per_day(payloads.where(F.col("price_date") == day))
    chosen = payloads.join(deciding.select("payload_id"), "payload_id", "left_semi")
    bands = band_averages(chosen)
    per_kwh = F.lit(0.001).cast("decimal(3,3)")
    return deciding.join(bands.drop("price_date"), "payload_id", "left").select(
        "payload_id",
        (F.col("day_avg") * per_kwh).cast("decimal(14,6)").alias("day_rate"),
        (F.col("peak_avg") * per_kwh).cast("decimal(14,6)").alias("peak_rate"),
        (F.col("night_avg") * per_kwh).cast("decimal(14,6)").alias("night_rate"),
    )


def refresh_rates_from_market(plans: DataFrame, payloads: DataFrame,
                              day=None) -> DataFrame:
    """Every plan's rates replaced by the day's market band means, when valid.

    ``day`` defaults to the latest date with a stored response.  The day's
    rates are a single row, fetched once and applied to all plans as
    literals.  When the day has no response or its latest one is not valid,
    plans keep their rates (``rates_source`` 'kept').
    """
    if day is None:
        day = payloads.agg(F.max("price_date")).first()[0]
    row = market_rates(payloads, F.lit(day).cast("date")).first()
    payload_id = row["payload_id"] if row else None
    valid = row is not None and row["day_rate"] is not None

    def rate(name: str, column: str) -> Column:
        if valid:
            return F.lit(row[name]).cast("decimal(14,6)")
        return F.col(column).cast("decimal(14,6)")

    return plans.select(
        "plan_id",
        rate("day_rate", "day").alias("day_rate"),
        rate("peak_rate", "peak").alias("peak_rate"),
        rate("night_rate", "night").alias("night_rate"),
        F.lit("market" if valid else "kept").alias("rates_source"),
        F.lit(payload_id).cast("bigint").alias("payload_id"),
    )


# Reference SQL (DuckDB dialect) over the stored responses; tests compare the
# Spark jobs with these.
_LISTS_SQL = """
WITH p AS (
  SELECT payload_id, price_date, fetched_at,
         CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS j
  FROM price_payloads
), l AS (
  SELECT *, CASE WHEN json_type(j) = 'OBJECT' AND json_extract(j, '$.items') IS NOT NULL
                 THEN json_extract(j, '$.items') ELSE j END AS lst
  FROM p
)
SELECT *, (json_type(lst) = 'ARRAY' AND json_type(json_extract(lst, '$[0]')) = 'VARCHAR') AS text_first
FROM l
"""

PRICE_PAYLOAD_ITEMS_SQL = f"""
WITH l AS ({_LISTS_SQL}),
e AS (
  SELECT payload_id, price_date, unnest(CAST(lst AS JSON[])) AS e,
         generate_subscripts(CAST(lst AS JSON[]), 1) AS pos
  FROM l WHERE json_type(lst) = 'ARRAY' AND NOT text_first
), k AS (
  SELECT * FROM e WHERE json_type(e) = 'OBJECT' AND json_extract(e, '$.price') IS NOT NULL
    AND json_type(json_extract(e, '$.price')) <> 'NULL'
)
SELECT payload_id, price_date,
  CAST(row_number() OVER (PARTITION BY payload_id ORDER BY pos) - 1 AS INTEGER) AS hour,
  TRY_CAST(json_extract_string(e, '$.price') AS DECIMAL(12,4)) AS price
FROM k
"""

PRICE_PAYLOAD_STATUS_SQL = f"""
WITH l AS ({_LISTS_SQL}),
n AS (SELECT payload_id, count(*) AS n FROM ({PRICE_PAYLOAD_ITEMS_SQL}) GROUP BY payload_id),
s AS (
  SELECT l.payload_id, l.price_date, coalesce(n.n, 0) AS n,
    (json_type(l.j) = 'ARRAY' AND json_type(json_extract(l.j, '$[0]')) = 'VARCHAR') AS api_error,
    l.j
  FROM l LEFT JOIN n USING (payload_id)
)
SELECT payload_id, price_date,
  CASE WHEN api_error THEN 'api_error' WHEN n = 0 THEN 'no_prices'
       WHEN n <> 24 THEN 'wrong_count' ELSE 'valid' END AS status,
  CASE WHEN api_error THEN 'API Error: ' || array_to_string(
         list_transform(range(0, CAST(least(json_array_length(j), 5) AS BIGINT)),
                        lambda i: json_extract_string(j, '$[' || i || ']')), ', ')
       WHEN n = 0 THEN 'No valid price data found'
       WHEN n <> 24 THEN 'Expected 24 hours of data, got ' || n END AS message,
  CAST(CASE WHEN api_error THEN 0 ELSE n END AS INTEGER) AS n_prices
FROM s
"""


def _band_avg_sql(hours: str) -> str:
    return f"CAST({Q.mean_to_cents(f'CASE WHEN {hours} THEN price END', 4)} AS DECIMAL(12,2))"


BAND_AVERAGES_SQL = f"""
SELECT i.payload_id, i.price_date,
  {_band_avg_sql("hour BETWEEN 6 AND 16")} AS day_avg,
  {_band_avg_sql("hour BETWEEN 17 AND 21")} AS peak_avg,
  {_band_avg_sql("hour BETWEEN 0 AND 5 OR hour BETWEEN 22 AND 23")} AS night_avg
FROM ({PRICE_PAYLOAD_ITEMS_SQL}) i
JOIN ({PRICE_PAYLOAD_STATUS_SQL}) s ON i.payload_id = s.payload_id AND s.status = 'valid'
GROUP BY i.payload_id, i.price_date
"""

STREAM_PAYLOAD_RATES_SQL = f"""
SELECT price_date, payload_id, day_avg, peak_avg, night_avg FROM (
  SELECT b.*, row_number() OVER (PARTITION BY b.price_date
                                 ORDER BY p.fetched_at DESC, b.payload_id DESC) AS rn
  FROM ({BAND_AVERAGES_SQL}) b JOIN price_payloads p USING (payload_id)
) WHERE rn = 1
"""


REFRESH_RATES_FROM_MARKET_SQL = f"""
WITH d AS (SELECT max(price_date) AS day FROM price_payloads),
deciding AS (
  SELECT payload_id FROM (
    SELECT payload_id, row_number() OVER (ORDER BY fetched_at DESC, payload_id DESC) AS rn
    FROM price_payloads WHERE price_date = (SELECT day FROM d)
  ) WHERE rn = 1
),
st AS (SELECT payload_id, status FROM ({PRICE_PAYLOAD_STATUS_SQL})
       WHERE payload_id = (SELECT payload_id FROM deciding)),
b AS (SELECT * FROM ({BAND_AVERAGES_SQL}) WHERE payload_id = (SELECT payload_id FROM deciding)),
m AS (
  SELECT (SELECT payload_id FROM deciding) AS payload_id,
         coalesce((SELECT status FROM st) = 'valid', false) AS valid,
         CAST((SELECT day_avg FROM b) * 0.001 AS DECIMAL(14,6)) AS day_rate,
         CAST((SELECT peak_avg FROM b) * 0.001 AS DECIMAL(14,6)) AS peak_rate,
         CAST((SELECT night_avg FROM b) * 0.001 AS DECIMAL(14,6)) AS night_rate
)
SELECT p.plan_id,
  CASE WHEN (SELECT valid FROM m) THEN (SELECT day_rate FROM m)
       ELSE CAST(p.day AS DECIMAL(14,6)) END AS day_rate,
  CASE WHEN (SELECT valid FROM m) THEN (SELECT peak_rate FROM m)
       ELSE CAST(p.peak AS DECIMAL(14,6)) END AS peak_rate,
  CASE WHEN (SELECT valid FROM m) THEN (SELECT night_rate FROM m)
       ELSE CAST(p.night AS DECIMAL(14,6)) END AS night_rate,
  CASE WHEN (SELECT valid FROM m) THEN 'market' ELSE 'kept' END AS rates_source,
  (SELECT payload_id FROM m) AS payload_id
FROM ({LOAD_TARIFF_PLANS_SQL}) p
"""
