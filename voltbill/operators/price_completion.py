"""Price sets whose gaps are filled from stored market responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltbill.operators import market as M
from voltbill.operators.market import PRICE_PAYLOAD_ITEMS_SQL, PRICE_PAYLOAD_STATUS_SQL
from voltbill.operators.prices import PRICE_LIBRARY_SELECT_SQL, newest_set_sql


def complete_prices(price_set: DataFrame, payloads: DataFrame) -> DataFrame:
    """Every hour between the first and last date of one set of the library.

    The set's own prices stay, zero included.  Other hours take the price of the day's
    last valid response; ``origin`` says ``workbook`` or ``response``, and
    ``payload_id`` names the response.  Days without one keep their gaps.
    """
    dates = price_set.agg(F.sequence(F.min("reading_date"), F.max("reading_date")).alias("dates"))
    hours = dates.select(F.explode("dates").alias("reading_date")).select(
        "reading_date", F.explode(F.sequence(F.lit(0), F.lit(M.HOURS_PER_DAY - 1))).alias("hour")
    )
    own = price_set.where(F.col("price").isNotNull()).select("reading_date", "hour", F.col("price").alias("own"))
    valid = M.valid_payloads(payloads.dropDuplicates(["payload_id"]))
    chosen = valid.join(M.latest_payload_per_day(valid).select("payload_id"), "payload_id", "left_semi")
    answers = M.price_payload_items(chosen).withColumnsRenamed({"price_date": "reading_date", "price": "answer"})
    has_own = F.col("own").isNotNull()
    return hours.join(own, ["reading_date", "hour"], "left").join(answers, ["reading_date", "hour"], "left").select(
        "reading_date", "hour", F.coalesce("own", "answer").alias("price"),
        F.when(has_own, "workbook").when(F.col("payload_id").isNotNull(), "response").alias("origin"),
        F.when(~has_own, F.col("payload_id")).alias("payload_id"),
    )


# Reference SQL (DuckDB dialect) for the newest price set.
COMPLETE_PRICE_SET_SQL = f"""
WITH own AS ({newest_set_sql(PRICE_LIBRARY_SELECT_SQL)}),
days AS (SELECT CAST(unnest(generate_series(min(reading_date), max(reading_date), INTERVAL 1 DAY)) AS DATE) AS reading_date FROM own),
hours AS (SELECT reading_date, CAST(hour AS INTEGER) AS hour FROM days, range(24) AS r(hour)),
responses AS (
  SELECT s.price_date, s.payload_id,
    row_number() OVER (PARTITION BY s.price_date ORDER BY p.fetched_at DESC, s.payload_id DESC) AS rn
  FROM ({PRICE_PAYLOAD_STATUS_SQL}) s JOIN price_payloads p USING (payload_id) WHERE s.status = 'valid'
),
answers AS (
  SELECT i.* FROM ({PRICE_PAYLOAD_ITEMS_SQL}) i JOIN responses r USING (payload_id) WHERE r.rn = 1
)
SELECT h.reading_date, h.hour, coalesce(o.price, a.price) AS price,
  CASE WHEN o.price IS NOT NULL THEN 'workbook' WHEN a.payload_id IS NOT NULL THEN 'response' END AS origin,
  CASE WHEN o.price IS NULL THEN a.payload_id END AS payload_id
FROM hours h
LEFT JOIN own o ON o.reading_date = h.reading_date AND o.hour = h.hour
LEFT JOIN answers a ON a.price_date = h.reading_date AND a.hour = h.hour
"""
