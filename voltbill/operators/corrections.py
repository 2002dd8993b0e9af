"""Edits to costed lines, removal of subscribers, and their effect on bills.

Corrections arrive as a table keyed by ``reading_id``; only the latest one
per reading counts.  They are applied with one outer join on the reading id
(unique keys, so no skew), never by looking readings up one at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltbill.functions import parsing as P
from voltbill.functions import sql_parsing as Q
from voltbill.operators import billing as B
from voltbill.operators.settlement import SETTLE_SPOT_SQL, energy_mwh, line_cost
from voltbill.session import bounded_broadcast

CORRECTED_COLUMNS = [
    "reading_id", "batch", "source", "subscriber_id", "reading_date", "hour", "kwh",
    "price", "mwh", "line_cost", "correction_id",
]


def latest_corrections(corrections: DataFrame) -> DataFrame:
    """The latest correction of each reading (time, then greatest id), typed."""
    order = F.struct("corrected_at", "correction_id")
    fields = F.struct(
        "correction_id", "action", "batch", "source", "subscriber_id",
        "date_text", "hour_text", "kwh_text",
    )
    latest = corrections.groupBy("reading_id").agg(F.max_by(fields, order).alias("c"))
    return latest.select(
        "reading_id", "c.correction_id", "c.action",
        F.col("c.batch").alias("c_batch"), F.col("c.source").alias("c_source"),
        F.col("c.subscriber_id").alias("c_subscriber_id"),
        P.date_key("c.date_text").alias("c_date"),
        P.hour_key("c.hour_text").alias("c_hour"),
        P.decimal_comma("c.kwh_text", 18, 6).alias("c_kwh"),
    )


# Removal pairs up to this many are broadcast to the readings; above it the
# two sides meet in a shuffle join.
MAX_BROADCAST_REMOVALS = 2_000_000


def _corrected_columns(j: DataFrame) -> DataFrame:
    has_line = F.col("batch").isNotNull()
    has_corr = F.col("correction_id").isNotNull()
    action = F.col("action")
    keep = (has_line & ~(has_corr & (action == "delete"))) | (~has_line & (action == "insert"))
    edits = has_corr & action.isin("update", "insert")

    def pick(line_col: str, corr_col: str):
        return F.when(~has_line, F.col(corr_col)).when(edits, F.col(corr_col)).otherwise(
            F.col(line_col)
        )

    out = j.where(keep).select(
        "reading_id",
        F.when(has_line, F.col("batch")).otherwise(F.col("c_batch")).alias("batch"),
        F.when(has_line, F.col("source")).otherwise(F.col("c_source")).alias("source"),
        F.when(has_line, F.col("subscriber_id")).otherwise(F.col("c_subscriber_id"))
        .alias("subscriber_id"),
        F.when(has_line, F.col("subscriber_name")).alias("subscriber_name"),
        F.when(has_line, F.col("row_no")).alias("row_no"),
        pick("reading_date", "c_date").alias("reading_date"),
        pick("hour", "c_hour").cast("int").alias("hour"),
        pick("kwh", "c_kwh").cast("decimal(18,6)").alias("kwh"),
        F.when(has_line, F.col("price")).cast("decimal(12,4)").alias("price"),
        F.when(edits, F.col("correction_id")).alias("correction_id"),
    )
    return out.withColumn("mwh", energy_mwh()).withColumn("line_cost", line_cost())


def apply_corrections(lines: DataFrame, corrections: DataFrame) -> DataFrame:
    """Costed lines after deletions, updates and insertions.

    The price on a line is never looked up again, even when its date or hour
    changes; energy and cost are recomputed from the row's own price.
    Inserted lines carry no price.  Besides the output columns this keeps
    ``subscriber_name`` and ``row_no`` (NULL on inserted lines) so the
    result can be billed again.

    Lines and the latest corrections meet in one full outer join on the
    reading id: ids are unique on both sides, so the shuffle has no skew,
    and the costed lines are computed once.  (Broadcasting the corrections
    would still need a second pass over the lines to find insertions.)
    """
    c = latest_corrections(corrections)
    return _corrected_columns(lines.join(c, "reading_id", "full_outer"))


def corrected_bill_delta(lines: DataFrame, corrected: DataFrame) -> DataFrame:
    """Units whose bill changes with the corrections: amounts before and after."""
    unit = ["batch", "subscriber_id"]
    old = B.unit_bills(lines).select(
        *unit, F.col("total_mwh").alias("old_total_mwh"), F.col("amount").alias("old_amount")
    )
    new = B.unit_bills(corrected).select(
        *unit, F.col("total_mwh").alias("new_total_mwh"), F.col("amount").alias("new_amount")
    )
    j = old.join(new, [old[k].eqNullSafe(new[k]) for k in unit], "full_outer").select(
        *[F.coalesce(old[k], new[k]).alias(k) for k in unit],
        "old_total_mwh", "old_amount", "new_total_mwh", "new_amount",
    )
    changed = (
        F.col("old_amount").isNull() | F.col("new_amount").isNull()
        | (F.col("old_amount") != F.col("new_amount"))
        | (F.col("old_total_mwh") != F.col("new_total_mwh"))
    )
    delta = (F.coalesce("new_amount", F.lit(0)) - F.coalesce("old_amount", F.lit(0))).cast(
        "decimal(18,2)"
    )
    return j.where(changed).withColumn("delta_amount", delta)


def _removal_pairs(removals: DataFrame) -> DataFrame:
    """Distinct (batch, subscriber) pairs to remove, broadcast when within bound."""
    pairs = removals.select("batch", "subscriber_id").distinct()
    return bounded_broadcast(pairs, MAX_BROADCAST_REMOVALS)


def removal_counts(readings: DataFrame, removals: DataFrame) -> DataFrame:
    """Per removal request: how many distinct readings its pair removes."""
    pairs = _removal_pairs(removals)
    hit = readings.join(pairs, ["batch", "subscriber_id"], "left_semi")
    counts = hit.groupBy("batch", "subscriber_id").agg(
        F.count_distinct("reading_id").alias("n_removed")
    )
    return removals.join(counts, ["batch", "subscriber_id"], "left").select(
        "removal_id", "batch", "subscriber_id",
        F.coalesce("n_removed", F.lit(0)).cast("bigint").alias("n_removed"),
    )


def remaining_readings(readings: DataFrame, removals: DataFrame) -> DataFrame:
    """Readings that no removal request names."""
    return readings.join(_removal_pairs(removals), ["batch", "subscriber_id"], "left_anti")


# Reference SQL (DuckDB dialect) over the stored tables with the default
# price set; tests compare the Spark jobs with these.
CORRECTED_LINES_SQL = f"""
WITH lines AS ({SETTLE_SPOT_SQL}),
c AS (
  SELECT reading_id, correction_id, action, batch AS c_batch, source AS c_source,
         subscriber_id AS c_subscriber_id,
         {Q.date_key("date_text")} AS c_date, {Q.hour_key("hour_text")} AS c_hour,
         {Q.decimal_comma("kwh_text", 18, 6)} AS c_kwh
  FROM (SELECT *, row_number() OVER (PARTITION BY reading_id
                                     ORDER BY corrected_at DESC, correction_id DESC) AS rn
        FROM reading_corrections) WHERE rn = 1
),
j AS (
  SELECT coalesce(l.reading_id, c.reading_id) AS reading_id, l.batch IS NOT NULL AS has_line,
         c.correction_id IS NOT NULL AS has_corr, l.*, c.* EXCLUDE (reading_id)
  FROM lines l FULL OUTER JOIN c ON l.reading_id = c.reading_id
),
k AS (
  SELECT *, (has_corr AND action IN ('update', 'insert')) AS edits FROM j
  WHERE (has_line AND NOT (has_corr AND action = 'delete')) OR (NOT has_line AND action = 'insert')
)
SELECT reading_id,
  CASE WHEN has_line THEN batch ELSE c_batch END AS batch,
  CASE WHEN has_line THEN source ELSE c_source END AS source,
  CASE WHEN has_line THEN subscriber_id ELSE c_subscriber_id END AS subscriber_id,
  CASE WHEN has_line THEN subscriber_name END AS subscriber_name,
  CASE WHEN has_line THEN row_no END AS row_no,
  CASE WHEN NOT has_line OR edits THEN c_date ELSE reading_date END AS reading_date,
  CAST(CASE WHEN NOT has_line OR edits THEN c_hour ELSE hour END AS INTEGER) AS hour,
  CAST(CASE WHEN NOT has_line OR edits THEN c_kwh ELSE kwh END AS DECIMAL(18,6)) AS kwh,
  CASE WHEN has_line THEN price END AS price,
  CAST(CAST(CASE WHEN NOT has_line OR edits THEN c_kwh ELSE kwh END AS DECIMAL(18,6)) * 0.001
       AS DECIMAL(22,9)) AS mwh,
  CAST(round_even(CAST(CAST(CASE WHEN NOT has_line OR edits THEN c_kwh ELSE kwh END AS DECIMAL(18,6))
       * 0.001 AS DECIMAL(22,9)) * CASE WHEN has_line THEN price END, 2) AS DECIMAL(18,2)) AS line_cost,
  CASE WHEN edits THEN correction_id END AS correction_id
FROM k
"""

APPLY_CORRECTIONS_SQL = f"""
SELECT reading_id, batch, source, subscriber_id, reading_date, hour, kwh, price, mwh, line_cost,
       correction_id
FROM ({CORRECTED_LINES_SQL})
"""

CORRECTED_BILL_DELTA_SQL = f"""
WITH o AS ({B._unit_bills_sql(SETTLE_SPOT_SQL)}),
n AS ({B._unit_bills_sql(CORRECTED_LINES_SQL)})
SELECT coalesce(o.batch, n.batch) AS batch, coalesce(o.subscriber_id, n.subscriber_id) AS subscriber_id,
  o.total_mwh AS old_total_mwh, o.amount AS old_amount, n.total_mwh AS new_total_mwh,
  n.amount AS new_amount,
  CAST(coalesce(n.amount, 0) - coalesce(o.amount, 0) AS DECIMAL(18,2)) AS delta_amount
FROM o FULL OUTER JOIN n ON o.batch = n.batch AND o.subscriber_id IS NOT DISTINCT FROM n.subscriber_id
WHERE o.amount IS NULL OR n.amount IS NULL OR o.amount <> n.amount OR o.total_mwh <> n.total_mwh
"""

REMOVE_SUBSCRIBERS_SQL = """
SELECT r.removal_id, r.batch, r.subscriber_id, coalesce(c.n, 0) AS n_removed
FROM subscriber_removals r LEFT JOIN (
  SELECT batch, subscriber_id, count(DISTINCT reading_id) AS n FROM meter_readings
  GROUP BY batch, subscriber_id
) c ON r.batch = c.batch AND r.subscriber_id = c.subscriber_id
"""
