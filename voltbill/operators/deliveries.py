"""Meter files that were delivered again: only the latest delivery counts.

A batch that brings files again carries the name of the first one and a suffix.
A file in it replaces the file of that name in the earlier batches, whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltbill.operators.billing import SUBSCRIBER_BILLS_SQL
from voltbill.operators.prices import newest_set_sql
from voltbill.session import stage

REDELIVERY_SUFFIX = "_ek"


def base_batch(batch: str = "batch") -> Column:
    """The batch's name without redelivery suffixes, however many."""
    return F.regexp_replace(batch, f"({REDELIVERY_SUFFIX})+$", "")


def latest_deliveries(raw_readings: DataFrame) -> DataFrame:
    """Readings of each file's latest delivery, under the name of the first batch.

    Replaced files are found from a list of all files.  That list is small beside the
    readings, so these aren't moved for it.
    """
    files = raw_readings.select("batch", "source").distinct().withColumn("_delivery", F.length("batch"))
    latest = F.max("_delivery").over(Window.partitionBy(base_batch(), "source"))
    replaced = files.withColumn("_latest", latest).where(F.col("_delivery") < F.col("_latest"))
    # Stored first, so that Spark knows its size and sends a short list to all tasks.
    old = stage(replaced.select(F.col("batch").alias("_batch"), F.col("source").alias("_source")), "replaced-files")
    same_file = (F.col("batch") == F.col("_batch")) & F.col("source").eqNullSafe(F.col("_source"))
    return raw_readings.join(old, same_file, "left_anti").withColumn("batch", base_batch())


# Reference SQL (DuckDB dialect), for the price set of the newest import.
LATEST_DELIVERIES_SQL = """
SELECT m.* REPLACE (regexp_replace(batch, '(_ek)+$', '') AS batch) FROM meter_readings m
QUALIFY length(m.batch) IS NOT DISTINCT FROM
  max(length(m.batch)) OVER (PARTITION BY regexp_replace(m.batch, '(_ek)+$', ''), source)
"""

BILL_LATEST_DELIVERIES_SQL = newest_set_sql(SUBSCRIBER_BILLS_SQL).replace(
    "FROM meter_readings", f"FROM ({LATEST_DELIVERIES_SQL})"
)
