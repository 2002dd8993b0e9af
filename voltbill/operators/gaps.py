"""Missing hours of a meter's series, estimated from the hours around them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FILE_SERIES = ["batch", "source", "subscriber_id", "month"]


def fill_missing_hours(typed: DataFrame) -> DataFrame:
    """Every hour of each series from its first to its last reading, gaps estimated.

    A series is one subscriber in one file and calendar month.  Readings with
    issues don't count, nor do files without usable dates or hours.  A missing
    hour gets the series' mean at that hour of the day, or, if that hour was never
    measured, the mean of the nearest measured hours before and after it.  So no
    estimate leaves the range of what was measured; a series without any
    measurement has none.

    All windows follow the clustering by file that the typed readings have, so
    readings are not moved again.
    """
    of_file = Window.partitionBy("batch", "source")
    usable = (F.count("reading_date").over(of_file) > 0) & (
        F.col("file_has_hour") | F.coalesce(F.max("time_hour").over(of_file) > 0, F.lit(False))
    )
    rows = typed.withColumn("_usable", usable).where(
        F.col("_usable") & (F.size("issues") == 0) & F.col("subscriber_id").isNotNull()
        & F.col("hour").between(0, 23)
    )
    at = F.unix_date("reading_date").cast("bigint") * 24 + F.col("hour")
    hours = rows.groupBy(
        "batch", "source", "subscriber_id", F.trunc("reading_date", "month").alias("month"), at.alias("at")
    ).agg(F.sum("kwh").cast("decimal(28,6)").alias("measured_kwh"))

    measured = F.col("measured_kwh")
    in_order = Window.partitionBy(*FILE_SERIES).orderBy("at")
    backwards = Window.partitionBy(*FILE_SERIES).orderBy(F.desc("at"))
    # The nearest measurement after an hour is the last one seen going backwards: a frame
    # that reaches to the end of a series would be read anew for each of its hours.
    hours = hours.select(
        "*", F.coalesce(F.lead("at").over(in_order) - 1, F.col("at")).alias("until"),
        F.last(measured, ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, 0)).alias("before"),
        F.last(measured, ignorenulls=True).over(backwards.rowsBetween(Window.unboundedPreceding, -1)).alias("after"),
    )
    slots = hours.withColumn("slot", F.explode(F.sequence("at", "until"))).select(
        *FILE_SERIES, "slot", F.pmod("slot", F.lit(24)).cast("int").alias("hour"), "before", "after",
        F.when(F.col("slot") == F.col("at"), measured).alias("measured_kwh"),
    )

    at_hour = F.avg(measured).over(Window.partitionBy(*FILE_SERIES, "hour"))
    near = (F.coalesce("before", "after") + F.coalesce("after", "before")) / 2
    estimate = F.bround(F.coalesce(at_hour, near), 6).cast("decimal(28,6)")
    return slots.withColumn("estimate", estimate).select(
        "batch", "source", "subscriber_id",
        F.date_from_unix_date(F.floor(F.col("slot") / 24).cast("int")).alias("reading_date"), "hour",
        "measured_kwh", F.coalesce(measured, F.col("estimate")).alias("kwh"), measured.isNull().alias("estimated"),
    )
