"""Spot settlement: price every reading at its hour's market price.

Flow for one run against price set P::

    typed readings ──(broadcast P prices on date, hour)──▶ priced readings
         │ file and unit flags (aggregated where the readings are read,
         │ joined back on the file)
         ▼
    settlement frame ──▶ costed lines (kept rows)   ──▶ bills
                     └─▶ run audit (one status per billing unit)

A billing unit is ``(batch, subscriber_id)``; a file is ``(batch, source)``.
Unit flags are computed by aggregation rather than a window so that a
subscriber holding a large share of all readings is reduced map-side before
any shuffle.  They are joined back as one map for each file: the readings keep
their file clustering and order, so no reading moves or is sorted again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltbill.operators import prices as PR
from voltbill.operators.prices import DEFAULT_SET_SQL, PRICE_LIBRARY_SQL
from voltbill.operators.readings import TYPED_READINGS_SQL, parsed_texts, typed_readings, unreadable_number

LINE_COLUMNS = [
    "reading_id", "batch", "source", "row_no", "subscriber_id",
    "subscriber_name", "reading_date", "hour", "kwh", "price", "mwh", "line_cost",
]

UNIT = ["batch", "subscriber_id"]
FILE = ["batch", "source"]


class PriceSetError(ValueError):
    """Raised when a run's price set doesn't exist or holds no usable hour."""


def energy_mwh(kwh: str = "kwh"):
    """kWh to MWh, exactly: decimal(18,6) times 0.001 is decimal(22,9)."""
    return (F.col(kwh) * F.lit(0.001).cast("decimal(3,3)")).cast("decimal(22,9)")


def line_cost(mwh: str = "mwh", price: str = "price"):
    """MWh times price, rounded half to even to 2 places on the exact product."""
    return F.bround(F.col(mwh) * F.col(price), 2).cast("decimal(18,2)")


def spot_line_cost(priced: DataFrame) -> DataFrame:
    """Add ``mwh`` and ``line_cost`` to readings that carry ``kwh`` and ``price``."""
    return priced.withColumn("mwh", energy_mwh()).withColumn("line_cost", line_cost())


def attach_prices(readings: DataFrame, hourly: DataFrame) -> DataFrame:
    """Left join of readings to one set's prices on date and hour.

    Every reading survives; a NULL date never matches.  ``hourly`` is the
    size-checked broadcast frame of :func:`prices.hourly_prices`.
    """
    return readings.join(hourly, ["reading_date", "hour"], "left")


def join_hourly_prices(raw_readings: DataFrame, raw_prices: DataFrame,
                       price_set: str | None = None) -> DataFrame:
    """Every distinct reading with the price of its date and hour in set P."""
    hourly = PR.hourly_prices(PR.price_library(raw_prices), price_set)
    r = typed_readings(raw_readings).select("reading_id", "reading_date", "hour", "kwh")
    return attach_prices(r, hourly).select("reading_id", "reading_date", "hour", "price")


def gate_flags(raw_readings: DataFrame, daily: DataFrame) -> DataFrame:
    """Per file: ``file_rejected``, ``file_no_kwh`` and the flags of its units, as one map.

    Each flag tells whether any reading, or none, has some property.  Copies of a
    reading don't change that, so the readings are reduced where they are read and only
    one row for each file and unit moves.  Whether a file has hour texts is known only
    then, so prices are looked up for both hours that a reading may have.
    """
    def any_of(condition):
        return F.bool_or(F.coalesce(condition, F.lit(False)))

    def bad_price(hour: str):
        return ~F.try_element_at(F.col("hour_prices"), F.coalesce(hour, F.lit(0)))["price_ok"]

    texts = parsed_texts(raw_readings, [*FILE, "subscriber_id", "hour_text"])
    parts = texts.join(daily, "reading_date", "left").groupBy(*FILE, "subscriber_id").agg(
        any_of(F.col("hour_text").isNotNull()).alias("_has_hour"),
        any_of(F.col("reading_date").isNotNull()).alias("_has_date"),
        any_of(F.col("time_hour") > 0).alias("_has_time"),
        any_of(F.col("kwh").isNotNull()).alias("_has_kwh"),
        any_of(F.col("hour_prices").isNotNull()).alias("_shares"),
        any_of(unreadable_number()).alias("_bad_number"),
        any_of(bad_price("text_hour")).alias("_bad_text_price"),
        any_of(bad_price("time_hour")).alias("_bad_time_price"),
    )
    of_file, of_unit = Window.partitionBy(*FILE), Window.partitionBy(*UNIT)
    has_hour, has_date, has_time, has_kwh = (
        F.bool_or(c).over(of_file) for c in ("_has_hour", "_has_date", "_has_time", "_has_kwh")
    )
    parts = parts.select(
        *FILE, "subscriber_id", "_shares",
        (~has_date | (~has_hour & ~has_time)).alias("file_rejected"),
        (~has_kwh).alias("file_no_kwh"),
        (F.col("_bad_number") | F.when(has_hour, F.col("_bad_text_price")).otherwise(F.col("_bad_time_price")))
        .alias("_bad"),
    )
    counts = ~F.col("file_rejected")
    flags = F.struct(
        F.bool_or(counts & F.col("_shares")).over(of_unit).alias("unit_shares_date"),
        F.bool_or(counts & F.col("_bad")).over(of_unit).alias("unit_bad"),
    )
    own = F.when(F.col("subscriber_id").isNotNull(), F.struct("subscriber_id", flags.alias("flags")))
    return parts.withColumn("_own", own).groupBy(*FILE).agg(
        F.bool_or("file_rejected").alias("file_rejected"),
        F.bool_or("file_no_kwh").alias("file_no_kwh"),
        F.map_from_entries(F.collect_list("_own")).alias("_units"),
    )


def settlement_frame(raw_readings: DataFrame, raw_prices: DataFrame,
                     price_set: str | None = None, extra: tuple[str, ...] = ()) -> DataFrame:
    """All distinct readings of a run with their price and every gate flag.

    Columns added to the typed readings: ``price``, ``price_ok``,
    ``file_rejected`` (no date at all, or no hour column and no usable time
    in the dates), ``file_no_kwh`` (kWh NULL on every row of the file),
    ``unit_shares_date``, ``unit_bad`` (an unreadable number, or a price
    that was unreadable), ``kept`` (the reading becomes a costed line), and
    ``mwh`` and ``line_cost``.  ``extra`` names further columns of the readings to
    carry along.  Raises :class:`PriceSetError` when the price
    set has no usable date or hour.
    """
    library = PR.price_library(raw_prices)
    daily = PR.daily_price_maps(library, price_set)
    if not daily.limit(1).count():
        raise PriceSetError(f"price set {price_set!r} has no usable date or hour")

    t = typed_readings(raw_readings, extra)
    columns = t.columns
    t = t.join(gate_flags(raw_readings, daily), FILE, "left").join(daily, "reading_date", "left")
    at_hour = F.try_element_at(F.col("hour_prices"), F.col("hour"))
    own = F.try_element_at("_units", F.col("subscriber_id"))
    # A reading without a file name finds no flags: it is neither rejected nor kept.
    t = t.withColumns({c: F.coalesce(c, F.lit(False)) for c in ("file_rejected", "file_no_kwh")}).select(
        *columns, "file_rejected", "file_no_kwh",
        at_hour["price"].alias("price"),
        at_hour["price_ok"].alias("price_ok"),
        F.when(~F.col("file_rejected"), own["unit_shares_date"]).alias("unit_shares_date"),
        F.when(~F.col("file_rejected"), own["unit_bad"]).alias("unit_bad"),
    )
    candidate = F.col("subscriber_id").isNotNull() & ~F.col("file_rejected")
    kept = (
        candidate
        & F.coalesce("unit_shares_date", F.lit(False))
        & ~F.coalesce("unit_bad", F.lit(False))
        & ~F.col("file_no_kwh")
    )
    return (
        t.withColumn("kept", kept)
        .withColumn("mwh", energy_mwh())
        .withColumn("line_cost", line_cost())
    )


def costed_lines(frame: DataFrame) -> DataFrame:
    """The costed lines of a settlement frame."""
    return frame.where("kept").select(*LINE_COLUMNS)


def settle_spot(raw_readings: DataFrame, raw_prices: DataFrame,
                price_set: str | None = None) -> DataFrame:
    """Costed lines of every reading that passes the gates of a run."""
    return costed_lines(settlement_frame(raw_readings, raw_prices, price_set))


def date_overlap_gate(raw_readings: DataFrame, raw_prices: DataFrame,
                      price_set: str | None = None) -> DataFrame:
    """Per unit: readings, dates shared with the price set, and whether kept."""
    library = PR.price_library(raw_prices)
    dates = PR.price_dates(library, price_set).withColumn("_shared", F.col("reading_date"))
    t = typed_readings(raw_readings).where(F.col("subscriber_id").isNotNull())
    return (
        t.select("batch", "subscriber_id", "reading_date")
        .join(dates, "reading_date", "left")
        .groupBy(*UNIT)
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("_shared").alias("n_shared_dates"),
        )
        .withColumn("kept", F.col("n_shared_dates") > 0)
    )


AUDIT_STATUSES = [
    "null_subscriber", "missing_columns", "no_date_overlap", "bad_number",
    "no_consumption_column", "zero_consumption", "ok",
]


def run_audit(frame: DataFrame) -> DataFrame:
    """One status per billing unit of a run, with row and file counts.

    Rows without a subscriber form one unit per batch.  Counting is done in
    two aggregation levels (unit and file, then unit), both reduced
    map-side, so no unit is gathered whole.
    """
    remaining = ~F.col("file_rejected")
    per_file = frame.groupBy("batch", "subscriber_id", "source").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.first("file_rejected").alias("rejected"),
        F.max((remaining & ~F.col("file_no_kwh")).cast("int")).alias("has_kwh"),
        F.sum(F.when(F.col("kept"), 1).otherwise(0)).alias("n_lines"),
        F.sum(F.when(F.col("kept") & F.col("price").isNull(), 1).otherwise(0)).alias("n_unpriced"),
        F.sum(F.when(F.col("kept"), F.col("mwh"))).alias("sum_mwh"),
        F.sum(F.when(F.array_contains("issues", "hour_defaulted"), 1).otherwise(0)).alias("n_hd"),
        F.first("unit_shares_date", ignorenulls=True).alias("shares"),
        F.first("unit_bad", ignorenulls=True).alias("bad"),
    )
    unit = per_file.groupBy(*UNIT).agg(
        F.sum("n_rows").alias("n_rows"),
        F.count(F.lit(1)).alias("n_files"),
        F.sum(F.col("rejected").cast("int")).alias("n_files_rejected"),
        F.max("has_kwh").alias("has_kwh"),
        F.sum("n_lines").alias("n_lines"),
        F.sum("n_unpriced").alias("n_unpriced"),
        F.sum("sum_mwh").alias("sum_mwh"),
        F.sum("n_hd").alias("n_hour_defaulted"),
        F.bool_or(F.coalesce("shares", F.lit(False))).alias("shares"),
        F.bool_or(F.coalesce("bad", F.lit(False))).alias("bad"),
    )
    status = (
        F.when(F.col("subscriber_id").isNull(), "null_subscriber")
        .when(F.col("n_files_rejected") == F.col("n_files"), "missing_columns")
        .when(~F.col("shares"), "no_date_overlap")
        .when(F.col("bad"), "bad_number")
        .when(F.col("has_kwh") == 0, "no_consumption_column")
        .when(F.coalesce(F.col("sum_mwh"), F.lit(0)) == 0, "zero_consumption")
        .otherwise("ok")
    )
    return unit.select(
        "batch", "subscriber_id", status.alias("status"),
        F.col("n_rows").cast("bigint"), F.col("n_files").cast("bigint"),
        F.col("n_files_rejected").cast("bigint"),
        F.col("n_unpriced").cast("bigint"), F.col("n_hour_defaulted").cast("bigint"),
    )


def unpriced_hours(raw_readings: DataFrame, raw_prices: DataFrame,
                   price_set: str | None = None) -> DataFrame:
    """Hours whose readings found no price, with the energy left uncosted."""
    library = PR.price_library(raw_prices)
    hourly = PR.hourly_prices(library, price_set).withColumn("_row", F.lit(True))
    t = typed_readings(raw_readings).where(F.col("reading_date").isNotNull())
    j = attach_prices(t.select("reading_date", "hour", "kwh"), hourly)
    return (
        j.where(F.col("price").isNull())
        .groupBy("reading_date", "hour")
        .agg(
            F.count(F.lit(1)).alias("n_readings"),
            F.coalesce(F.sum("kwh"), F.lit(0)).cast("decimal(28,6)").alias("total_kwh"),
            F.bool_or(F.coalesce("_row", F.lit(False))).alias("_has_row"),
        )
        .select(
            "reading_date", "hour", "n_readings", "total_kwh",
            F.when(F.col("_has_row"), "null_price").otherwise("no_price_row").alias("reason"),
        )
    )


def system_hourly_load(raw_readings: DataFrame, raw_prices: DataFrame,
                       price_set: str | None = None) -> DataFrame:
    """All-subscriber load per date and hour, with its price and energy cost.

    Readings are reduced to one row per hour first (partial aggregation),
    and only then meet the price, so the join touches hours, not readings.
    """
    library = PR.price_library(raw_prices)
    hourly = PR.hourly_prices(library, price_set)
    t = typed_readings(raw_readings).where(F.col("reading_date").isNotNull())
    load = t.groupBy("reading_date", "hour").agg(
        F.coalesce(F.sum("kwh"), F.lit(0)).cast("decimal(28,6)").alias("total_kwh"),
        F.count_distinct("subscriber_id").alias("n_subscribers"),
    )
    return hourly_cost(load.join(hourly.drop("price_ok"), ["reading_date", "hour"], "left"))


def hourly_cost(load: DataFrame) -> DataFrame:
    """Add ``cost`` = total_kwh / 1000 x price, exactly, to an hourly load."""
    # decimal(25,9) MWh times decimal(12,4) price is an exact decimal(38,13).
    mwh = (F.col("total_kwh") * F.lit(0.001).cast("decimal(3,3)")).cast("decimal(25,9)")
    cost = (mwh * F.col("price")).cast("decimal(38,10)")
    return load.select(
        "reading_date", "hour", "total_kwh", "n_subscribers", "price", cost.alias("cost")
    )


# Reference SQL (DuckDB dialect) over the stored tables, for the default
# price set (first name in code-point order); tests compare the Spark jobs
# with these.  SETTLEMENT_FRAME_SQL is the shared building block.
_SET_PRICES_SQL = f"SELECT * FROM ({PRICE_LIBRARY_SQL}) WHERE price_set = {DEFAULT_SET_SQL}"

JOIN_HOURLY_PRICES_SQL = f"""
SELECT r.reading_id, r.reading_date, r.hour, l.price
FROM ({TYPED_READINGS_SQL}) r
LEFT JOIN ({_SET_PRICES_SQL}) l ON r.reading_date = l.reading_date AND r.hour = l.hour
"""

SPOT_LINE_COST_SQL = f"""
SELECT reading_id, mwh, CAST(round_even(mwh * price, 2) AS DECIMAL(18,2)) AS line_cost FROM (
  SELECT r.reading_id, CAST(r.kwh * 0.001 AS DECIMAL(22,9)) AS mwh, l.price
  FROM ({TYPED_READINGS_SQL}) r
  LEFT JOIN ({_SET_PRICES_SQL}) l ON r.reading_date = l.reading_date AND r.hour = l.hour
)
"""

SETTLEMENT_FRAME_SQL = f"""
WITH lib AS ({_SET_PRICES_SQL}),
pdates AS (SELECT DISTINCT reading_date FROM lib),
f AS (
  SELECT r.*,
    (count(reading_date) OVER w = 0)
      OR (NOT file_has_hour AND NOT coalesce(max(time_hour) OVER w > 0, false)) AS file_rejected,
    (count(kwh) OVER w = 0) AS file_no_kwh
  FROM ({TYPED_READINGS_SQL}) r
  WINDOW w AS (PARTITION BY batch, source)
),
j AS (
  SELECT f.*, l.price, l.price_ok, (pd.reading_date IS NOT NULL) AS on_price_date
  FROM f
  LEFT JOIN lib l ON f.reading_date = l.reading_date AND f.hour = l.hour
  LEFT JOIN pdates pd ON f.reading_date = pd.reading_date
),
flags AS (
  SELECT batch, subscriber_id, bool_or(on_price_date) AS unit_shares_date,
         bool_or(list_contains(issues, 'bad_number') OR coalesce(NOT price_ok, false)) AS unit_bad
  FROM j WHERE subscriber_id IS NOT NULL AND NOT file_rejected
  GROUP BY batch, subscriber_id
)
SELECT j.*, u.unit_shares_date, u.unit_bad,
  (j.subscriber_id IS NOT NULL AND NOT j.file_rejected AND coalesce(u.unit_shares_date, false)
   AND NOT coalesce(u.unit_bad, false) AND NOT j.file_no_kwh) AS kept,
  CAST(j.kwh * 0.001 AS DECIMAL(22,9)) AS mwh,
  CAST(round_even(CAST(j.kwh * 0.001 AS DECIMAL(22,9)) * j.price, 2) AS DECIMAL(18,2)) AS line_cost
FROM j LEFT JOIN flags u ON j.batch = u.batch AND j.subscriber_id = u.subscriber_id
"""

SETTLE_SPOT_SQL = f"""
SELECT reading_id, batch, source, row_no, subscriber_id, subscriber_name, reading_date, hour,
       kwh, price, mwh, line_cost
FROM ({SETTLEMENT_FRAME_SQL}) WHERE kept
"""

SUBSCRIBER_LINES_SQL = f"""
SELECT reading_id, batch, source, row_no, subscriber_id, reading_date, hour, kwh, price, mwh,
       line_cost
FROM ({SETTLE_SPOT_SQL}) s
WHERE subscriber_id = (SELECT min(subscriber_id) FROM ({SETTLE_SPOT_SQL}))
"""

RUN_AUDIT_SQL = f"""
SELECT batch, subscriber_id,
  CASE WHEN subscriber_id IS NULL THEN 'null_subscriber'
       WHEN count(DISTINCT CASE WHEN file_rejected THEN source END) = count(DISTINCT source)
         THEN 'missing_columns'
       WHEN NOT coalesce(bool_or(unit_shares_date), false) THEN 'no_date_overlap'
       WHEN coalesce(bool_or(unit_bad), false) THEN 'bad_number'
       WHEN count(CASE WHEN NOT file_rejected AND NOT file_no_kwh THEN 1 END) = 0 THEN 'no_consumption_column'
       WHEN coalesce(sum(CASE WHEN kept THEN mwh END), 0) = 0 THEN 'zero_consumption'
       ELSE 'ok' END AS status,
  count(*) AS n_rows, count(DISTINCT source) AS n_files,
  count(DISTINCT CASE WHEN file_rejected THEN source END) AS n_files_rejected,
  count(CASE WHEN kept AND price IS NULL THEN 1 END) AS n_unpriced,
  count(CASE WHEN list_contains(issues, 'hour_defaulted') THEN 1 END) AS n_hour_defaulted
FROM ({SETTLEMENT_FRAME_SQL})
GROUP BY batch, subscriber_id
"""

DATE_OVERLAP_GATE_SQL = f"""
SELECT batch, subscriber_id, count(*) AS n_rows, count(DISTINCT pd.reading_date) AS n_shared_dates,
       count(DISTINCT pd.reading_date) > 0 AS kept
FROM ({TYPED_READINGS_SQL}) r
LEFT JOIN (SELECT DISTINCT reading_date FROM ({_SET_PRICES_SQL})) pd USING (reading_date)
WHERE subscriber_id IS NOT NULL
GROUP BY batch, subscriber_id
"""

UNPRICED_HOURS_SQL = f"""
SELECT r.reading_date, r.hour, count(*) AS n_readings,
       CAST(coalesce(sum(r.kwh), 0) AS DECIMAL(28,6)) AS total_kwh,
       CASE WHEN bool_or(l.hour IS NOT NULL) THEN 'null_price' ELSE 'no_price_row' END AS reason
FROM ({TYPED_READINGS_SQL}) r
LEFT JOIN ({_SET_PRICES_SQL}) l ON r.reading_date = l.reading_date AND r.hour = l.hour
WHERE r.reading_date IS NOT NULL AND l.price IS NULL
GROUP BY r.reading_date, r.hour
"""

SYSTEM_HOURLY_LOAD_SQL = f"""
SELECT g.reading_date, g.hour, g.total_kwh, g.n_subscribers, l.price,
       CAST(CAST(g.total_kwh * 0.001 AS DECIMAL(25,9)) * l.price AS DECIMAL(38,10)) AS cost
FROM (
  SELECT reading_date, hour, CAST(coalesce(sum(kwh), 0) AS DECIMAL(28,6)) AS total_kwh,
         count(DISTINCT subscriber_id) AS n_subscribers
  FROM ({TYPED_READINGS_SQL}) WHERE reading_date IS NOT NULL GROUP BY reading_date, hour
) g LEFT JOIN ({_SET_PRICES_SQL}) l ON g.reading_date = l.reading_date AND g.hour = l.hour
"""
