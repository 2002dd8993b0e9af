"""Typing and validation of loaded meter readings.

Meter rows arrive as text exactly as typed into the source workbooks.  These
operators give them types (day-first dates, hours, comma-decimal kWh), flag
what could not be read, and set aside rows that cannot be billed cleanly.

Partitioning: the loaded table is clustered once by file ``(batch, source)``.
That single exchange serves both the removal of repeated rows (copies of a
reading share its file) and the file-level hour rule, which needs every row
of a file together.  Files are small (a month of hourly rows at most), so the
clustering cannot concentrate a hot subscriber in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltbill.functions import parsing as P
from voltbill.functions import sql_parsing as Q

READING_COLUMNS = [
    "reading_id", "batch", "source", "row_no", "subscriber_id",
    "subscriber_name", "reading_date", "hour", "kwh", "issues",
]

_RAW_COLUMNS = [
    "reading_id", "batch", "source", "row_no", "subscriber_id",
    "subscriber_name", "date_text", "hour_text", "kwh_text", "loaded_at",
]


def distinct_readings(raw: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per ``reading_id``; repeated loads of a reading are identical.

    Copies of a reading agree in every column, so they share a file; keeping
    the first row per ``(batch, source, reading_id)`` is the same as per id
    alone, and reuses the file clustering and its sort instead of shuffling
    a second time.
    """
    first = Window.partitionBy("batch", "source", "reading_id").orderBy("row_no")
    return (
        raw.select(*_RAW_COLUMNS, *extra)
        .repartition("batch", "source")
        .withColumn("_copy", F.row_number().over(first))
        .where(F.col("_copy") == 1)
        .drop("_copy")
    )


def parsed_texts(readings: DataFrame, kept: list[str]) -> DataFrame:
    """``kept`` columns and what the texts of each row say on their own.

    Texts are trimmed once and each is matched against its pattern once.
    ``text_hour`` is the hour that ``hour_text`` gives, ``time_hour`` the one written
    in the date; :func:`file_hour` chooses between them.
    """
    return readings.select(
        *kept,
        P.trim_space("date_text").alias("_dt"),
        P.trim_space("hour_text").alias("_ht"),
        P.trim_space("kwh_text").alias("_kt"),
    ).select(
        *kept,
        P.decimal_comma_trimmed(F.col("_kt")).alias("kwh"),
        (F.col("_kt").isNull() | (F.col("_kt") == "")).alias("kwh_blank"),
        P.date_key_trimmed(F.col("_dt")).alias("reading_date"),
        P.date_time_hour_trimmed(F.col("_dt")).alias("time_hour"),
        F.coalesce(P.numeric_hour_trimmed(F.col("_ht")), P.clock_hour_trimmed(F.col("_ht"))).alias("text_hour"),
    )


def file_hour(has_hour: Column) -> Column:
    """A reading's hour: that of its text if its file has any hour text, else that of its date."""
    return F.when(has_hour, F.coalesce("text_hour", F.lit(0))).otherwise(F.coalesce("time_hour", F.lit(0)))


def unreadable_number() -> Column:
    """Whether a consumption text is neither blank nor a number."""
    return ~F.col("kwh_blank") & F.col("kwh").isNull()


def typed_readings(raw: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Distinct readings with parsed values and the helper columns jobs need.

    Besides the columns of :func:`normalize_readings` this keeps the raw
    texts, ``loaded_at``, the hour written in the date (``time_hour``),
    whether the reading's file has any hour text (``file_has_hour``) and
    whether ``kwh_text`` was blank (``kwh_blank``).  ``extra`` names further columns
    of ``raw`` to carry along.

    The texts are parsed ahead of the file-level window: Spark moves the
    conditions that jobs set on them no further down than to that window, where it
    would otherwise parse every text again for each condition.
    """
    kept = [*_RAW_COLUMNS, *extra]
    file_w = Window.partitionBy("batch", "source")
    df = parsed_texts(distinct_readings(raw, extra), kept).withColumn(
        "file_has_hour", F.max(F.col("hour_text").isNotNull()).over(file_w)
    )
    issues = P.issue_list(
        bad_date=F.col("reading_date").isNull(),
        hour_defaulted=F.col("file_has_hour") & F.col("text_hour").isNull(),
        bad_number=unreadable_number(),
    )
    return df.select(
        *kept, "file_has_hour", "reading_date", file_hour(F.col("file_has_hour")).alias("hour"), "kwh",
        "time_hour", "kwh_blank", issues.alias("issues"),
    )


def normalize_readings(raw: DataFrame) -> DataFrame:
    """Typed readings: one row per reading with date, hour, kWh and issues."""
    return typed_readings(raw).select(*READING_COLUMNS)


def date_key_table(raw: DataFrame) -> DataFrame:
    """Every distinct date text with the calendar date it parses to."""
    return raw.select("date_text").distinct().select(
        "date_text", P.date_key("date_text").alias("reading_date")
    )


def hour_key_table(raw: DataFrame) -> DataFrame:
    """Every distinct hour text with its hour and whether it defaulted to 0."""
    return raw.select("hour_text").distinct().select(
        "hour_text",
        P.hour_key("hour_text").alias("hour"),
        P.hour_defaulted("hour_text").alias("defaulted"),
    )


def clean_decimal_comma(raw: DataFrame) -> DataFrame:
    """Consumption text read as a number, with status ok, blank or bad_number."""
    d = raw.select("reading_id", "kwh_text").dropDuplicates(["reading_id"])
    value = P.decimal_comma("kwh_text", 18, 6)
    status = (
        F.when(P.is_blank("kwh_text"), "blank")
        .when(value.isNull(), "bad_number")
        .otherwise("ok")
    )
    return d.select("reading_id", value.alias("value"), status.alias("status"))


def hour_from_timestamp(raw: DataFrame) -> DataFrame:
    """Files without an hour column, and whether their dates carry usable hours.

    A file whose dates all sit at midnight is a daily file: billing it at the
    midnight price would be wrong, so it is not accepted.
    """
    t = typed_readings(raw).where(~F.col("file_has_hour"))
    parsed_hour = F.when(
        F.col("reading_date").isNotNull(), F.coalesce("time_hour", F.lit(0))
    )
    return (
        t.groupBy("batch", "source")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.max(parsed_hour).alias("max_hour"))
        .select(
            "batch", "source", "n_rows", "max_hour",
            F.coalesce(F.col("max_hour") > 0, F.lit(False)).alias("accepted"),
        )
    )


def quarantine_reasons(typed: DataFrame) -> DataFrame:
    """Add ``reasons``: every reason a typed reading cannot be billed cleanly."""
    def has(label: str):
        return F.array_contains("issues", label)

    reasons = P.issue_list(
        bad_date=has("bad_date"),
        hour_defaulted=has("hour_defaulted"),
        bad_number=has("bad_number"),
        null_subscriber=F.col("subscriber_id").isNull(),
        missing_kwh=F.col("kwh_blank"),
        hour_out_of_range=~F.col("hour").between(0, 23),
        negative_kwh=F.coalesce(F.col("kwh") < 0, F.lit(False)),
    )
    return typed.withColumn("reasons", reasons)


def reading_quarantine(raw: DataFrame) -> DataFrame:
    """Readings with at least one reason, and the sorted reasons."""
    q = quarantine_reasons(typed_readings(raw))
    return q.where(F.size("reasons") > 0).select(
        "reading_id", "batch", "source", "row_no", "reasons"
    )


def split_quarantine(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split readings with reasons into (clean rows, quarantined rows with reasons)."""
    clean = checked.where(F.size("reasons") == 0).select(*READING_COLUMNS)
    bad = checked.where(F.size("reasons") > 0).select(
        "reading_id", "batch", "source", "row_no", "reasons"
    )
    return clean, bad



# Reference SQL (DuckDB dialect) stating the same results over the stored
# tables, registered as views under their table names.  Tests compare the
# Spark jobs with these.  TYPED_READINGS_SQL is the shared building block.
TYPED_READINGS_SQL = f"""
WITH dr AS (
  SELECT DISTINCT ON (reading_id) reading_id, batch, source, row_no, subscriber_id,
         subscriber_name, date_text, hour_text, kwh_text, loaded_at
  FROM meter_readings
), t AS (
  SELECT *,
    bool_or(hour_text IS NOT NULL) OVER (PARTITION BY batch, source) AS file_has_hour,
    {Q.date_key("date_text")} AS reading_date,
    {Q.date_time_hour("date_text")} AS time_hour,
    {Q.numeric_hour("hour_text")} AS num_hour,
    {Q.clock_hour("hour_text")} AS clock_hour,
    {Q.decimal_comma("kwh_text", 18, 6)} AS kwh,
    {Q.is_blank("kwh_text")} AS kwh_blank
  FROM dr
), q AS (
  SELECT *,
    CASE WHEN file_has_hour THEN coalesce(num_hour, clock_hour, 0)
         ELSE coalesce(time_hour, 0) END AS hour,
    (file_has_hour AND num_hour IS NULL AND clock_hour IS NULL) AS hour_defaulted_flag,
    (NOT kwh_blank AND kwh IS NULL) AS bad_number_flag
  FROM t
)
SELECT *,
  {Q.issue_list(bad_date="reading_date IS NULL", bad_number="bad_number_flag",
                hour_defaulted="hour_defaulted_flag")} AS issues
FROM q
"""

NORMALIZE_READINGS_SQL = f"""
SELECT reading_id, batch, source, row_no, subscriber_id, subscriber_name,
       reading_date, hour, kwh, issues
FROM ({TYPED_READINGS_SQL})
"""

DATE_KEY_SQL = f"""
SELECT date_text, {Q.date_key("date_text")} AS reading_date
FROM (SELECT DISTINCT date_text FROM meter_readings)
"""

HOUR_KEY_SQL = f"""
SELECT hour_text,
  coalesce({Q.numeric_hour("hour_text")}, {Q.clock_hour("hour_text")}, 0) AS hour,
  ({Q.numeric_hour("hour_text")} IS NULL AND {Q.clock_hour("hour_text")} IS NULL) AS defaulted
FROM (SELECT DISTINCT hour_text FROM meter_readings)
"""

CLEAN_DECIMAL_COMMA_SQL = f"""
SELECT reading_id, kwh AS value,
  CASE WHEN kwh_blank THEN 'blank' WHEN kwh IS NULL THEN 'bad_number' ELSE 'ok' END AS status
FROM ({TYPED_READINGS_SQL})
"""

HOUR_FROM_TIMESTAMP_SQL = f"""
SELECT batch, source, count(*) AS n_rows,
  max(CASE WHEN reading_date IS NOT NULL THEN coalesce(time_hour, 0) END) AS max_hour,
  coalesce(max(CASE WHEN reading_date IS NOT NULL THEN coalesce(time_hour, 0) END) > 0,
           false) AS accepted
FROM ({TYPED_READINGS_SQL})
WHERE NOT file_has_hour
GROUP BY batch, source
"""

READING_QUARANTINE_SQL = f"""
SELECT reading_id, batch, source, row_no, reasons FROM (
  SELECT *, {Q.issue_list(
      bad_date="list_contains(issues, 'bad_date')",
      hour_defaulted="list_contains(issues, 'hour_defaulted')",
      bad_number="list_contains(issues, 'bad_number')",
      null_subscriber="subscriber_id IS NULL",
      missing_kwh="kwh_blank",
      hour_out_of_range="hour NOT BETWEEN 0 AND 23",
      negative_kwh="kwh < 0")} AS reasons
  FROM ({TYPED_READINGS_SQL})
) WHERE len(reasons) > 0
"""
