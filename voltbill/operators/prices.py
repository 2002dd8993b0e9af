"""Hourly market prices: typing, the price library, and price-set reports.

A price set holds at most one price per date and hour, so even years of
history stay in the tens of thousands of rows.  Jobs that join readings to
one price set broadcast it after checking that bound
(:func:`voltbill.session.bounded_broadcast`); the meter readings are never
shuffled for a price lookup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltbill.functions import parsing as P
from voltbill.functions import sql_parsing as Q
from voltbill.session import bounded_broadcast

# One price set covers at most 24 rows per day; this bound allows more than a
# century of hourly prices and still broadcasts in a few megabytes.
MAX_PRICE_SET_ROWS = 1_000_000

LIBRARY_COLUMNS = [
    "price_set", "reading_date", "hour", "price", "price_ok", "n_rows",
    "import_id", "row_no",
]


def normalize_prices(raw: DataFrame) -> DataFrame:
    """Type every imported price row and flag what could not be read."""
    price = P.decimal_comma("price_text", 12, 4)
    df = raw.select(
        "price_row_id", "import_id", "price_set", "imported_at", "row_no",
        P.date_key("date_text").alias("reading_date"),
        P.hour_key("hour_text").alias("hour"),
        price.alias("price"),
        P.hour_defaulted("hour_text").alias("_hd"),
        P.bad_number("price_text", price).alias("_bad"),
    )
    issues = P.issue_list(
        bad_date=F.col("reading_date").isNull(),
        hour_defaulted=F.col("_hd"),
        bad_number=F.col("_bad"),
    )
    return df.withColumn("issues", issues).drop("_hd", "_bad")


def latest_imports(typed: DataFrame) -> DataFrame:
    """The current import of each price set: latest time, then greatest id."""
    return typed.groupBy("price_set").agg(
        F.max_by("import_id", F.struct("imported_at", "import_id")).alias("import_id"),
        F.max_by("imported_at", F.struct("imported_at", "import_id")).alias("imported_at"),
        F.countDistinct("import_id").alias("n_imports"),
    )


def dedupe_prices(typed: DataFrame) -> DataFrame:
    """Per import, the first row (smallest row_no) of each date and hour."""
    first = F.min_by(F.struct("price", "row_no", "issues"), "row_no")
    # An import belongs to one price set; grouping by the set as well lets a
    # filter on the set pass the aggregate and reach the scan.
    return (
        typed.where(F.col("reading_date").isNotNull())
        .groupBy("import_id", "price_set", "reading_date", "hour")
        .agg(first.alias("f"), F.count(F.lit(1)).alias("n_rows"))
        .select(
            "import_id", "price_set", "reading_date",
            "hour", F.col("f.price").alias("price"), F.col("f.row_no").alias("row_no"),
            "n_rows",
            (~F.array_contains("f.issues", "bad_number")).alias("price_ok"),
        )
    )


def price_library(raw: DataFrame) -> DataFrame:
    """The price library: each set's latest import, one row per date and hour.

    A later import of a set name replaces the earlier one completely; names
    that differ in case or spacing are different sets.
    """
    typed = normalize_prices(raw)
    current = latest_imports(typed).select("price_set", "import_id")
    kept = typed.join(current, ["price_set", "import_id"], "left_semi")
    return dedupe_prices(kept).select(*LIBRARY_COLUMNS)


def default_set_name(library: DataFrame) -> DataFrame:
    """One-row frame naming the first set in code-point order."""
    return library.agg(F.min("price_set").alias("price_set"))


def newest_set_name(raw: DataFrame) -> str | None:
    """The set that the newest import belongs to; the greatest import id breaks ties."""
    newest = raw.orderBy(F.desc("imported_at"), F.desc("import_id")).select("price_set").first()
    return newest and newest[0]


def newest_set_names(raw: DataFrame, count: int) -> list[str]:
    """The ``count`` sets that were imported last, the newest first."""
    latest = raw.groupBy("price_set").agg(F.max(F.struct("imported_at", "import_id")).alias("latest"))
    return [row[0] for row in latest.orderBy(F.desc("latest")).limit(count).collect()]


def select_price_set(library: DataFrame, name: str | None = None) -> DataFrame:
    """Rows of one set: by exact name, or the first set when no name is given."""
    if name is not None:
        return library.where(F.col("price_set") == F.lit(name))
    return library.join(F.broadcast(default_set_name(library)), "price_set", "left_semi")


def hourly_prices(library: DataFrame, name: str | None = None) -> DataFrame:
    """Prices of one set keyed by date and hour, ready to broadcast-join.

    The set's size is checked first; only a set within the bound is
    broadcast, otherwise the join falls back to a shuffle.
    """
    p = select_price_set(library, name).select(
        "reading_date", "hour", "price", "price_ok"
    )
    return bounded_broadcast(p, MAX_PRICE_SET_ROWS)


def daily_price_maps(library: DataFrame, name: str | None = None) -> DataFrame:
    """One set's prices as one row per date: ``hour -> (price, price_ok)``.

    A date has at most 24 entries (one per hour), so the frame is bounded by
    the set's calendar span; it is size-checked and broadcast, and one join
    on the date gives both the hour's price and whether the date is priced.
    """
    p = select_price_set(library, name).groupBy("reading_date").agg(
        F.map_from_entries(
            F.collect_list(F.struct("hour", F.struct("price", "price_ok")))
        ).alias("hour_prices")
    )
    return bounded_broadcast(p, MAX_PRICE_SET_ROWS)


def price_dates(library: DataFrame, name: str | None = None) -> DataFrame:
    """Distinct dates of one price set, any hour."""
    d = select_price_set(library, name).select("reading_date").distinct()
    return bounded_broadcast(d, MAX_PRICE_SET_ROWS)


def price_library_list(raw: DataFrame) -> DataFrame:
    """Every set name with its current import, import count and coverage."""
    typed = normalize_prices(raw)
    lib = price_library(raw)
    coverage = lib.groupBy("price_set").agg(
        F.count(F.lit(1)).alias("n_hours"),
        F.min("reading_date").alias("first_date"),
        F.max("reading_date").alias("last_date"),
    )
    return (
        latest_imports(typed)
        .join(coverage, "price_set", "left")
        .select(
            "price_set", "import_id", "imported_at", "n_imports",
            F.coalesce("n_hours", F.lit(0)).cast("bigint").alias("n_hours"),
            "first_date", "last_date",
        )
    )


def complete_price_days(library: DataFrame) -> DataFrame:
    """Per set and date, the priced hours 0-23 and whether all 24 are there."""
    priced = F.when(
        F.col("price").isNotNull() & F.col("hour").between(0, 23), F.col("hour")
    )
    return (
        library.groupBy("price_set", "reading_date")
        .agg(F.count_distinct(priced).cast("int").alias("n_priced_hours"))
        .withColumn("complete", F.col("n_priced_hours") == 24)
    )


def band_means(df: DataFrame, keys: list[str]) -> DataFrame:
    """Plain means of ``price`` over the day, peak and night bands, to 2 places.

    Bands: day 06-16, peak 17-21, night 00-05 and 22-23 of the same date.
    """
    h = F.col("hour")

    def mean_of(cond):
        return F.bround(F.avg(F.when(cond, F.col("price").cast("decimal(12,4)"))), 2).cast(
            "decimal(12,2)"
        )

    return df.groupBy(*keys).agg(
        mean_of(h.between(6, 16)).alias("day_avg"),
        mean_of(h.between(17, 21)).alias("peak_avg"),
        mean_of(h.between(0, 5) | h.between(22, 23)).alias("night_avg"),
    )


def library_band_averages(library: DataFrame) -> DataFrame:
    """Day, peak and night means of every complete day of every set."""
    complete = complete_price_days(library).where("complete").select(
        "price_set", "reading_date"
    )
    rows = library.where(F.col("price").isNotNull() & F.col("hour").between(0, 23))
    return band_means(
        rows.join(complete, ["price_set", "reading_date"], "left_semi"),
        ["price_set", "reading_date"],
    )


def price_gaps(library: DataFrame) -> DataFrame:
    """Hours in each set's date range with no row or a NULL price.

    The hour grid is generated per set from its first to last date, so its
    size follows the calendar span of each set, not the data volume.
    """
    span = library.groupBy("price_set").agg(
        F.min("reading_date").alias("d0"), F.max("reading_date").alias("d1")
    )
    grid = span.select(
        "price_set",
        F.explode(F.sequence("d0", "d1")).alias("reading_date"),
    ).select("price_set", "reading_date", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    have = library.select(
        "price_set", "reading_date", "hour", "price", F.lit(True).alias("_row")
    )
    return (
        grid.join(have, ["price_set", "reading_date", "hour"], "left")
        .where(F.col("price").isNull())
        .select(
            "price_set", "reading_date", "hour",
            F.when(F.col("_row"), "null_price").otherwise("missing").alias("reason"),
        )
    )


def duplicate_prices(typed: DataFrame) -> DataFrame:
    """Date and hour pairs given more than once in one import."""
    return (
        typed.where(F.col("reading_date").isNotNull())
        .groupBy("import_id", "reading_date", "hour")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("price").alias("n_distinct_prices"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            F.min_by("price", "row_no").alias("kept_price"),
        )
        .where(F.col("n_rows") >= 2)
    )


def daily_price_stats(library: DataFrame) -> DataFrame:
    """Per set and date: priced hours, minimum, maximum and mean price."""
    rows = library.where(F.col("price").isNotNull())
    return rows.groupBy("price_set", "reading_date").agg(
        F.count(F.lit(1)).cast("int").alias("n_hours"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.bround(F.avg("price"), 2).cast("decimal(12,2)").alias("mean_price"),
    )


def price_set_comparison(library: DataFrame, set_a: str, set_b: str) -> DataFrame:
    """Two sets side by side per date and hour, with the difference B - A."""
    a = library.where(F.col("price_set") == set_a).select(
        "reading_date", "hour", F.col("price").alias("price_a"), F.lit(True).alias("_a")
    )
    b = library.where(F.col("price_set") == set_b).select(
        "reading_date", "hour", F.col("price").alias("price_b"), F.lit(True).alias("_b")
    )
    j = a.join(b, ["reading_date", "hour"], "full_outer")
    status = (
        F.when(F.col("_a") & F.col("_b"), "both")
        .when(F.col("_a"), "only_a")
        .otherwise("only_b")
    )
    return j.select(
        "reading_date", "hour", "price_a", "price_b",
        (F.col("price_b") - F.col("price_a")).cast("decimal(13,4)").alias("difference"),
        status.alias("status"),
    )


def approx_price_quantiles(library: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """10th, 50th and 90th percentile price per set, from a mergeable sketch.

    ``percentile_approx`` keeps a bounded summary per partition and merges
    them, so no set is ever gathered into one place; ``accuracy`` 10,000
    bounds the rank error to 1/10,000 of the set's size.
    """
    rows = library.where(F.col("price").isNotNull())
    q = F.percentile_approx("price", [0.1, 0.5, 0.9], accuracy)
    return rows.groupBy("price_set").agg(
        F.count(F.lit(1)).alias("n_prices"), q.alias("q")
    ).select(
        "price_set", "n_prices",
        F.col("q")[0].cast("decimal(12,4)").alias("p10"),
        F.col("q")[1].cast("decimal(12,4)").alias("p50"),
        F.col("q")[2].cast("decimal(12,4)").alias("p90"),
    )


# Reference SQL (DuckDB dialect) over the stored tables; tests compare the
# Spark jobs with these.  PRICE_LIBRARY_SQL is the shared building block and
# DEFAULT_SET_SQL names the first set in code-point order.
NORMALIZE_PRICES_SQL = f"""
SELECT price_row_id, import_id, price_set, imported_at, row_no, reading_date, hour, price,
  {Q.issue_list(bad_date="reading_date IS NULL", hour_defaulted="hour_defaulted_flag",
                bad_number="bad_number_flag")} AS issues
FROM (
  SELECT *,
    {Q.date_key("date_text")} AS reading_date,
    {Q.hour_key("hour_text")} AS hour,
    {Q.decimal_comma("price_text", 12, 4)} AS price,
    {Q.hour_defaulted("hour_text")} AS hour_defaulted_flag,
    (NOT {Q.is_blank("price_text")} AND {Q.decimal_comma("price_text", 12, 4)} IS NULL) AS bad_number_flag
  FROM price_rows
)
"""

DEDUPE_PRICES_SQL = f"""
SELECT import_id, price_set, reading_date, hour, price, row_no, n_rows,
       NOT list_contains(issues, 'bad_number') AS price_ok
FROM (
  SELECT *, row_number() OVER (PARTITION BY import_id, reading_date, hour ORDER BY row_no) AS rn,
         count(*) OVER (PARTITION BY import_id, reading_date, hour) AS n_rows
  FROM ({NORMALIZE_PRICES_SQL})
  WHERE reading_date IS NOT NULL
) WHERE rn = 1
"""

PRICE_LIBRARY_SQL = f"""
SELECT price_set, reading_date, hour, price, price_ok, n_rows, import_id, row_no
FROM ({DEDUPE_PRICES_SQL}) d
WHERE import_id IN (
  SELECT import_id FROM (
    SELECT price_set, import_id, row_number() OVER (
      PARTITION BY price_set ORDER BY imported_at DESC, import_id DESC) AS rn
    FROM (SELECT DISTINCT price_set, import_id, imported_at FROM price_rows)
  ) WHERE rn = 1
)
"""

DEFAULT_SET_SQL = "(SELECT min(price_set) FROM price_rows)"


def newest_set_sql(sql: str, rank: int = 1) -> str:
    """``sql`` for the price set of the newest import, or of a later rank, in place of the default set."""
    latest = "SELECT price_set, max((imported_at, import_id)) AS latest FROM price_rows GROUP BY price_set"
    chosen = f"(SELECT price_set FROM ({latest}) ORDER BY latest DESC LIMIT 1 OFFSET {rank - 1})"
    return sql.replace(DEFAULT_SET_SQL, chosen)


PRICE_LIBRARY_SELECT_SQL = f"""
SELECT price_set, reading_date, hour, price, price_ok FROM ({PRICE_LIBRARY_SQL})
WHERE price_set = {DEFAULT_SET_SQL}
"""

PRICE_LIBRARY_LIST_SQL = f"""
WITH imports AS (
  SELECT price_set, import_id, imported_at,
         row_number() OVER (PARTITION BY price_set ORDER BY imported_at DESC, import_id DESC) AS rn,
         count(*) OVER (PARTITION BY price_set) AS n_imports
  FROM (SELECT DISTINCT price_set, import_id, imported_at FROM price_rows)
), cov AS (
  SELECT price_set, count(*) AS n_hours, min(reading_date) AS first_date,
         max(reading_date) AS last_date
  FROM ({PRICE_LIBRARY_SQL}) GROUP BY price_set
)
SELECT i.price_set, i.import_id, i.imported_at, i.n_imports,
       coalesce(c.n_hours, 0) AS n_hours, c.first_date, c.last_date
FROM imports i LEFT JOIN cov c USING (price_set) WHERE i.rn = 1
"""

COMPLETE_PRICE_DAYS_SQL = f"""
SELECT price_set, reading_date,
  CAST(count(DISTINCT CASE WHEN price IS NOT NULL AND hour BETWEEN 0 AND 23 THEN hour END) AS INTEGER)
    AS n_priced_hours,
  count(DISTINCT CASE WHEN price IS NOT NULL AND hour BETWEEN 0 AND 23 THEN hour END) = 24 AS complete
FROM ({PRICE_LIBRARY_SQL}) GROUP BY price_set, reading_date
"""

LIBRARY_BAND_AVERAGES_SQL = f"""
SELECT l.price_set, l.reading_date,
  CAST({Q.mean_to_cents("CASE WHEN hour BETWEEN 6 AND 16 THEN price END", 4)} AS DECIMAL(12,2))
    AS day_avg,
  CAST({Q.mean_to_cents("CASE WHEN hour BETWEEN 17 AND 21 THEN price END", 4)} AS DECIMAL(12,2))
    AS peak_avg,
  CAST({Q.mean_to_cents("CASE WHEN hour BETWEEN 0 AND 5 OR hour BETWEEN 22 AND 23 THEN price END", 4)}
       AS DECIMAL(12,2)) AS night_avg
FROM ({PRICE_LIBRARY_SQL}) l
JOIN ({COMPLETE_PRICE_DAYS_SQL}) c USING (price_set, reading_date)
WHERE c.complete AND l.price IS NOT NULL AND l.hour BETWEEN 0 AND 23
GROUP BY l.price_set, l.reading_date
"""

PRICE_GAPS_SQL = f"""
WITH lib AS ({PRICE_LIBRARY_SQL}),
span AS (SELECT price_set, min(reading_date) AS d0, max(reading_date) AS d1 FROM lib GROUP BY price_set),
grid AS (
  SELECT price_set, CAST(d AS DATE) AS reading_date, h AS hour
  FROM span, generate_series(d0, d1, INTERVAL 1 DAY) AS g(d), generate_series(0, 23) AS hh(h)
)
SELECT g.price_set, g.reading_date, g.hour,
       CASE WHEN l.price_set IS NULL THEN 'missing' ELSE 'null_price' END AS reason
FROM grid g LEFT JOIN lib l USING (price_set, reading_date, hour)
WHERE l.price IS NULL
"""

DUPLICATE_PRICES_SQL = f"""
SELECT import_id, reading_date, hour, count(*) AS n_rows, count(DISTINCT price) AS n_distinct_prices,
       min(price) AS min_price, max(price) AS max_price,
       first(price ORDER BY row_no) AS kept_price
FROM ({NORMALIZE_PRICES_SQL})
WHERE reading_date IS NOT NULL
GROUP BY import_id, reading_date, hour HAVING count(*) >= 2
"""

DAILY_PRICE_STATS_SQL = f"""
SELECT price_set, reading_date, CAST(count(*) AS INTEGER) AS n_hours, min(price) AS min_price,
       max(price) AS max_price, CAST({Q.mean_to_cents("price", 4)} AS DECIMAL(12,2)) AS mean_price
FROM ({PRICE_LIBRARY_SQL}) WHERE price IS NOT NULL GROUP BY price_set, reading_date
"""

PRICE_SET_COMPARISON_SQL = f"""
WITH names AS (SELECT DISTINCT price_set FROM price_rows ORDER BY price_set LIMIT 2),
ab AS (SELECT min(price_set) AS a, max(price_set) AS b FROM names),
lib AS ({PRICE_LIBRARY_SQL}),
a AS (SELECT reading_date, hour, price FROM lib WHERE price_set = (SELECT a FROM ab)),
b AS (SELECT reading_date, hour, price FROM lib WHERE price_set = (SELECT b FROM ab))
SELECT coalesce(a.reading_date, b.reading_date) AS reading_date, coalesce(a.hour, b.hour) AS hour,
       a.price AS price_a, b.price AS price_b, b.price - a.price AS difference,
       CASE WHEN a.hour IS NOT NULL AND b.hour IS NOT NULL THEN 'both'
            WHEN a.hour IS NOT NULL THEN 'only_a' ELSE 'only_b' END AS status
FROM a FULL OUTER JOIN b ON a.reading_date = b.reading_date AND a.hour = b.hour
"""
