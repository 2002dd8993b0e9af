"""Ready-to-run jobs: each takes a session and the folder holding the tables.

Every job reads the stored tables it needs from ``data_dir`` (one Parquet
dataset per table) and returns a lazy DataFrame; nothing is collected.
Parameters that a user would choose (price set, levy, subscriber, ...) are
keyword arguments with the documented defaults.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltbill.operators import analytics as AN
from voltbill.operators import bill_changes as BC
from voltbill.operators import billing as B
from voltbill.operators import corrections as C
from voltbill.operators import daily_meters as DM
from voltbill.operators import deliveries as DL
from voltbill.operators import gaps as G
from voltbill.operators import market as M
from voltbill.operators import offers as OF
from voltbill.operators import prices as PR
from voltbill.operators import readings as R
from voltbill.operators import reports as RP
from voltbill.operators import settlement as S
from voltbill.operators import sheets as SH
from voltbill.operators import tariffs as T
from voltbill.plans import maintenance as MT
from voltbill.plans import settlement_run as SR
from voltbill.plans import splitting as SP
from voltbill.session import fresh_path, stage
from voltbill.sources import workbooks as WB
from voltbill.sources.batch_store import BatchStore
from voltbill.sources import tables as TB
from voltbill.streaming import incremental as ST


# ---------------------------------------------------------------- readings

def normalize_readings(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Store typed meter readings with their issues, by batch; the stored readings.

    The table lies in ``root``, by default a new folder under the session's
    work root; loading a batch again replaces its earlier rows.
    """
    root = root or fresh_path(spark, "typed-readings")
    return MT.write_typed_readings(TB.meter_readings(spark, data_dir), root).select(*R.READING_COLUMNS)


def date_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct meter date text and the date it parses to."""
    return R.date_key_table(TB.meter_readings(spark, data_dir))


def hour_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct meter hour text and its hour."""
    return R.hour_key_table(TB.meter_readings(spark, data_dir))


def clean_decimal_comma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consumption text of every reading read as a number."""
    return R.clean_decimal_comma(TB.meter_readings(spark, data_dir))


def hour_from_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files without hour column and whether their dates give hours."""
    return R.hour_from_timestamp(TB.meter_readings(spark, data_dir))


def reading_quarantine(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Store clean and quarantined readings apart; those in quarantine, with reasons.

    The tables lie in ``root``, by default a new folder under the session's
    work root.
    """
    root = root or fresh_path(spark, "reading-quarantine")
    _, bad = MT.write_quarantine(TB.meter_readings(spark, data_dir), root)
    return bad.select("reading_id", "batch", "source", "row_no", "reasons")


# ------------------------------------------------------------------ prices

def normalize_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed price rows of every import."""
    return PR.normalize_prices(TB.price_rows(spark, data_dir))


def price_library_import(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Import all price workbooks into the stored library; the library afterwards.

    The library lies in ``root``, by default a new folder under the session's
    work root; importing a set again replaces that set only.
    """
    root = root or fresh_path(spark, "price-library")
    return MT.import_price_library(TB.price_rows(spark, data_dir), root).select(*PR.LIBRARY_COLUMNS)


def dedupe_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """First row of each date and hour within every import."""
    typed = PR.normalize_prices(TB.price_rows(spark, data_dir))
    return PR.dedupe_prices(typed).select(
        "import_id", "price_set", "reading_date", "hour", "price", "row_no", "n_rows"
    )


def price_library_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price sets with current import and coverage."""
    return PR.price_library_list(TB.price_rows(spark, data_dir))


def price_library_select(spark: SparkSession, data_dir: str, name: str | None = None) -> DataFrame:
    """One price set of the library; the first by name when none is given."""
    lib = PR.price_library(TB.price_rows(spark, data_dir))
    return PR.select_price_set(lib, name).select(
        "price_set", "reading_date", "hour", "price", "price_ok"
    )


def complete_price_set(spark: SparkSession, data_dir: str, price_set: str | None = None,
                       root: str | None = None) -> DataFrame:
    """Store a price set with gaps filled from market responses; its hours and their origin.

    The set defaults to that of the newest import.
    """
    raw_prices = TB.price_rows(spark, data_dir)
    return MT.complete_price_set(
        raw_prices, TB.price_payloads(spark, data_dir), root or fresh_path(spark, "completed-prices"),
        price_set or PR.newest_set_name(raw_prices),
    )


def complete_price_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days of each set and whether all 24 hours are priced."""
    return PR.complete_price_days(PR.price_library(TB.price_rows(spark, data_dir)))


def library_band_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Band averages of every complete day of every set."""
    return PR.library_band_averages(PR.price_library(TB.price_rows(spark, data_dir)))


def price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpriced hours inside each set's date range."""
    return PR.price_gaps(PR.price_library(TB.price_rows(spark, data_dir)))


def duplicate_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours priced more than once in one import."""
    return PR.duplicate_prices(PR.normalize_prices(TB.price_rows(spark, data_dir)))


def daily_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily minimum, maximum and mean price per set."""
    return PR.daily_price_stats(PR.price_library(TB.price_rows(spark, data_dir)))


def price_set_comparison(spark: SparkSession, data_dir: str,
                         set_a: str | None = None, set_b: str | None = None) -> DataFrame:
    """Two sets compared hour by hour; by default the first two set names."""
    raw = TB.price_rows(spark, data_dir)
    lib = PR.price_library(raw)
    if set_a is None or set_b is None:
        names = [r[0] for r in raw.select("price_set").distinct().orderBy("price_set").limit(2).collect()]
        names += names[-1:] * (2 - len(names))
        set_a = set_a if set_a is not None else names[0]
        set_b = set_b if set_b is not None else names[1]
    return PR.price_set_comparison(lib, set_a, set_b)


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile price per set."""
    return PR.approx_price_quantiles(PR.price_library(TB.price_rows(spark, data_dir)))


# -------------------------------------------------------------- settlement

def join_hourly_prices(spark: SparkSession, data_dir: str, price_set: str | None = None) -> DataFrame:
    """Every reading with its hour's price."""
    return S.join_hourly_prices(
        TB.meter_readings(spark, data_dir), TB.price_rows(spark, data_dir), price_set
    )


def spot_line_cost(spark: SparkSession, data_dir: str, price_set: str | None = None) -> DataFrame:
    """Energy in MWh and market cost of every reading."""
    hourly = PR.hourly_prices(PR.price_library(TB.price_rows(spark, data_dir)), price_set)
    r = R.typed_readings(TB.meter_readings(spark, data_dir)).select(
        "reading_id", "reading_date", "hour", "kwh"
    )
    return S.spot_line_cost(S.attach_prices(r, hourly)).select("reading_id", "mwh", "line_cost")


def date_overlap_gate(spark: SparkSession, data_dir: str, price_set: str | None = None) -> DataFrame:
    """Which units share a date with the price set."""
    return S.date_overlap_gate(
        TB.meter_readings(spark, data_dir), TB.price_rows(spark, data_dir), price_set
    )


def settlement_frame(spark: SparkSession, data_dir: str, price_set: str | None = None) -> DataFrame:
    return S.settlement_frame(
        TB.meter_readings(spark, data_dir), TB.price_rows(spark, data_dir), price_set
    )


def costed_lines(spark: SparkSession, data_dir: str, price_set: str | None = None) -> DataFrame:
    """Costed lines of a settlement run, not stored."""
    return S.costed_lines(settlement_frame(spark, data_dir, price_set))


def settle_spot(spark: SparkSession, data_dir: str, price_set: str | None = None,
                out_root: str | None = None) -> DataFrame:
    """Store the costed lines of every batch and the run's audit; the stored lines.

    They lie in ``out_root``, by default a new folder under the session's work root.
    """
    out_root = out_root or fresh_path(spark, "settle-spot")
    SR.store_settlement(settlement_frame(spark, data_dir, price_set), out_root)
    return SR.read_costed_lines(spark, out_root).select(*S.LINE_COLUMNS)


def run_audit(spark: SparkSession, data_dir: str, price_set: str | None = None) -> DataFrame:
    """Status and counts of every billing unit of a settlement run."""
    return S.run_audit(settlement_frame(spark, data_dir, price_set))


def unpriced_hours(spark: SparkSession, data_dir: str, price_set: str | None = None) -> DataFrame:
    """Hours whose readings found no price."""
    return S.unpriced_hours(
        TB.meter_readings(spark, data_dir), TB.price_rows(spark, data_dir), price_set
    )


def system_hourly_load(spark: SparkSession, data_dir: str, price_set: str | None = None) -> DataFrame:
    """All-subscriber hourly load with price and cost."""
    return S.system_hourly_load(
        TB.meter_readings(spark, data_dir), TB.price_rows(spark, data_dir), price_set
    )


def subscriber_lines(spark: SparkSession, data_dir: str, subscriber_id: str | None = None,
                     price_set: str | None = None) -> DataFrame:
    """One subscriber's costed lines; by default the first subscriber id."""
    lines = costed_lines(spark, data_dir, price_set)
    if subscriber_id is not None:
        picked = lines.where(F.col("subscriber_id") == F.lit(subscriber_id))
    else:
        first = lines.agg(F.min("subscriber_id").alias("subscriber_id"))
        picked = lines.join(F.broadcast(first), "subscriber_id", "left_semi")
    return picked.select(
        "reading_id", "batch", "source", "row_no", "subscriber_id", "reading_date",
        "hour", "kwh", "price", "mwh", "line_cost",
    )


# ----------------------------------------------------------------- billing

def subscriber_totals(spark: SparkSession, data_dir: str, price_set: str | None = None) -> DataFrame:
    """Exact energy and cost sums per unit."""
    return B.subscriber_totals(costed_lines(spark, data_dir, price_set))


def subscriber_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bill name of each unit."""
    return B.subscriber_identity(R.distinct_readings(TB.meter_readings(spark, data_dir)))


def subscriber_bills(spark: SparkSession, data_dir: str, price_set: str | None = None,
                     levy=B.DEFAULT_LEVY, margin=B.DEFAULT_MARGIN, out_root: str | None = None) -> DataFrame:
    """Store supply bills per unit plus a total row per batch; the stored bills.

    They lie in ``out_root``, by default a new folder under the session's work root.
    """
    out_root = out_root or fresh_path(spark, "subscriber-bills")
    bills = B.subscriber_bills(costed_lines(spark, data_dir, price_set), levy, margin)
    return SR.store_bills(bills, TB.meter_readings(spark, data_dir).select("batch").distinct(), out_root)


def grand_total(spark: SparkSession, data_dir: str, price_set: str | None = None) -> DataFrame:
    """Per batch totals of the rounded bills."""
    return B.grand_total(costed_lines(spark, data_dir, price_set))


def bills_under_plans(spark: SparkSession, data_dir: str, price_set: str | None = None) -> DataFrame:
    """Every unit billed under every tariff plan."""
    plans = T.load_tariff_plans(TB.tariff_plans(spark, data_dir))
    return B.bills_under_plans(costed_lines(spark, data_dir, price_set), plans)


# ------------------------------------------------------------------ market

def price_payload_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly prices of every stored market response."""
    return M.price_payload_items(TB.price_payloads(spark, data_dir))


def price_payload_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classification of every stored market response."""
    return M.price_payload_status(TB.price_payloads(spark, data_dir))


def band_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Band averages of every valid market response."""
    return M.band_averages(TB.price_payloads(spark, data_dir))


def refresh_rates_from_market(spark: SparkSession, data_dir: str, day=None,
                              root: str | None = None) -> DataFrame:
    """Store plans with rates refreshed from a day's market response; the stored plans."""
    plans = T.load_tariff_plans(TB.tariff_plans(spark, data_dir))
    refreshed = M.refresh_rates_from_market(plans, TB.price_payloads(spark, data_dir), day)
    return MT.write_plans(refreshed, root or fresh_path(spark, "refreshed-plans"))


# ----------------------------------------------------------------- tariffs

def load_tariff_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored plans overlaid on the defaults."""
    return T.load_tariff_plans(TB.tariff_plans(spark, data_dir))


def update_tariff_plans(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Store plans after their partial changes; the stored plans."""
    plans = T.load_tariff_plans(TB.tariff_plans(spark, data_dir))
    updated = T.update_tariff_plans(plans, TB.plan_changes(spark, data_dir))
    return MT.write_plans(updated, root or fresh_path(spark, "updated-plans"))


def tou_unit_price(spark: SparkSession, data_dir: str, plan_id: str | None = None) -> DataFrame:
    """Time-of-use band and rate of every reading."""
    plans = T.load_tariff_plans(TB.tariff_plans(spark, data_dir)) if plan_id else None
    r = R.typed_readings(TB.meter_readings(spark, data_dir)).select("reading_id", "hour", "kwh")
    return T.with_tou_rate(r, plans, plan_id).select("reading_id", "hour", "band", "rate")


def tou_line_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time-of-use cost of every reading."""
    r = R.typed_readings(TB.meter_readings(spark, data_dir)).select("reading_id", "hour", "kwh")
    return T.tou_line_cost(r).select("reading_id", "unit_price", "tou_cost")


def tou_subscriber_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time-of-use bill per unit."""
    return T.tou_subscriber_costs(R.typed_readings(TB.meter_readings(spark, data_dir)))


# ----------------------------------------------------------------- reports

def _typed(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.typed_readings(TB.meter_readings(spark, data_dir))


def daily_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily consumption of each billing unit."""
    return RP.daily_consumption(_typed(spark, data_dir))


def hourly_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean consumption by hour of day per subscriber."""
    return RP.hourly_load_profile(_typed(spark, data_dir))


def peak_hour_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each unit's highest hourly reading and when it occurred."""
    return RP.peak_hour_demand(_typed(spark, data_dir))


def top_consumers(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k subscribers with the greatest total consumption."""
    return RP.top_consumers(_typed(spark, data_dir), k)


def missing_reading_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours missing from each unit's hourly series."""
    return RP.missing_reading_hours(_typed(spark, data_dir))


def duplicate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours a unit reports more than once."""
    return RP.duplicate_readings(_typed(spark, data_dir))


def late_readings(spark: SparkSession, data_dir: str, lag_days: int = 30) -> DataFrame:
    """Readings loaded after their month's billing deadline."""
    return RP.late_readings(_typed(spark, data_dir), lag_days)


def redelivery_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscriber hours changed by a later delivery."""
    return RP.redelivery_revisions(_typed(spark, data_dir))


def batch_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operational summary of each import batch."""
    raw = TB.meter_readings(spark, data_dir)
    return RP.batch_overview(raw, R.typed_readings(raw))


def approx_distinct_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct subscribers per batch."""
    raw = TB.meter_readings(spark, data_dir)
    return RP.approx_distinct_subscribers(raw, R.distinct_readings(raw))


def approx_consumption_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile kWh per subscriber."""
    return RP.approx_consumption_quantiles(_typed(spark, data_dir))


def consumption_kpis(spark: SparkSession, data_dir: str, price_set: str | None = None) -> DataFrame:
    """Consumption, market cost and time-of-use cost per unit."""
    return RP.consumption_kpis(costed_lines(spark, data_dir, price_set))


def spot_vs_tou(spark: SparkSession, data_dir: str, price_set: str | None = None) -> DataFrame:
    """Market bill against time-of-use cost per unit."""
    return RP.spot_vs_tou(costed_lines(spark, data_dir, price_set))


def consumption_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each unit's readings numbered in time order."""
    return RP.consumption_series(_typed(spark, data_dir))


def subscriber_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct subscribers in text order."""
    return RP.subscriber_index(TB.meter_readings(spark, data_dir))


def partition_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export keys of subscriber ids and their collisions."""
    return RP.partition_names(TB.meter_readings(spark, data_dir))


# ------------------------------------------------------------- corrections

def apply_corrections(spark: SparkSession, data_dir: str, price_set: str | None = None,
                      root: str | None = None) -> DataFrame:
    """Store costed lines, then rewrite the batches that corrections touch; all lines as corrected."""
    store = BatchStore(spark, root or fresh_path(spark, "corrected-lines"))
    store.write(costed_lines(spark, data_dir, price_set))
    return MT.apply_corrections(store, TB.reading_corrections(spark, data_dir)).select(*C.CORRECTED_COLUMNS)


def corrected_bill_delta(spark: SparkSession, data_dir: str, price_set: str | None = None) -> DataFrame:
    """How corrections change each unit's bill."""
    # Stored once, as the bills before and after corrections would each settle all readings.
    lines = stage(costed_lines(spark, data_dir, price_set), "costed-lines")
    fixed = C.apply_corrections(lines, TB.reading_corrections(spark, data_dir))
    return C.corrected_bill_delta(lines, fixed)


def remove_subscribers(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Store typed readings, then rewrite batches without removed subscribers; rows removed per request."""
    root = root or fresh_path(spark, "remaining-readings")
    MT.write_typed_readings(TB.meter_readings(spark, data_dir), root)
    return MT.remove_subscribers(BatchStore(spark, root), TB.subscriber_removals(spark, data_dir))


# ------------------------------------------------------------------ sheets

def promote_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header row and column names of every readable workbook."""
    return SH.promote_header(TB.sheet_rows(spark, data_dir))


def drop_empty_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data rows of every workbook that hold a value."""
    return SH.drop_empty_rows(TB.sheet_rows(spark, data_dir))


def drop_empty_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of every workbook that hold a value."""
    return SH.drop_empty_columns(TB.sheet_rows(spark, data_dir))


def resolve_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column roles of every workbook."""
    return SH.resolve_columns(TB.sheet_rows(spark, data_dir))


def prune_noise_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Noise columns of every workbook marked for removal."""
    return SH.prune_noise_columns(TB.sheet_rows(spark, data_dir))


def require_key_columns(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Workbooks accepted, or rejected and audited, for missing date or hour columns."""
    return SP.require_key_columns(TB.sheet_rows(spark, data_dir), root or fresh_path(spark, "key-columns"))


def import_and_split(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Store clean per-subscriber rows of raw workbooks, and the import audit; the stored rows."""
    root = root or fresh_path(spark, "import-and-split")
    return SP.import_and_split(TB.sheet_rows(spark, data_dir), root).select(*SH.SPLIT_COLUMNS)


def import_price_workbooks(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Store raw market price workbooks in the price library, a set for each; the stored sets."""
    root = root or fresh_path(spark, "price-workbooks")
    found = MT.import_price_workbooks(TB.price_sheet_rows(spark, data_dir), root)
    return found.select("price_set", "reading_date", "hour", "price", "price_ok", "n_rows", "row_no")


# --------------------------------------------------------------- pipelines

def bill_workbooks(spark: SparkSession, data_dir: str, price_set: str | None = None,
                   out_root: str | None = None, levy: Decimal = B.DEFAULT_LEVY,
                   margin: Decimal = B.DEFAULT_MARGIN) -> DataFrame:
    """Import raw meter and price workbooks, settle and bill every subscriber in them.

    Outputs go to ``out_root``, by default a new folder under the session's work root.
    """
    return SR.bill_workbooks(
        TB.sheet_rows(spark, data_dir), TB.price_sheet_rows(spark, data_dir),
        out_root or fresh_path(spark, "bill-workbooks"), price_set, levy, margin,
    )


def settle_and_bill(spark: SparkSession, data_dir: str, price_set: str | None = None,
                    out_root: str | None = None, levy: Decimal = B.DEFAULT_LEVY,
                    margin: Decimal = B.DEFAULT_MARGIN) -> DataFrame:
    """Settle all readings, bill every unit, write lines, summary and audit.

    Outputs go to ``out_root``, by default a new folder under the session's
    work root.
    """
    out_root = out_root or fresh_path(spark, "settle-and-bill")
    return SR.settle_and_bill(
        TB.meter_readings(spark, data_dir), TB.price_rows(spark, data_dir), out_root, price_set,
        levy, margin,
    )


def resume_settlement(spark: SparkSession, data_dir: str, price_set: str | None = None,
                      out_root: str | None = None, levy: Decimal = B.DEFAULT_LEVY,
                      margin: Decimal = B.DEFAULT_MARGIN) -> DataFrame:
    """Settle and bill batch group by batch group; a rerun skips finished batches."""
    out_root = out_root or fresh_path(spark, "resume-settlement")
    return SR.resume_settlement(
        TB.meter_readings(spark, data_dir), TB.price_rows(spark, data_dir), out_root, price_set,
        levy, margin,
    )


def monthly_settlement_summary(spark: SparkSession, data_dir: str, price_set: str | None = None) -> DataFrame:
    """Energy, market cost, levy and margin revenue of all bills per month, for finance.

    The price set defaults to that of the newest import.
    """
    price_set = price_set or PR.newest_set_name(TB.price_rows(spark, data_dir))
    return B.monthly_summary(costed_lines(spark, data_dir, price_set))


def rebill_stored_lines(spark: SparkSession, data_dir: str, price_set: str | None = None,
                        out_root: str | None = None) -> DataFrame:
    """Final bills from stored costed lines, after corrections and removals.

    The price set defaults to that of the newest import, ``out_root`` to a new
    folder under the session's work root.
    """
    price_set = price_set or PR.newest_set_name(TB.price_rows(spark, data_dir))
    return SR.rebill_stored_lines(
        costed_lines(spark, data_dir, price_set), TB.reading_corrections(spark, data_dir),
        TB.subscriber_removals(spark, data_dir), out_root or fresh_path(spark, "rebill"),
    )


def bill_latest_deliveries(spark: SparkSession, data_dir: str, price_set: str | None = None,
                           out_root: str | None = None) -> DataFrame:
    """Bills that count each meter file once, in its latest delivery.

    The price set defaults to that of the newest import, ``out_root`` to a new
    folder under the session's work root.
    """
    raw_prices = TB.price_rows(spark, data_dir)
    return SR.bill_latest_deliveries(
        TB.meter_readings(spark, data_dir), raw_prices, out_root or fresh_path(spark, "latest-bills"),
        price_set or PR.newest_set_name(raw_prices),
    )


def price_true_up(spark: SparkSession, data_dir: str, final_set: str | None = None,
                  provisional_set: str | None = None) -> DataFrame:
    """Credit or debit of each unit when final prices replace provisional ones.

    The final set defaults to the one imported last, the provisional set to the
    one before it; without such a set there is nothing to adjust.
    """
    names = PR.newest_set_names(TB.price_rows(spark, data_dir), 2)
    final_set = final_set or next(iter(names), None)
    provisional = provisional_set or (names[1] if len(names) > 1 else final_set)
    found = B.price_true_up(costed_lines(spark, data_dir, provisional), costed_lines(spark, data_dir, final_set))
    return found if provisional_set or len(names) > 1 else found.limit(0)


def bill_change_drivers(spark: SparkSession, data_dir: str, price_set: str | None = None,
                        levy=B.DEFAULT_LEVY, margin=B.DEFAULT_MARGIN) -> DataFrame:
    """Why each subscriber's monthly bill changed: energy, market level or hours of use.

    Counts each meter file once, in its latest delivery; prices default to the newest import.
    """
    raw_prices = TB.price_rows(spark, data_dir)
    price_set = price_set or PR.newest_set_name(raw_prices)
    lines = S.settle_spot(DL.latest_deliveries(TB.meter_readings(spark, data_dir)), raw_prices, price_set)
    return BC.bill_change_drivers(BC.monthly_use(lines, PR.price_library(raw_prices), price_set), levy, margin)


def bill_daily_meters(spark: SparkSession, data_dir: str, price_set: str | None = None,
                      levy=B.DEFAULT_LEVY, margin=B.DEFAULT_MARGIN) -> DataFrame:
    """Bills for meters that deliver daily totals; prices default to the newest import."""
    raw_prices = TB.price_rows(spark, data_dir)
    return DM.bill_daily_meters(
        _typed(spark, data_dir), PR.price_library(raw_prices), price_set or PR.newest_set_name(raw_prices), levy, margin,
    )


def recommend_tariff(spark: SparkSession, data_dir: str, price_set: str | None = None) -> DataFrame:
    """Each subscriber's cheapest offer among all plans; prices default to the newest import."""
    price_set = price_set or PR.newest_set_name(TB.price_rows(spark, data_dir))
    plans = T.load_tariff_plans(TB.tariff_plans(spark, data_dir))
    plans = T.update_tariff_plans(plans, TB.plan_changes(spark, data_dir))
    return OF.recommend_tariff(costed_lines(spark, data_dir, price_set), plans)


def tou_band_shift(spark: SparkSession, data_dir: str, price_set: str | None = None,
                   rates: dict[str, Decimal] = T.DEFAULT_RATES) -> DataFrame:
    """Energy each subscriber would have to move off peak; prices default to the newest import."""
    price_set = price_set or PR.newest_set_name(TB.price_rows(spark, data_dir))
    return OF.tou_band_shift(costed_lines(spark, data_dir, price_set), rates)


def fill_missing_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly series of every meter file with missing hours estimated."""
    return G.fill_missing_hours(_typed(spark, data_dir))


# --------------------------------------------------------------- streaming

def _stream_root(spark: SparkSession, label: str, root: str | None) -> str:
    return root or fresh_path(spark, label)


def _run_file_stream(spark: SparkSession, data_dir: str, root: str, compute) -> ST.FileRecompute:
    job = ST.FileRecompute(spark, f"{root}/state", compute)
    job.run(ST.meter_reading_stream(spark, data_dir), f"{root}/checkpoint")
    return job


def stream_costed_lines(spark: SparkSession, data_dir: str, price_set: str | None = None,
                        root: str | None = None) -> DataFrame:
    """Readings costed as they arrive, at a fixed price set's hourly prices."""
    root = _stream_root(spark, "stream-costed-lines", root)
    hourly = PR.hourly_prices(PR.price_library(TB.price_rows(spark, data_dir)), price_set)
    job = _run_file_stream(spark, data_dir, root, ST.costed_line_results(hourly))
    return job.current().select("reading_id", "price", "mwh", "line_cost")


def stream_unit_totals(spark: SparkSession, data_dir: str, price_set: str | None = None,
                       root: str | None = None) -> DataFrame:
    """Running readings, kWh and market cost per billing unit."""
    root = _stream_root(spark, "stream-unit-totals", root)
    hourly = PR.hourly_prices(PR.price_library(TB.price_rows(spark, data_dir)), price_set)
    job = _run_file_stream(spark, data_dir, root, ST.unit_total_partials(hourly))
    return job.current().groupBy("batch", "subscriber_id").agg(
        F.sum("n_readings").cast("bigint").alias("n_readings"),
        F.coalesce(F.sum("kwh"), F.lit(0)).cast("decimal(28,6)").alias("total_kwh"),
        F.coalesce(F.sum("cost"), F.lit(0)).cast("decimal(28,2)").alias("total_cost"),
    )


def stream_system_load(spark: SparkSession, data_dir: str, price_set: str | None = None,
                       root: str | None = None) -> DataFrame:
    """Running all-subscriber hourly load with its price and cost."""
    root = _stream_root(spark, "stream-system-load", root)
    hourly = PR.hourly_prices(PR.price_library(TB.price_rows(spark, data_dir)), price_set)
    job = _run_file_stream(spark, data_dir, root, ST.hourly_load_partials)
    load = job.current().groupBy("reading_date", "hour").agg(
        F.coalesce(F.sum("kwh"), F.lit(0)).cast("decimal(28,6)").alias("total_kwh"),
        F.count_distinct("subscriber_id").alias("n_subscribers"),
    )
    return S.hourly_cost(load.join(hourly.drop("price_ok"), ["reading_date", "hour"], "left"))


def stream_daily_consumption(spark: SparkSession, data_dir: str, lateness_days: int = 40,
                             root: str | None = None, closed_only: bool = False) -> DataFrame:
    """Daily consumption per unit from readings that arrived before the day closed.

    A day closes ``lateness_days`` days after it ends; later readings never
    count.  Days are appended to ``<root>/state/closed`` as they close, and again
    when they change.  With ``closed_only`` those days are returned as last
    emitted; otherwise every day so far.
    """
    root = _stream_root(spark, "stream-daily-consumption", root)
    job = ST.ClosedDays(spark, f"{root}/state", lateness_days)
    job.run(ST.meter_reading_stream(spark, data_dir), f"{root}/checkpoint")
    return job.closed() if closed_only else job.days()


def stream_reading_quarantine(spark: SparkSession, data_dir: str,
                              root: str | None = None) -> DataFrame:
    """Readings validated as they arrive; bad rows with their reasons.

    Clean and quarantined rows are stored in tables of their own under
    ``root``: ``clean`` and ``quarantine``.
    """
    root = _stream_root(spark, "stream-quarantine", root)
    checked = _run_file_stream(spark, data_dir, root, ST.quarantine_results).current()
    scope = checked.select("batch").distinct()
    is_bad = F.size("reasons") > 0
    BatchStore(spark, f"{root}/clean").write(checked.where(~is_bad), scope)
    quarantine = BatchStore(spark, f"{root}/quarantine")
    quarantine.write(checked.where(is_bad), scope)
    return quarantine.read().select("reading_id", "batch", "source", "row_no", "reasons")


def stream_payload_rates(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Each day's band averages from its latest valid market response."""
    root = _stream_root(spark, "stream-payload-rates", root)
    return ST.payload_rates_stream(spark, data_dir, root)


# -------------------------------------------------------------- workbooks

def export_subscriber_workbooks(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Write one pruned workbook per subscriber of each raw workbook; list them."""
    base = base or fresh_path(spark, "subscriber-workbooks")
    written = WB.write_subscriber_workbooks(SH.export_rows(TB.sheet_rows(spark, data_dir)), base)
    return stage(written, "workbook-listing")


def export_summary_workbooks(spark: SparkSession, data_dir: str, price_set: str | None = None,
                             base: str | None = None) -> DataFrame:
    """Write each batch's bills as a report workbook; the rows that the files hold.

    The price set defaults to that of the newest import, ``base`` to a new
    folder under the session's work root.
    """
    base = base or fresh_path(spark, "summary-workbooks")
    price_set = price_set or PR.newest_set_name(TB.price_rows(spark, data_dir))
    written = stage(SR.write_summary_workbooks(subscriber_bills(spark, data_dir, price_set), base), "report-listing")
    return SR.read_summary_workbooks(written, base)


def export_costed_workbooks(spark: SparkSession, data_dir: str, price_set: str | None = None,
                            base: str | None = None) -> DataFrame:
    """Write each meter file again with price and cost per reading; the rows the files hold.

    The price set defaults to that of the newest import, ``base`` to a new
    folder under the session's work root.
    """
    raw_prices = TB.price_rows(spark, data_dir)
    return SR.export_costed_workbooks(
        TB.meter_readings(spark, data_dir), raw_prices, base or fresh_path(spark, "costed-workbooks"),
        price_set or PR.newest_set_name(raw_prices),
    )


def split_by_subscriber(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Store typed readings partitioned by subscriber; report the partitions."""
    out_path = out_path or fresh_path(spark, "split-by-subscriber")
    readings = R.normalize_readings(TB.meter_readings(spark, data_dir))
    return SP.split_by_subscriber(readings, out_path)


# --------------------------------------------------------------- analytics

def load_profile_clusters(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Subscribers grouped by the shape of their daily load curve."""
    return AN.load_profile_clusters(_typed(spark, data_dir), k)


def consumption_forecast(spark: SparkSession, data_dir: str, history_days: int = 7) -> DataFrame:
    """Next-day hourly consumption forecast per subscriber."""
    return AN.consumption_forecast(_typed(spark, data_dir), history_days)


def consumption_anomalies(spark: SparkSession, data_dir: str, threshold: float = 6.0) -> DataFrame:
    """Readings far outside the subscriber's usual consumption for the hour."""
    return AN.consumption_anomalies(_typed(spark, data_dir), threshold)


def correction_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading's learned risk of being corrected later."""
    return AN.correction_risk(_typed(spark, data_dir), TB.reading_corrections(spark, data_dir))
