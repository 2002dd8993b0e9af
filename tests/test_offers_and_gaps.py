"""Bills for late prices and repeated deliveries, report workbooks, and estimated hours."""

from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F
from rows import meter_frame, price_frame

from voltbill import jobs
from voltbill.operators import billing as B
from voltbill.operators import gaps, offers, readings
from voltbill.operators import settlement as S
from voltbill.sources import tables as TB


@pytest.fixture(scope="module")
def prices(spark):
    return price_frame(spark, [("02.01.2024", str(h), "1000") for h in range(24)])


def test_true_up_keeps_units_without_a_final_bill(spark, prices):
    raw = meter_frame(spark, [
        (1, "b", "f.xlsx", 2, "S1", "A", "02.01.2024", "0", "1000"),
        (2, "b", "g.xlsx", 2, "S2", "B", "02.01.2024", "0", "1000"),
    ])
    lines = S.settle_spot(raw, prices)
    dearer = lines.where("subscriber_id = 'S1'").withColumn("line_cost", F.col("line_cost") + 100)
    found = B.price_true_up(lines, dearer, D(0), D(0)).collect()
    assert {r.subscriber_id: r.adjustment for r in found} == {"S1": D(100), "S2": None}


def test_shift_is_what_the_dearer_tariff_costs_more(spark, prices):
    # 1 MWh at peak costs 2500 by time of use, and (1000 + 284.87) * 1.019 at the market.
    rows = [(1, "b", "f.xlsx", 2, "S1", "A", "02.01.2024", "18", "1000"),
            (2, "b", "g.xlsx", 2, "S2", "B", "02.01.2024", "18", "2000"),
            (3, "b", "h.xlsx", 2, "S3", "C", "02.01.2024", "2", "1000")]
    lines = S.settle_spot(meter_frame(spark, rows), prices)
    usual = {r.subscriber_id: r for r in offers.tou_band_shift(lines).collect()}
    assert usual["S1"].status == "impossible" and usual["S1"].shift_kwh is None
    assert usual["S3"].status == "already" and usual["S3"].shift_kwh == 0
    cheap = {"day": D("0.50"), "peak": D("2.50"), "night": D("0.80")}
    found = {r.subscriber_id: r for r in offers.tou_band_shift(lines, cheap).collect()}
    assert found["S1"].status == "possible" and found["S1"].shift_kwh == D("595.36")
    assert found["S1"].share == pytest.approx(0.59536)
    level = offers.tou_band_shift(lines, {**cheap, "day": D("2.50")}).where("subscriber_id = 'S1'").first()
    assert level.status == "impossible"


def test_missing_hours_are_filled_within_the_measured_range(spark):
    raw = meter_frame(spark, [
        (1, "b", "f.xlsx", 2, "S1", "A", "02.01.2024", "22", "10"),
        (2, "b", "f.xlsx", 3, "S1", "A", "03.01.2024", "1", "20"),
        (3, "b", "f.xlsx", 4, "S1", "A", "03.01.2024", "1", "20"),
        (4, "b", "f.xlsx", 5, "S1", "A", "03.01.2024", "22", None),
        (5, "b", "f.xlsx", 6, "S1", "A", "03.01.2024", "x", "99"),
        (6, "b", "f.xlsx", 7, "S1", "A", "01.02.2024", "0", None),
    ])
    found = gaps.fill_missing_hours(readings.typed_readings(raw)).orderBy("reading_date", "hour").collect()
    assert len(found) == 26
    assert [(r.kwh, r.estimated) for r in found[:4]] == [(10, False), (25, True), (25, True), (40, False)]
    assert (found[24].kwh, found[24].measured_kwh) == (10, None)
    assert found[25].kwh is None and found[25].estimated


def test_estimates_beat_the_plain_mean(spark, sf001):
    raw = TB.meter_readings(spark, sf001)
    # Made up for the test: a tenth of the hours is hidden.
    hidden = F.pmod(F.xxhash64("batch", "source", "subscriber_id", "date_text", "hour_text"), F.lit(10)) == 0
    masked = raw.withColumn("kwh_text", F.when(~hidden, F.col("kwh_text")))
    key = ["batch", "source", "subscriber_id", "reading_date", "hour"]
    truth = jobs.fill_missing_hours(spark, sf001).where("not estimated").select(*key, F.col("kwh").alias("truth"))
    guess = gaps.fill_missing_hours(readings.typed_readings(masked)).withColumn("month", F.trunc("reading_date", "month"))
    mean = guess.groupBy(*key[:3], "month").agg(F.avg("measured_kwh").alias("mean"))
    errors = guess.where("estimated").join(truth, key).join(mean, [*key[:3], "month"]).agg(
        F.avg(F.abs(F.col("kwh") - F.col("truth"))).alias("own"),
        F.avg(F.abs(F.col("mean") - F.col("truth"))).alias("plain"), F.count("*").alias("n"),
    ).first()
    assert errors.n > 500 and errors.own < errors.plain


def test_missing_hours_need_no_frame_to_the_end_of_a_series(spark, sf001):
    plan = jobs.fill_missing_hours(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "currentrow$(), unboundedfollowing$()" not in plan
