"""What changed a bill from month to month, and bills for daily meters, on small hand-built rows."""

from decimal import Decimal as D

import pytest
from rows import meter_frame, price_frame

from voltbill.operators import bill_changes, daily_meters, prices, readings
from voltbill.operators import settlement as S


def test_effects_tell_energy_market_and_timing_apart(spark):
    raw_prices = price_frame(spark, [
        *[("02.01.2024", h, p) for h, p in (("0", "100"), ("1", "300"))],
        *[("02.02.2024", h, p) for h, p in (("0", "200"), ("1", "400"))],
        *[("02.04.2024", h, p) for h, p in (("0", "200"), ("1", None))],
    ])
    rows = [("02.01.2024", "0", "1000"), ("02.02.2024", "0", "1000"), ("02.02.2024", "1", "1000"), ("02.04.2024", "0", "1000")]
    raw = meter_frame(spark, [(i, "b", "f.xlsx", i, "S1", "A", *row) for i, row in enumerate(rows)])
    monthly = bill_changes.monthly_use(S.settle_spot(raw, raw_prices), prices.price_library(raw_prices))
    found = bill_changes.bill_change_drivers(monthly, D(0), D("0.5")).collect()
    # January: 1 MWh at 100, a mean of 200; February: 2 MWh for 600, a mean of 300.  April has no March.
    assert [tuple(r) for r in found] == [("S1", "2024-02", D(150), D(900), D(150), D(300), D(300))]


def test_daily_totals_are_priced_by_the_load_of_hourly_meters(spark):
    raw_prices = price_frame(spark, [
        ("02.01.2024", "0", "100"), ("02.01.2024", "1", "200"), ("03.01.2024", "0", "100"), ("03.01.2024", "1", "500"),
    ])
    raw = meter_frame(spark, [
        (1, "b", "hourly.xlsx", 1, "H", "A", "02.01.2024", "0", "1"),
        (2, "b", "hourly.xlsx", 2, "H", "A", "02.01.2024", "1", "3"),
        (3, "b", "hourly.xlsx", 3, "H", "A", "02.01.2024", "x", "99"),
        (4, "b", "daily.xlsx", 1, "S1", "B", "02.01.2024", None, "1000"),
        (5, "b", "daily.xlsx", 2, "S1", "B", "03.01.2024 00:00", None, "2000"),
        (6, "b", "daily.xlsx", 3, "S1", "B", None, None, "500"),
        (7, "b", "daily.xlsx", 4, "S2", "B", "02.01.2024", None, "1,2,3"),
        (8, "b", "daily.xlsx", 5, "S3", "B", "05.01.2024", None, "1"),
        (9, "b", "daily.xlsx", 6, "S4", "B", "02.01.2024", None, None),
        (10, "b", "daily.xlsx", 7, None, "B", "02.01.2024", None, "1"),
    ])
    found = daily_meters.bill_daily_meters(
        readings.typed_readings(raw), prices.price_library(raw_prices), levy=D(10), margin=D("0.5")
    ).collect()
    assert [(r.subscriber_id, r.n_days, r.total_mwh) for r in found] == [("S1", 2, D("3.5"))]
    assert found[0].market_cost == pytest.approx(175 + 2 * 300)
    assert found[0].amount == pytest.approx((775 + 35) * 1.5)
