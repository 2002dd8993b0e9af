"""Stored market responses and tariff plans."""

import datetime as dt
import json
from decimal import Decimal as D

from voltbill.operators import market as M
from voltbill.operators import tariffs as T

DAY = dt.date(2024, 1, 2)


def _payloads(spark, bodies):
    rows = [(i, DAY, dt.datetime(2024, 1, 2, 8, i), b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "payload_id bigint, price_date date, fetched_at timestamp_ntz, body string")


def test_response_classification(spark):
    # Made-up service responses for the test, one per documented shape.
    bodies = [
        json.dumps([{"price": 100.0}] * 24),
        json.dumps(["Invalid credentials", "Error 401"]),
        "[]",
        json.dumps({"some_other_key": "some_value"}),
        json.dumps({"items": [{"price": 50.0}] * 24}),
        json.dumps([{"price": 100 + h} for h in range(23)]),
        "not json",
        None,
        json.dumps([{"price": None}, 7, *[{"price": 0 if h == 0 else 10} for h in range(24)]]),
    ]
    st = {r.payload_id: r for r in M.price_payload_status(_payloads(spark, bodies)).collect()}
    assert st[0].status == "valid"
    assert (st[1].status, st[1].message) == ("api_error", "API Error: Invalid credentials, Error 401")
    assert st[2].status == st[3].status == st[6].status == st[7].status == "no_prices"
    assert st[3].message == "No valid price data found"
    assert st[4].status == "valid"
    assert (st[5].status, st[5].message) == ("wrong_count", "Expected 24 hours of data, got 23")
    assert st[8].status == "valid"
    items = [r for r in M.price_payload_items(_payloads(spark, bodies[8:])).orderBy("hour").collect()]
    assert [r.hour for r in items] == list(range(24)) and items[0].price == D("0")


def test_band_averages(spark):
    body = json.dumps([{"price": 100 + h} for h in range(24)])
    b = M.band_averages(_payloads(spark, [body])).first()
    assert (b.day_avg, b.peak_avg, b.night_avg) == (D("111.00"), D("119.00"), D("107.50"))


def _plans(spark, docs):
    rows = [(f"plan_{i}", f"P{i}", dt.datetime(2024, 1, 1), d) for i, d in enumerate(docs)]
    return spark.createDataFrame(rows, "plan_id string, plan_name string, updated_at timestamp_ntz, settings string")


def test_plan_overlay(spark):
    docs = [
        json.dumps({"rates": {"day": 1.7}, "params": {"kdv": 0.18, "unknown": 5}}),
        '{"rates": {"day": 1.7',   # truncated document
        None,
        json.dumps({"rates": {"day": "2.0", "peak": 3}}),
    ]
    p = {r.plan_id: r for r in T.load_tariff_plans(_plans(spark, docs)).collect()}
    assert p["plan_0"].day == D("1.7") and p["plan_0"].kdv == D("0.18") and p["plan_0"].peak == D("2.5")
    assert p["plan_0"].settings_ok and not p["plan_1"].settings_ok and not p["plan_2"].settings_ok
    assert p["plan_1"].dagitim_bedeli == D("0.895372")
    assert p["plan_3"].day == D("1.5") and p["plan_3"].peak == D("3")


def test_plan_changes(spark):
    plans = T.load_tariff_plans(_plans(spark, [None]))
    changes = spark.createDataFrame([
        (1, "plan_0", dt.datetime(2024, 1, 1), "kdv", " 18 "),
        (2, "plan_0", dt.datetime(2024, 1, 2), "day", "1,75"),
        (3, "plan_0", dt.datetime(2024, 1, 2), "day", "1,80"),
        (4, "plan_0", dt.datetime(2024, 1, 3), "peak", "abc"),
        (5, "plan_0", dt.datetime(2024, 1, 3), "bogus", "1"),
        (6, "plan_9", dt.datetime(2024, 1, 3), "day", "9"),
    ], "change_id bigint, plan_id string, changed_at timestamp_ntz, field string, value_text string")
    r = T.update_tariff_plans(plans, changes).first()
    assert (r.kdv, r.day, r.peak, r.n_applied) == (D("0.18"), D("1.80"), D("2.5"), 2)


def test_time_of_use_costs(spark):
    from rows import meter_frame

    from voltbill.operators.readings import typed_readings

    rows = [(i, "b", "f.xlsx", i + 2, "Sub_A", "n", "01.01.2023", str(12 + i), "10") for i in range(10)]
    c = T.tou_subscriber_costs(typed_readings(meter_frame(spark, rows))).first()
    assert (c.day_kwh, c.peak_kwh, c.tou_cost) == (D("50"), D("50"), D("200.00"))
