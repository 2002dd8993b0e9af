"""Runs that are repeated, tables that grow, and inputs as people really type them."""

import io
import zipfile
from decimal import Decimal as D

import pytest
from rows import meter_frame, price_frame

from voltbill import jobs
from voltbill.functions import parsing as P
from voltbill.operators import billing as B
from voltbill.operators import corrections as C
from voltbill.operators import settlement as S
from voltbill.operators import tariffs as T

CORRECTIONS = (
    "correction_id bigint, reading_id bigint, action string, corrected_at timestamp_ntz, batch string, "
    "source string, subscriber_id string, date_text string, hour_text string, kwh_text string"
)


@pytest.fixture(scope="module")
def readings(spark):
    return meter_frame(spark, [
        (1, "b1", "f1.xlsx", 2, "S1", "A", "02.01.2024", "0", "1000"),
        (2, "b2", "f2.xlsx", 2, "S2", "B", "02.01.2024", "0", "2000"),
    ])


@pytest.fixture(scope="module")
def prices(spark):
    other = price_frame(spark, [("02.01.2024", "0", "3000")], "q", 2)
    return price_frame(spark, [("02.01.2024", "0", "1000")]).unionByName(other).unionByName(
        price_frame(spark, [("02.05.2024", "0", "1000")], "may", 3))


def test_inserted_lines_name_their_correction(spark, readings, prices):
    import datetime as dt

    at = dt.datetime(2024, 3, 1)
    edits = spark.createDataFrame([
        (10, 1, "update", at, "b1", "f1.xlsx", "S1", "02.01.2024", "0", "5"),
        (11, 9, "insert", at, "b1", "f1.xlsx", "S1", "02.01.2024", "1", "7"),
        (12, 8, "update", at, "b1", "f1.xlsx", "S1", "02.01.2024", "1", "7"),
    ], CORRECTIONS)
    found = C.apply_corrections(S.settle_spot(readings, prices, "p"), edits).collect()
    assert {r.reading_id: r.correction_id for r in found} == {1: 10, 2: None, 9: 11}


def test_a_run_needs_a_usable_price_set(readings, prices, tmp_path):
    with pytest.raises(S.PriceSetError):
        S.settle_spot(readings, prices, "no such set")


def test_any_number_of_plans_can_be_compared(spark, readings, prices):
    plans = spark.range(10_001).selectExpr(
        "cast(id as string) plan_id", "cast(id as decimal(18,8)) yekdem_tahmini", "cast(0 as decimal(18,8)) ilave_katsayi")
    found = B.bills_under_plans(S.settle_spot(readings, prices, "p"), plans)
    assert found.count() == 2 * 10_001


def test_marks_before_a_date_are_not_dates(spark):
    texts = ["#2024", "#2024-01-02", "2024-01-02", "2.1.2024 7:00"]
    frame = spark.createDataFrame([(t,) for t in texts], "t string")
    found = frame.select(P.date_key("t"), P.date_time_hour("t")).collect()
    assert [r[0] is None for r in found] == [True, True, False, False]
    assert [r[1] for r in found] == [None, None, None, 7]


def test_an_oversized_plan_value_does_not_count(spark):
    import datetime as dt

    plans = T.load_tariff_plans(spark.createDataFrame(
        [("p1", "Plan", dt.datetime(2024, 1, 1), '{"rates": {"day": 2}, "params": {}}')],
        "plan_id string, plan_name string, updated_at timestamp_ntz, settings string"))
    changes = spark.createDataFrame(
        [(1, "p1", dt.datetime(2024, 1, 2), "day", "3"), (2, "p1", dt.datetime(2024, 1, 3), "day", "99999999999")],
        "change_id bigint, plan_id string, changed_at timestamp_ntz, field string, value_text string")
    (plan,) = T.update_tariff_plans(plans, changes).collect()
    assert plan.day == 3 and plan.n_applied == 1


def test_monthly_revenue_adds_up(spark, data_root):
    import os

    data = os.path.join(data_root, "sf0.001")
    rows = jobs.monthly_settlement_summary(spark, data).collect()
    assert rows and len({r.month for r in rows}) == len(rows)
    for r in rows:
        parts = r.market_cost + r.levy_revenue + r.margin_revenue
        assert abs(parts - r.amount) <= D("0.005") * r.n_bills + D("0.01")
