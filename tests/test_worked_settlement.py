"""A small settlement worked by hand: cleaning, pricing, gating, bills, audit."""

from decimal import Decimal as D

import pytest
from rows import meter_frame, price_frame

from voltbill.operators import billing as B
from voltbill.operators import settlement as S


@pytest.fixture(scope="module")
def frames(spark):
    prices = price_frame(spark, [
        ("02.01.2024", "00:00", "2000"),
        ("02.01.2024", "01:00", "2500,50"),
        ("02.01.2024", "01:00", "9999"),   # a second row for the hour: the first wins
        ("02.01.2024", "17:00", "3000"),
    ])
    m = "b1", "meter.xlsx"
    readings = meter_frame(spark, [
        (1, *m, 2, "1001", "Alfa", "02.01.2024", "0", "9,66"),
        (2, *m, 3, "1001", "Alfa", "02.01.2024", "01:00", "500"),
        (3, *m, 4, "1001", "Alfa", "03.01.2024", "2", "250"),
        (4, *m, 5, "A/7", "Beta", "02.01.2024", "17", "1000"),
        (5, *m, 6, "A/7", "Beta", "02.01.2024", "x", "0,0625"),
        (6, *m, 7, "GAP", None, "02.01.2024", "5", "100"),
        (7, *m, 8, "ZERO", "Delta", "02.01.2024", "0", "0"),
        (8, *m, 9, "OUT", "Omega", "05.03.2024", "0", "10"),
        (8, *m, 9, "OUT", "Omega", "05.03.2024", "0", "10"),   # a repeated load of a row
        (9, *m, 10, None, "Nobody", "02.01.2024", "3", "5"),
    ])
    frame = S.settlement_frame(readings, prices, "p").cache()
    return frame


def test_line_costs(frames):
    lines = {r.reading_id: r for r in S.costed_lines(frames).collect()}
    assert lines[1].line_cost == D("19.32")
    assert lines[2].price == D("2500.5000") and lines[2].line_cost == D("1250.25")
    assert lines[3].price is None and lines[3].line_cost is None
    assert lines[4].line_cost == D("3000.00")
    assert lines[5].hour == 0 and lines[5].line_cost == D("0.12")   # 0.125 rounds to even
    assert lines[6].line_cost is None
    assert 8 not in lines and 9 not in lines


def test_bills_and_total(frames):
    bills = {r.subscriber_id: r for r in B.subscriber_bills(S.costed_lines(frames)).collect()}
    assert set(bills) == {"1001", "A/7", "GAP", "TOPLAM"}
    a = bills["1001"]
    assert (a.subscriber_name, a.total_mwh, a.avg_price, a.unit_price, a.amount) == (
        "Alfa", D("0.7597"), D("1671.23"), D("1993.27"), D("1514.21"))
    b = bills["A/7"]
    assert (b.total_mwh, b.avg_price, b.unit_price, b.amount) == (
        D("1.0001"), D("2999.93"), D("3347.21"), D("3347.42"))
    g = bills["GAP"]
    assert (g.subscriber_name, g.avg_price, g.unit_price, g.amount) == (
        "Bilinmiyor", D("0.00"), D("290.28"), D("29.03"))
    t = bills["TOPLAM"]
    assert (t.subscriber_name, t.total_mwh, t.amount, t.is_total) == ("-", D("1.8598"), D("4890.66"), True)
    assert a.margin_label == "%1.90" and a.levy == D("284.8700")


def test_audit_statuses(frames):
    audit = {r.subscriber_id: r for r in S.run_audit(frames).collect()}
    assert audit["1001"].status == "ok" and audit["1001"].n_unpriced == 1
    assert audit["A/7"].n_hour_defaulted == 1
    assert audit["ZERO"].status == "zero_consumption"
    assert audit["OUT"].status == "no_date_overlap" and audit["OUT"].n_rows == 1
    assert audit[None].status == "null_subscriber"


def test_bad_number_rejects_the_whole_unit(spark):
    prices = price_frame(spark, [("02.01.2024", "0", "2000")])
    readings = meter_frame(spark, [
        (1, "b", "f.xlsx", 2, "S1", "n", "02.01.2024", "0", "1.234,56"),
        (2, "b", "f.xlsx", 3, "S1", "n", "02.01.2024", "1", "5"),
        (3, "b", "f.xlsx", 4, "S2", "n", "02.01.2024", "0", "5"),
    ])
    frame = S.settlement_frame(readings, prices, "p")
    assert sorted(r.reading_id for r in S.costed_lines(frame).collect()) == [3]
    status = {r.subscriber_id: r.status for r in S.run_audit(frame).collect()}
    assert status == {"S1": "bad_number", "S2": "ok"}


def test_daily_file_without_times_is_rejected(spark):
    prices = price_frame(spark, [("02.01.2024", "0", "2000")])
    readings = meter_frame(spark, [
        (1, "b", "daily.xlsx", 2, "D1", "n", "02.01.2024", None, "24"),
        (2, "b", "daily.xlsx", 3, "D1", "n", "03.01.2024", None, "24"),
        (3, "b", "timed.xlsx", 2, "T1", "n", "02.01.2024 07:00", None, "2"),
    ])
    frame = S.settlement_frame(readings, prices, "p")
    status = {r.subscriber_id: r.status for r in S.run_audit(frame).collect()}
    assert status["D1"] == "missing_columns"
    lines = S.costed_lines(frame).collect()
    assert [(r.reading_id, r.hour) for r in lines] == [(3, 7)]
