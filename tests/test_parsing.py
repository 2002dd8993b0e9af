"""Typing rules for dates, hours and comma-decimal numbers."""

import datetime as dt
from decimal import Decimal as D

import pytest

from voltbill.functions import parsing as P


def _one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"t {dtype}")
    return [r[0] for r in df.select(expr(df["t"])).collect()]


def test_decimal_comma(spark):
    got = _one(spark, lambda c: P.decimal_comma(c, 18, 6),
               ["9,66", "-2,5", "1.234", "", None, "1.234,56", " 7 ", "1e3"])
    assert got == [D("9.66"), D("-2.5"), D("1.234"), None, None, None, D("7"), None]


def test_date_key(spark):
    ok = ["02.01.2024", "2.1.2024 7:00", "02/01/2024 13:00:05", "2024-01-02 05:00:00", "2024-1-2"]
    assert _one(spark, P.date_key, ok) == [dt.date(2024, 1, 2)] * len(ok)
    bad = ["31.02.2024", "x", "13:00", "", None, "02.01/2024", "2024-01-02T05:00"]
    assert _one(spark, P.date_key, bad) == [None] * len(bad)


@pytest.mark.parametrize("text,hour,defaulted", [
    ("7", 7, False), ("7.9", 7, False), ("07:00", 7, False), ("24", 24, False),
    ("24:00", 0, True), ("x", 0, True), ("", 0, True), (None, 0, True), (" 5:30 ", 5, False),
])
def test_hour_key(spark, text, hour, defaulted):
    assert _one(spark, P.hour_key, [text]) == [hour]
    assert _one(spark, P.hour_defaulted, [text]) == [defaulted]


def test_fold_heading(spark):
    # Headings as typed in workbooks: Turkish capitals, no-break and trailing spaces.
    got = _one(spark, P.fold_heading, ["TARİH", "TARIH", " Abone No ", "Saat\t"])
    assert got == ["tarih", "tarih", "abone no", "saat"]
