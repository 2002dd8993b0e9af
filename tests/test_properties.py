"""Properties that hold for any readings: checked on generated small inputs."""

from decimal import Decimal as D

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from rows import meter_frame, price_frame

from voltbill.operators import billing as B
from voltbill.operators import settlement as S

SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

reading = st.tuples(
    st.sampled_from(["b1", "b2"]),
    st.sampled_from(["S1", "S2", "S3/1", None]),
    st.integers(1, 3),
    st.sampled_from(["0", "1", "2", "x", "07:00", None]),
    st.one_of(st.decimals(-5, 500, places=3, allow_nan=False).map(lambda d: str(d).replace(".", ",")),
              st.sampled_from(["", "abc", None])),
)


def _frames(spark, rows):
    data = [
        (i + 1, b, f"{b}.xlsx", i + 2, s, "n", f"0{d}.01.2024", h, k)
        for i, (b, s, d, h, k) in enumerate(rows)
    ]
    prices = price_frame(spark, [("01.01.2024", "0", "1500"), ("01.01.2024", "1", "2000,5"),
                                 ("02.01.2024", "0", "1750"), ("02.01.2024", "2", "0")])
    return meter_frame(spark, data), prices


@SETTINGS
@given(st.lists(reading, min_size=1, max_size=25))
def test_price_join_keeps_every_reading(spark, rows):
    readings, prices = _frames(spark, rows)
    joined = S.join_hourly_prices(readings, prices, "p")
    assert joined.count() == readings.select("reading_id").distinct().count()


@SETTINGS
@given(st.lists(reading, min_size=1, max_size=25))
def test_repartitioning_changes_no_bill(spark, rows):
    readings, prices = _frames(spark, rows)
    a = B.subscriber_bills(S.settle_spot(readings, prices, "p")).collect()
    b = B.subscriber_bills(S.settle_spot(readings.repartition(7), prices, "p")).collect()
    assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)


@SETTINGS
@given(st.lists(reading, min_size=1, max_size=25))
def test_total_row_adds_the_rows_shown(spark, rows):
    readings, prices = _frames(spark, rows)
    bills = B.subscriber_bills(S.settle_spot(readings, prices, "p")).collect()
    for batch in {r.batch for r in bills}:
        units = [r for r in bills if r.batch == batch and not r.is_total]
        total = [r for r in bills if r.batch == batch and r.is_total]
        assert len(total) == 1
        assert total[0].amount == sum((u.amount for u in units), D(0))
        assert total[0].total_mwh == sum((u.total_mwh for u in units), D(0))


@SETTINGS
@given(st.lists(reading, min_size=1, max_size=25))
def test_costing_is_idempotent(spark, rows):
    readings, prices = _frames(spark, rows)
    lines = S.settle_spot(readings, prices, "p")
    again = S.spot_line_cost(lines.drop("mwh", "line_cost"))
    assert lines.select("reading_id", "line_cost").exceptAll(
        again.select("reading_id", "line_cost")).count() == 0
    assert lines.where(F.col("line_cost").isNotNull() & F.col("price").isNull()).count() == 0
