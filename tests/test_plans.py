"""Physical plans: prices broadcast, scans pruned, no Python in the hot path."""

from voltbill import jobs


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_settlement_broadcasts_prices_and_stays_in_the_jvm(spark, sf001):
    plan = _plan(jobs.costed_lines(spark, sf001))
    assert "BroadcastHashJoin" in plan
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInArrow"):
        assert python_node not in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(jobs.daily_consumption(spark, sf001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "meter_readings" in line]
    assert scan and all("reactive_text" not in line and "export_text" not in line for line in scan)


def test_price_library_prunes_to_one_set(spark, sf001):
    plan = _plan(jobs.price_library_select(spark, sf001, "ptf_2024"))
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line and "price_rows" in line]
    assert any("EqualTo(price_set,ptf_2024)" in line for line in pushed)
