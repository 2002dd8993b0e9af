"""Jobs read, parse and move the meter readings no more often than they need to."""

import pytest

from voltbill import jobs
from voltbill.operators import deliveries as DL
from voltbill.sources import tables as TB


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString().splitlines()


def test_conditions_do_not_parse_texts_again(spark, sf001):
    filters = [line for line in _plan(jobs.missing_reading_hours(spark, sf001)) if "Filter " in line]
    assert filters and not any("regexp_replace" in line for line in filters)


def test_settled_readings_keep_their_file_clustering(spark, sf001):
    joins = [line for line in _plan(jobs.costed_lines(spark, sf001)) if "Join " in line and "source#" in line]
    assert joins and not any("subscriber_id#" in line for line in joins)


def _passes(df):
    return sum("RepartitionByExpression" in line for line in _plan(df))


def test_settlement_moves_readings_once(spark, sf001):
    assert _passes(jobs.costed_lines(spark, sf001)) == 1


def test_redelivered_hours_are_found_without_copying_readings(spark, sf001):
    assert not any("Expand " in line for line in _plan(jobs.redelivery_revisions(spark, sf001)))


def test_latest_deliveries_are_chosen_without_sorting_readings(spark, sf001):
    assert not any("Window " in line for line in _plan(DL.latest_deliveries(TB.meter_readings(spark, sf001))))
