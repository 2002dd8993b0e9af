"""Approximate reports against exact answers; models on held-out data."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from voltbill import jobs
from voltbill.operators import readings as R
from voltbill.sources import tables as TB


def test_distinct_subscribers_exact_for_small_batches(spark, sf001):
    got = {r.batch: r for r in jobs.approx_distinct_subscribers(spark, sf001).collect()}
    raw = TB.meter_readings(spark, sf001)
    exact = raw.groupBy("batch").agg(
        F.count_distinct("subscriber_id").alias("s"), F.count_distinct("reading_id").alias("n")
    ).collect()
    assert len(got) == len(exact)
    for e in exact:
        assert got[e.batch].n_subscribers == e.s and got[e.batch].n_rows == e.n


def _rank_ok(values, v, q):
    values = np.sort(np.asarray(values, dtype=float))
    frac = np.searchsorted(values, float(v), side="right") / len(values)
    return v in set(values.tolist()) and abs(frac - q) <= 0.01 + 1.0 / len(values)


def test_consumption_quantiles_within_rank_error(spark, sf001):
    got = jobs.approx_consumption_quantiles(spark, sf001).collect()
    typed = R.typed_readings(TB.meter_readings(spark, sf001)).where(
        "subscriber_id is not null and kwh is not null"
    )
    pdf = typed.select("subscriber_id", F.col("kwh").cast("double").alias("kwh")).toPandas()
    by = {k: g.kwh.values for k, g in pdf.groupby("subscriber_id")}
    for r in got:
        vals = by[r.subscriber_id]
        assert r.n_readings == len(vals)
        assert _rank_ok(vals, float(r.p50_kwh), 0.5) and _rank_ok(vals, float(r.p95_kwh), 0.95)


def test_price_quantiles_within_rank_error(spark, sf001):
    got = jobs.approx_price_quantiles(spark, sf001).collect()
    lib = jobs.price_library_import(spark, sf001).where("price is not null").toPandas()
    for r in got:
        vals = lib[lib.price_set == r.price_set].price.astype(float).values
        assert r.n_prices == len(vals)
        for v, q in ((r.p10, 0.1), (r.p50, 0.5), (r.p90, 0.9)):
            assert _rank_ok(vals, float(v), q)


@pytest.mark.parametrize("k", [3])
def test_clusters_assign_every_subscriber(spark, sf001, k):
    got = jobs.load_profile_clusters(spark, sf001, k).collect()
    assert len({r.subscriber_id for r in got}) == len(got) > 0
    assert all(0 <= r.cluster < k for r in got)
    assert all(abs(r.day_share + r.peak_share + r.night_share - 1) < 1e-9 for r in got)


@pytest.mark.parametrize("job,reads", [(jobs.load_profile_clusters, 0), (jobs.consumption_forecast, 1)])
def test_models_do_not_read_the_meter_rows_again(spark, sf001, job, reads):
    plan = job(spark, sf001)._jdf.queryExecution().optimizedPlan().toString().splitlines()
    assert sum("Relation [" in line and "kwh_text" in line for line in plan) == reads
