"""Queries without SQL of their result: sketches, sampling, models, lake, imports and explorations.

Each is checked on small rows built here against a brute-force answer, a round trip or held-out
accuracy.  All values are made up for the tests.
"""

from __future__ import annotations

import json
import os
import random
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from gridmetrics import schemas
from gridmetrics.plans import approx, lake, learning
from gridmetrics.sources.drift import read_drifted_parquet
from gridmetrics.sources.feed import read_feed_files, read_json_day_files

T0 = datetime(2022, 1, 1)


def intensity_rows(spark, n_days=20, regions=(1, 2), fn=lambda r, i: 100 + i % 50, index=None):
    rows = []
    for r in regions:
        for i in range(n_days * 48):
            t = T0 + timedelta(minutes=30 * i)
            f = fn(r, i)
            rows.append((t, t + timedelta(minutes=30), t.date(), r, f, None,
                         index(f) if index else "moderate"))
    return spark.createDataFrame(rows, "period_from timestamp_ntz, period_to timestamp_ntz, period_date date, "
                                       "region_id int, forecast_intensity int, actual_intensity int, "
                                       "intensity_index string")


def test_quantile_sketch_rank_bounds(spark):
    rnd = random.Random(3)
    rows = intensity_rows(spark, 31, fn=lambda r, i: rnd.randint(0, 400))
    got = approx.approx_intensity_quantiles(rows).collect()
    values = {r: sorted(x.forecast_intensity for x in rows.where(F.col("region_id") == r).collect())
              for r in (1, 2)}
    for g in got:
        v = values[g.region_id]
        n = len(v)
        for q, est in ((0.1, g.p10), (0.5, g.p50), (0.9, g.p90)):
            assert est in v
            lo, hi = v.index(est), n - 1 - v[::-1].index(est)
            assert lo <= q * n + 0.01 * n and hi >= q * n - 0.01 * n - 1


def test_distinct_sketch_and_sample(spark):
    raw = spark.createDataFrame(
        [(f"2022-01-{1 + i // 48:02d}T{(i % 48) // 2:02d}:{30 * (i % 2):02d}Z", "x", r, "op", "s", 50 + (i * 7) % 90,
          "low", fuel, 1.0, T0, date(2022, 1, 1 + i // 48))
         for r in (1, 2) for i in range(48 * 20) for fuel in ("gas", "wind", "coal")], schemas.RAW_REGIONAL)
    d = {(r.regionid): r.distinct_periods for r in approx.approx_distinct_periods(raw).collect()}
    assert all(abs(v - 960) <= 0.05 * 960 for v in d.values())
    s = approx.sampled_monthly_forecast(raw, fraction=0.05, seed=1).collect()
    exact = raw.agg(F.avg("forecast").alias("m"), F.stddev("forecast").alias("sd")).first()
    for r in s:
        assert abs(r.est_avg_forecast - exact.m) <= 3 * exact.sd / r.sampled_rows ** 0.5


def test_index_classifier_learns_band_thresholds(spark):
    def band(f):
        return "very low" if f < 15 else "low" if f < 35 else "moderate" if f < 60 else "high" if f < 110 else "very high"
    rows = []
    for d in range(20):
        for p in range(48):
            for r in (1, 2, 3):
                f = (d * 48 + p) * 7 % 200
                rows.append((f"2022-01-{d + 1:02d}T{p // 2:02d}:{30 * (p % 2):02d}Z", "x", r, "op", "s", f, band(f),
                             "gas", 1.0, T0, date(2022, 1, d + 1)))
    raw = spark.createDataFrame(rows, schemas.RAW_REGIONAL)
    out = learning.index_classifier(raw, cutoff=date(2022, 1, 15))
    assert "Window" not in out._jdf.queryExecution().toString()  # the chosen rows are stored, not found again
    acc = out.agg(F.avg((F.col("intensity_index") == F.col("predicted")).cast("double"))).first()[0]
    assert acc >= 0.97


def test_actual_model_learns_a_daily_bias_and_ignores_implausible_forecasts(spark):
    rnd = random.Random(5)
    rows = []
    for i in range(48 * 30):
        t = T0 + timedelta(minutes=30 * i)
        f = 150 + rnd.randint(-40, 40)
        slot = i % 48
        actual = f + (25 if slot >= 24 else -25) + rnd.randint(-3, 3)
        if i in (48 * 5, 48 * 28):  # one of them before the cutoff, where it is neither learned from nor scored
            f = 9999
        rows.append((t.strftime("%Y-%m-%dT%H:%MZ"), "x", f, actual, "moderate", T0, t.date()))
    raw = spark.createDataFrame(rows, schemas.RAW_NATIONAL_INTENSITY)
    out = learning.actual_from_forecast_model(raw, cutoff=date(2022, 1, 21))
    forecast = {r[0]: r[1] for r in learning.national_periods_with_batch(raw).select("period_from", "forecast").collect()}
    res = out.collect()
    first = T0 + timedelta(days=(date(2022, 1, 21) - T0.date()).days)
    assert {r.period_from for r in res} == {p for p in forecast if p >= first}
    model = sum(abs(r.actual - r.predicted) for r in res) / len(res)
    base = sum(abs(r.actual - forecast[r.period_from]) for r in res) / len(res)
    assert model <= 0.9 * base


def test_lake_round_trip_and_reconcile(spark, tmp_root):
    staged = spark.createDataFrame(
        [("2022-01-01T00:00Z", "x", 195, 193, "moderate", date(2022, 1, 1)),
         ("2022-01-01T00:30Z", "x", 200, 198, "moderate", date(2022, 1, 1)),
         ("2022-01-01T23:30Z", "x", 100, None, "low", date(2022, 1, 2))],
        "`from` string, `to` string, `intensity.forecast` int, `intensity.actual` int, "
        "`intensity.index` string, batch_date date")
    out, n = lake.lake_daily_intensity(spark, staged, tmp_root)
    rows = out.collect()
    assert n == 1 and len(rows) == 1
    r = rows[0]
    assert (r.periods_count, r.avg_forecast_intensity, r.min_actual_intensity) == (3, 165.0, 193)
    assert r.actual_completeness_pct == 4.2 and len(r.sk_daily_intensity) == 64
    assert os.path.isdir(os.path.join(tmp_root, "curated", "mart_daily_intensity", "period_date=2022-01-01"))
    mart = out.withColumn("periods_count", F.col("periods_count") + 1)
    rec = lake.reconcile_marts(out, mart, date(2022, 1, 1), date(2022, 1, 1)).first()
    assert rec.in_lake and rec.in_mart and not rec.count_ok and rec.forecast_ok and not rec.all_ok


def test_lake_fails_without_staged_rows(spark, tmp_root):
    empty = spark.createDataFrame([], "`from` string, `to` string, `intensity.forecast` int, "
                                      "`intensity.actual` int, `intensity.index` string, batch_date date")
    try:
        lake.lake_daily_intensity(spark, empty, tmp_root)
        raise AssertionError("expected a failure")
    except lake.NothingToPublish:
        pass


def test_drifted_files_round_trip(spark, tmp_root):
    specs = [("2022-01-01", pa.array([193, 198], pa.int64())), ("2022-01-02", pa.array([7.0, None])),
             ("2022-01-03", pa.nulls(2))]
    for day, actual in specs:
        folder = os.path.join(tmp_root, f"batch_date={day}")
        os.makedirs(folder)
        pq.write_table(pa.table({"from": ["a", "b"], "to": ["c", "d"], "intensity.forecast": [1, 2],
                                 "intensity.actual": actual, "intensity.index": ["low", "low"]}),
                       os.path.join(folder, "part-0.parquet"))
    schema = schemas.with_batch_date(schemas.STAGED_NATIONAL_INTENSITY)
    got = sorted(((str(r.batch_date), r["intensity.actual"])
                  for r in read_drifted_parquet(spark, tmp_root, schema).collect()), key=repr)
    assert got == sorted([("2022-01-01", 193), ("2022-01-01", 198), ("2022-01-02", 7), ("2022-01-02", None),
                          ("2022-01-03", None), ("2022-01-03", None)], key=repr)
    assert "batch_date" not in schemas.STAGED_NATIONAL_INTENSITY.fieldNames()


def test_drifted_fractions_are_reported(spark, tmp_root):
    os.makedirs(os.path.join(tmp_root, "batch_date=2022-01-02"))
    pq.write_table(pa.table({"intensity.actual": [7.5]}), os.path.join(tmp_root, "batch_date=2022-01-02", "part-0.parquet"))
    with pytest.raises(Exception, match="whole numbers"):
        read_drifted_parquet(spark, tmp_root, schemas.with_batch_date(schemas.STAGED_NATIONAL_INTENSITY)).collect()


def test_an_empty_run_keeps_the_lake_copy(spark, tmp_root):
    rows = spark.createDataFrame([("a", date(2022, 1, 2))], "x string, batch_date date")
    path = lake.publish_staged(spark, rows, tmp_root)
    with pytest.raises(lake.NothingToPublish):
        lake.publish_staged(spark, rows.limit(0), tmp_root)
    assert spark.read.parquet(path).count() == 1


def test_feed_files_and_day_files_round_trip(spark, tmp_root):
    body = json.dumps({"data": [{"from": "2022-01-01T00:00Z"}]})
    os.makedirs(os.path.join(tmp_root, "national_intensity"))
    with open(os.path.join(tmp_root, "national_intensity", "2022-01-01.json"), "w") as fh:
        fh.write(body)
    got = {(r.dataset, r.batch_date): (r.http_status, r.body, r.error is None)
           for r in read_feed_files(spark, tmp_root, date(2022, 1, 1), date(2022, 1, 2),
                                    datasets="national_intensity").collect()}
    assert got[("national_intensity", date(2022, 1, 1))] == (200, body, True)
    assert got[("national_intensity", date(2022, 1, 2))][0] is None
    assert read_feed_files(spark, tmp_root, date(2022, 1, 2), date(2022, 1, 1)).count() == 0
    # Day files hold one array each; a file that is not an array is reported, not lost.
    days = os.path.join(tmp_root, "raw")
    os.makedirs(os.path.join(days, "national_intensity"))
    with open(os.path.join(days, "national_intensity", "2022-01-01.json"), "w") as fh:
        json.dump([{"from": "a"}, {"from": "b"}], fh, indent=2)
    with open(os.path.join(days, "national_intensity", "2022-01-02.json"), "w") as fh:
        fh.write("{not json")
    rows = read_json_day_files(spark, days).collect()
    assert sorted((str(r.batch_date), r.position) for r in rows if r.position is not None) == \
        [("2022-01-01", 0), ("2022-01-01", 1)]
    assert [r.reason for r in rows if r.position is None] == ["not a JSON array"]
