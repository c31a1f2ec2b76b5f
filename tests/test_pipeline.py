"""Zones and reloads: days are replaced whole, reruns change nothing, failed fetches keep old days."""

from __future__ import annotations

import json
import os
from datetime import date, datetime

from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from gridmetrics import schemas
from gridmetrics.plans import ingest, pipeline
from gridmetrics.sources import zones

from tests import sample

D1, D2 = date(2022, 1, 1), date(2022, 1, 2)


def body(records):
    return json.dumps({"data": records})


def nat(day: str, hhmm: str, forecast: int, actual=None):
    return {"from": f"{day}T{hhmm}Z", "to": f"{day}T{hhmm}Z",
            "intensity": {"forecast": forecast, "actual": actual, "index": "moderate"}}


def feed(spark, rows):
    return spark.createDataFrame(rows, schemas.FEED_RESPONSES)


def test_latest_good_fetch_wins_and_failures_are_counted(spark):
    # Responses made up for the test, including a broken body (NaN) and a timeout.
    f = feed(spark, [
        (1, "national_intensity", None, D1, datetime(2022, 1, 2, 2), 200, body([nat("2022-01-01", "00:00", 1)])),
        (2, "national_intensity", None, D1, datetime(2022, 1, 3, 2), 500, '{"error": "x"}'),
        (3, "national_intensity", None, D1, datetime(2022, 1, 4, 2), 200, '{"data": [NaN]}'),
        (4, "national_intensity", None, D1, datetime(2022, 1, 5, 2), None, None),
        (5, "national_intensity", None, D2, datetime(2022, 1, 3, 2), 200, '{"nodata": []}'),
    ])
    got = {(r.batch_date, r.fetches, r.failed, r.chosen_fetch_id) for r in ingest.latest_fetch_per_day(f).collect()}
    assert got == {(D1, 4, 2, 1), (D2, 1, 0, None)}
    outcomes = {r.batch_date: (r.ok, r.server_error, r.timeout, r.unusable)
                for r in ingest.fetch_outcome_summary(f).collect()}
    assert outcomes == {D1: (1, 1, 1, 1), D2: (0, 0, 0, 1)}


def test_day_filter_only_for_mix_and_regional(spark):
    mix = [{"from": "2022-01-01T00:00Z", "to": "x", "generationmix": []},
           {"from": "2022-01-01T23:30Z", "to": "x", "generationmix": []},
           {"from": "2022-01-02T00:00Z", "to": "x", "generationmix": []},
           {"to": "x"}, 5]
    f = feed(spark, [
        (1, "national_generation_mix", None, D1, datetime(2022, 1, 2), 200, body(mix)),
        (2, "national_intensity", None, D1, datetime(2022, 1, 2), 200,
         body([nat("2021-12-31", "23:30", 1), nat("2022-01-01", "00:00", 2)])),
    ])
    rows = ingest.ingest_feed_days(f).collect()
    mix_pos = sorted(r.position for r in rows if r.dataset == "national_generation_mix")
    assert mix_pos == [0, 1, 3, 4]
    assert sorted(r.position for r in rows if r.dataset == "national_intensity") == [0, 1]


def test_range_run_reloads_days_idempotently(spark, tmp_root):
    day1 = [nat("2022-01-01", f"{h:02d}:00", 100 + h, 90 + h) for h in range(3)]
    # Made up for the test: one good day and one failed fetch ("oops" is not a real body).
    f = feed(spark, [
        (1, "national_intensity", None, D1, datetime(2022, 1, 2, 2), 200, body(day1)),
        (2, "national_intensity", None, D2, datetime(2022, 1, 3, 2), 500, "oops"),
    ])
    history = sample.raw_tables(spark, national=[
        ("2022-01-01T05:00Z", "2022-01-01T05:30Z", 1, 1, "low", sample.LOADED, D1),
        ("2022-01-02T05:00Z", "2022-01-02T05:30Z", 2, 2, "low", sample.LOADED, D2)])
    loaded_at = datetime(2022, 1, 10)
    out, _ = pipeline.range_run(spark, f, history, tmp_root, D1, D2, loaded_at, skip_transform=True)
    summary = {(r.dataset, r.batch_date): (r.records, r.valid, r.staged, r.loaded) for r in out.collect()}
    assert summary == {("national_intensity", D1): (3, 3, 3, 3)}
    p = pipeline.FeedPipeline(spark, tmp_root)
    first = sorted(map(tuple, p.raw_table("raw_national_intensity").collect()))
    pipeline.range_run(spark, f, history, tmp_root, D1, D2, loaded_at, skip_transform=True)
    second = sorted(map(tuple, p.raw_table("raw_national_intensity").collect()))
    assert first == second
    by_day = {}
    for r in second:
        by_day.setdefault(r[-1], []).append(r)
    # Day 1 was replaced by the fetched rows; day 2 had no good fetch and is untouched.
    assert len(by_day[D1]) == 3 and len(by_day[D2]) == 1 and by_day[D2][0][2] == 2


def test_reversed_range_does_nothing(spark, tmp_root):
    f = feed(spark, [(1, "national_intensity", None, D1, datetime(2022, 1, 2), 200, body([]))])
    out, models = pipeline.range_run(spark, f, sample.raw_tables(spark), tmp_root, D2, D1, datetime(2022, 1, 3))
    assert out.count() == 0 and models is None


def test_backfill_windows():
    ws = pipeline.backfill_windows(date(2025, 10, 1), date(2026, 3, 31))
    assert len(ws) == 13 and ws[0] == (date(2025, 10, 1), date(2025, 10, 14))
    assert ws[-1][1] == date(2026, 3, 31)
    assert pipeline.backfill_windows(date(2022, 1, 2), date(2022, 1, 1)) == []


def test_validated_records_export_as_json_lines(spark, tmp_root):
    # Made-up responses for the test.
    f = feed(spark, [(1, "national_intensity", None, D1, datetime(2022, 1, 2), 200,
                      body([nat("2022-01-01", "00:00", 1), nat("2022-01-01", "00:30", 2, 3)]))])
    p = pipeline.FeedPipeline(spark, tmp_root + "/zones")
    p.ingest(f)
    p.validate(D1, D1)
    p.export_validated_json("national_intensity", D1, D1, tmp_root + "/json")
    back = spark.read.json(tmp_root + "/json").orderBy("position").collect()
    assert [(r.forecast, r.actual) for r in back] == [(1, None), (2, 3)]
    text = "".join(open(os.path.join(dp, fn)).read() for dp, _, fs in os.walk(tmp_root + "/json")
                    for fn in fs if fn.endswith(".json"))
    assert '"actual":null' in text


def test_daily_run_stops_at_a_closed_freshness_gate(spark, tmp_root):
    import pytest
    # Made-up feed: the only fetch for the day failed, and history ends two days earlier.
    f = feed(spark, [(1, "national_intensity", None, date(2022, 1, 5), datetime(2022, 1, 6), 500, "down")])
    with pytest.raises(pipeline.FreshnessGateClosed):
        pipeline.daily_run(spark, f, sample.raw_tables(spark), tmp_root, date(2022, 1, 6), datetime(2022, 1, 6))
    assert not os.path.exists(os.path.join(tmp_root, "models"))


def test_daily_run_rebuilds_after_loading_the_day(spark, tmp_root):
    day = [nat("2022-01-02", f"{h:02d}:00", 100 + h, 100) for h in range(4)]
    f = feed(spark, [(1, "national_intensity", None, D2, datetime(2022, 1, 3, 2), 200, body(day))])
    models = pipeline.daily_run(spark, f, sample.raw_tables(spark), tmp_root, date(2022, 1, 3), datetime(2022, 1, 3))
    row = models.mart_daily_intensity.where((F.col("period_date") == D2) & (F.col("region_id") == 0)).first()
    assert row.periods_count == 4 and row.avg_actual_intensity == 100.0


def test_backfill_counts_rows_per_window(spark, tmp_root):
    # Made-up fetches on days 1 and 16: they fall in the first and second 14-day windows.
    d16 = date(2022, 1, 16)
    f = feed(spark, [
        (1, "national_intensity", None, D1, datetime(2022, 1, 2), 200, body([nat("2022-01-01", "00:00", 1)])),
        (2, "national_intensity", None, d16, datetime(2022, 1, 17), 200,
         body([nat("2022-01-16", "00:00", 1), nat("2022-01-16", "00:30", 2)])),
    ])
    got = [tuple(r) for r in pipeline.backfill(spark, f, sample.raw_tables(spark), tmp_root, D1, date(2022, 1, 20),
                                               datetime(2022, 1, 21)).orderBy("window_start").collect()]
    assert got == [(D1, date(2022, 1, 14), 14, 1), (date(2022, 1, 15), date(2022, 1, 20), 6, 2)]


def test_raw_records_export_as_json_text(spark, tmp_root):
    # Made-up response for the test, with one malformed record kept as sent.
    recs = [nat("2022-01-01", "00:00", 1), {"from": 5}, nat("2022-01-01", "00:30", 2)]
    f = feed(spark, [(1, "national_intensity", None, D1, datetime(2022, 1, 2), 200, body(recs))])
    p = pipeline.FeedPipeline(spark, tmp_root + "/zones")
    p.ingest(f)
    p.export_raw_json(D1, D1, tmp_root + "/raw")
    lines = spark.read.text(tmp_root + "/raw").where("dataset = 'national_intensity'").collect()
    assert sorted(json.loads(r.value)["from"] for r in lines if isinstance(json.loads(r.value)["from"], str)) == \
        ["2022-01-01T00:00Z", "2022-01-01T00:30Z"]
    assert len(lines) == 3


def test_stored_fetch_errors_name_the_recovery_and_are_replaced_by_day(spark, tmp_root):
    # Made-up fetches: a timeout and a server error on day 1, one recovered; an unusable body on day 2.
    good = body([nat("2022-01-01", "00:00", 1)])
    first = [(1, "national_intensity", None, D1, datetime(2022, 1, 2), None, None),
             (2, "national_intensity", None, D1, datetime(2022, 1, 3), 200, good),
             (3, "national_intensity", None, D1, datetime(2022, 1, 4), 500, "down"),
             (4, "national_intensity", None, D2, datetime(2022, 1, 4), 200, good + " tail")]
    p = pipeline.FeedPipeline(spark, tmp_root)
    p.ingest(feed(spark, first))
    got = {r.fetch_id: (r.kind, r.recovered_by, bool(r.error)) for r in p.fetch_errors().collect()}
    assert got == {1: ("timeout", 2, True), 3: ("server_error", None, True), 4: ("unusable", None, True)}
    p.ingest(feed(spark, first[1:2]))
    assert [r.fetch_id for r in p.fetch_errors().collect()] == [4]


def test_later_run_reuses_the_stored_raw_zone(spark, tmp_root):
    f = feed(spark, [(1, "national_intensity", None, D1, datetime(2022, 1, 2), 200, body([nat("2022-01-01", "00:00", 1)]))])
    run = lambda **skip: pipeline.range_run(spark, f, sample.raw_tables(spark), tmp_root, D1, D1, datetime(2022, 1, 3),
                                            skip_transform=True, **skip)[0].collect()
    assert run() == run(skip_ingest=True) != []


def test_small_days_are_written_by_many_tasks(spark, tmp_root):
    rows = spark.range(64).selectExpr("id AS position", "date_add(DATE'2022-01-01', int(id)) AS batch_date")
    folder = os.path.join(tmp_root, "zone")
    zones.write_days(rows, folder, ["batch_date"])
    tasks = {name[:10] for _, _, names in os.walk(folder) for name in names if name.startswith("part-")}
    assert len(tasks) > 1
    assert zones.read_days(spark, folder).count() == 64


def test_days_without_rejects_write_no_files_but_replace_old_ones(spark, tmp_root):
    p = pipeline.FeedPipeline(spark, tmp_root)
    late = datetime(2022, 1, 4)
    p.ingest(feed(spark, [(1, "national_intensity", None, D1, late, 200, body([{"from": 5}])),
                          (2, "national_intensity", None, D2, late, 200, body([nat("2022-01-02", "00:00", 1)]))]))
    p.validate(D1, D2)
    rejected = os.path.join(tmp_root, "rejected", "dataset=national_intensity")
    assert [n for n in os.listdir(rejected) if n[0] != "."] == ["batch_date=2022-01-01"]
    p.ingest(feed(spark, [(3, "national_intensity", None, D1, late, 200, body([nat("2022-01-01", "00:00", 1)]))]))
    p.validate(D1, D2)
    assert zones.read_days(spark, os.path.join(tmp_root, "rejected")).count() == 0
