"""Streaming jobs on fetch files built here: late fetches replace days, restarts add nothing.

All responses are made up for the tests.
"""

from __future__ import annotations

import json
import os
from datetime import date, datetime

from gridmetrics import schemas
from gridmetrics.plans import ingest
from gridmetrics.streaming import feed_stream

D1 = date(2022, 1, 1)


def nat(hhmm, forecast, actual):
    return {"from": f"2022-01-01T{hhmm}Z", "to": "x",
            "intensity": {"forecast": forecast, "actual": actual, "index": "moderate"}}


def arrive(spark, folder, rows):
    spark.createDataFrame(rows, schemas.FEED_RESPONSES).coalesce(1).write.mode("append").parquet(folder)


def test_late_fetch_replaces_the_day_and_restart_adds_nothing(spark, tmp_root):
    files, root, ckpt = (os.path.join(tmp_root, n) for n in ("files", "out", "ckpt"))
    first = json.dumps({"data": [nat("00:00", 100, None), nat("00:30", 110, None), {"from": 5}]})
    arrive(spark, files, [(1, "national_intensity", None, D1, datetime(2022, 1, 2, 2), 200, first),
                          (2, "national_intensity", None, D1, datetime(2022, 1, 2, 3), 500, "made-up error")])
    out = feed_stream.stream_feed_ingest(spark, files, root, ckpt)
    assert sorted(r.position for r in out.collect()) == [0, 1]
    daily = feed_stream.stream_daily_intensity(spark, files, root + "-d", ckpt + "-d")
    assert [(r.periods, r.avg_actual) for r in daily.collect()] == [(2, None)]
    # A refetch two days later fills the actuals; an older, late-arriving fetch must not win.
    later = json.dumps({"data": [nat("00:00", 100, 90), nat("00:30", 110, 100)]})
    older = json.dumps({"data": [nat("00:00", 1, 1)]})
    arrive(spark, files, [(3, "national_intensity", None, D1, datetime(2022, 1, 4, 2), 200, later),
                          (4, "national_intensity", None, D1, datetime(2022, 1, 1, 2), 200, older)])
    out = feed_stream.stream_feed_ingest(spark, files, root, ckpt)
    assert sorted(r.position for r in out.collect()) == [0, 1]
    daily = feed_stream.stream_daily_intensity(spark, files, root + "-d", ckpt + "-d")
    assert [(r.periods, r.avg_actual, r.actual_completeness_pct) for r in daily.collect()] == [(2, 95.0, 4.2)]
    # Restarting with nothing new changes nothing.
    again = feed_stream.stream_feed_ingest(spark, files, root, ckpt)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, out.collect()))


def test_quarantine_is_append_only_without_repeats(spark, tmp_root):
    files, root, ckpt = (os.path.join(tmp_root, n) for n in ("files", "out", "ckpt"))
    bad_record = json.dumps({"data": [nat("00:00", "x", None)]})
    arrive(spark, files, [(1, "national_intensity", None, D1, datetime(2022, 1, 2), 200, bad_record),
                          (2, "national_intensity", None, D1, datetime(2022, 1, 2), None, None)])
    feed_stream.stream_quarantine(spark, files, root, ckpt)
    arrive(spark, files, [(3, "national_intensity", None, D1, datetime(2022, 1, 3), 200, "{not json")])
    got = sorted((r.fetch_id, r.kind, r.position) for r in
                 feed_stream.stream_quarantine(spark, files, root, ckpt).collect())
    assert got == [(1, "record", 0), (2, "fetch", None), (3, "fetch", None)]


def test_a_backlog_of_small_files_takes_one_micro_batch(spark, tmp_root):
    files, root, ckpt = (os.path.join(tmp_root, n) for n in ("files", "out", "ckpt"))
    for i in range(3):
        arrive(spark, files, [(i, "national_intensity", None, D1, datetime(2022, 1, 2, i), 500, "made-up error")])
    assert feed_stream.stream_quarantine(spark, files, root, ckpt).count() == 3
    assert [n for n in os.listdir(os.path.join(ckpt, "commits")) if n.isdigit()] == ["0"]


def test_chosen_fetches_of_many_days_take_few_files(spark, tmp_root):
    state = feed_stream.ChosenFetches(spark, os.path.join(tmp_root, "chosen"))
    for hour in (2, 3, 2):
        state.save(spark.createDataFrame([("national_intensity", date(2022, 1, d), None, datetime(2022, 2, 1, hour), hour)
                                          for d in range(1, 31)], feed_stream.CHOSEN_SCHEMA))
    assert {r.fetch_id for r in state.read().collect()} == {3} and state.read().count() == 30
    assert sum(n.startswith("part-") for _, _, names in os.walk(state.path) for n in names) < 30


def test_each_response_is_parsed_once(spark):
    good = json.dumps({"data": [nat("00:00", 100, None), nat("00:30", 110, None)]})
    bodies = [(200, good), (200, '{"data": []}'), (200, good + " made-up tail"), (500, good), (None, None)]
    feed = spark.createDataFrame([(i, "national_intensity", None, D1, datetime(2022, 1, 2), status, body)
                                  for i, (status, body) in enumerate(bodies)], schemas.FEED_RESPONSES)
    parsed = ingest.parsed_fetches(feed)
    assert sorted((r.fetch_id, r.outcome, r.position) for r in parsed.where("fetch_id < 1 OR position IS NULL").collect()) == [
        (0, "ok", 0), (0, "ok", 1), (1, "ok", None), (2, "unusable", None), (3, "server_error", None), (4, "timeout", None)]
    for rows in (parsed.where("outcome <> 'ok'"), ingest.classify_fetches(feed)):
        assert rows._jdf.queryExecution().optimizedPlan().toString().count("parseJson") == 1
