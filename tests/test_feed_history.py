"""What the feed said over time, against plain Python; all responses are made up for the tests."""

from __future__ import annotations

import json
from collections import Counter
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from gridmetrics import schemas
from gridmetrics.constants import NATIONAL_GENERATION, NATIONAL_INTENSITY, REGIONAL
from gridmetrics.functions.jsonvalues import strict_array
from gridmetrics.plans import field_profile, pipeline, revisions
from gridmetrics.sources.feed import read_feed_files, write_feed_files
from gridmetrics.streaming import feed_stream

DAY = date(2025, 3, 1)


def national(*values, day=DAY):
    """One record per (half-hour, forecast, actual)."""
    return {"data": [{"from": f"{day}T{h // 2:02}:{h % 2 * 30:02}Z", "to": "x",
                      "intensity": {"forecast": f, "actual": a, "index": "low"}} for h, f, a in values]}


def regional(*values, day=DAY):
    """One record per half-hour with (region, forecast) pairs."""
    return {"data": [{"from": f"{day}T{h // 2:02}:{h % 2 * 30:02}Z", "to": "x", "regions": [
        {"regionid": r, "dnoregion": "Op", "shortname": "S", "intensity": {"forecast": f, "index": "low"},
         "generationmix": [{"fuel": "wind", "perc": 10}]} for r, f in regions]} for h, regions in values]}


FETCHES = [  # dataset, region group, status, body
    (NATIONAL_INTENSITY, None, 200, national((0, 100, None), (1, 90, None), (0, 999, 1))),
    (NATIONAL_INTENSITY, None, 500, "down"),
    (NATIONAL_INTENSITY, None, 200, national((0, 100, 104))),
    (NATIONAL_INTENSITY, None, 200, national((0, 100, None), (1, 90, None))),
    (NATIONAL_INTENSITY, None, 200, national((1, 90, None), (2, "oops", 5))),
    (REGIONAL, 1, 200, regional((0, [(1, 50), (2, 60)]), (1, [(1, 51), (1, 77)]))),
    (REGIONAL, 1, 200, regional((0, [(1, 55)]))),
    (REGIONAL, 1, None, None),
    (REGIONAL, 1, 200, regional((0, [(1, 50), (3, 1)]), (1, [(1, 52)]))),
    (REGIONAL, None, 200, regional((0, [(9, 5)]))),
]


@pytest.fixture(scope="module")
def feed(spark):
    rows = [(i, ds, group, DAY, datetime(2025, 3, 1, 12) + timedelta(hours=5 * i), status, b if b is None or isinstance(b, str) else json.dumps(b))
            for i, (ds, group, status, b) in enumerate(FETCHES)]
    return spark.createDataFrame(rows, schemas.FEED_RESPONSES)


def at(i):
    return datetime(2025, 3, 1, 12) + timedelta(hours=5 * i)


def test_only_a_text_that_is_one_json_value_counts(spark):
    texts = ['{"data":[1]}', ' {"data":[1]}\n', '{"data":[1]},5]', '{"data":[1]},[]] junk', '{"data":[1]} {}', '{"data":[1]},"x"]', "", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    good = df.where(strict_array(F.col("t"), ".data").isNotNull())
    assert {r.i for r in good.collect()} == {0, 1}


def test_versions_change_only_when_the_values_do(feed):
    got = {}
    for r in revisions.intensity_version_history(feed).orderBy("version").collect():
        got.setdefault((r.region_id, r["from"][11:16]), []).append((r.version, r.known_from, r.known_to, r.forecast, r.actual))
    assert got == {
        (0, "00:00"): [(1, at(0), at(2), 100, None), (2, at(2), at(3), 100, 104), (3, at(3), None, 100, None)],
        (0, "00:30"): [(1, at(0), None, 90, None)],
        (1, "00:00"): [(1, at(5), at(6), 50, None), (2, at(6), at(8), 55, None), (3, at(8), None, 50, None)],
        (1, "00:30"): [(1, at(5), at(8), 51, None), (2, at(8), None, 52, None)],
        (2, "00:00"): [(1, at(5), None, 60, None)], (3, "00:00"): [(1, at(8), None, 1, None)],
        (9, "00:00"): [(1, at(9), None, 5, None)]}


def test_regional_revisions_compare_the_first_and_the_last_fetch(feed):
    got = revisions.regional_forecast_revision_report(feed).collect()
    assert {(r.region_group, r["from"][11:16], r.regionid, r.first_forecast, r.last_forecast, r.forecast_changed) for r in got} == {
        (1, "00:00", 1, 50, 50, False), (1, "00:30", 1, 51, 52, True)}
    assert len(got) == 2


def test_every_field_and_type_is_counted(spark):
    deep = {"from": f"{DAY}T00:00Z", "é x": [[{"a": None}, 1.5], True], "A": "1", "a": {}}
    rows = [(1, NATIONAL_GENERATION, None, DAY, at(0), 200, json.dumps({"data": [deep, 5]})),
            (2, NATIONAL_GENERATION, None, DAY + timedelta(days=1), at(1), 200, json.dumps({"data": [{"a": {}}, {"from": f"{DAY}T00:00Z"}]}))]
    got = field_profile.feed_field_profile(spark.createDataFrame(rows, schemas.FEED_RESPONSES)).collect()
    assert Counter({(r.path, r.json_type): r.occurrences for r in got}) == {
        ("$", "object"): 2, ("$", "number"): 1, ("$.from", "string"): 1, ("$.é x", "array"): 1, ("$.é x[]", "array"): 1,
        ("$.é x[]", "boolean"): 1, ("$.é x[][]", "object"): 1, ("$.é x[][]", "number"): 1, ("$.é x[][].a", "null"): 1,
        ("$.A", "string"): 1, ("$.a", "object"): 2}
    assert {(r.first_day, r.last_day) for r in got if r.path == "$.a"} == {(DAY, DAY + timedelta(days=1))}


def test_stored_responses_can_be_read_back(spark, feed, tmp_path):
    chosen = feed.where("fetch_id IN (3, 8)")
    write_feed_files(chosen, str(tmp_path))
    write_feed_files(chosen, str(tmp_path))
    got = read_feed_files(spark, str(tmp_path), DAY, DAY, regionGroups="1,2").where("body IS NOT NULL").collect()
    assert {(r.dataset, r.region_group, r.body) for r in got} == {(r.dataset, r.region_group, r.body) for r in chosen.collect()}
    assert len(got) == 2 and not list(tmp_path.glob("*/.[0-9a-f]*[0-9a-f]"))


def test_stored_days_run_again_without_the_feed(spark, feed, tmp_root):
    history = {n: spark.createDataFrame([], s) for n, s in schemas.RAW_TABLE_SCHEMAS.items() if n.startswith("raw")}
    first, _ = pipeline.range_run(spark, feed.where("fetch_id < 3"), history, tmp_root, DAY, DAY, at(20), skip_transform=True)
    first = first.collect()
    again, _ = pipeline.range_run(spark, None, history, tmp_root, DAY, DAY, at(21), skip_ingest=True, skip_transform=True)
    assert again.collect() == first and first[0].loaded == 1
    rows = pipeline.FeedPipeline(spark, tmp_root).raw_table("raw_national_intensity").collect()
    assert [(r.actual, r.loaded_at) for r in rows] == [(104, at(21))]


def test_a_stream_that_fails_before_its_daily_write_leaves_no_stale_day(spark, tmp_path, monkeypatch):
    """The second fetch moves all periods to another day; the first attempt to store that fails."""
    other = DAY + timedelta(days=1)
    files, root, ckpt = (str(tmp_path / n) for n in ("files", "out", "ckpt"))
    for i, day in enumerate((DAY, other)):
        row = (i, NATIONAL_INTENSITY, None, DAY, at(i), 200, json.dumps(national((0, 100, 1), day=day)))
        spark.createDataFrame([row], schemas.FEED_RESPONSES).coalesce(1).write.mode("append").parquet(files)
        if i:
            write = feed_stream.zones.write_days

            def failing(df, path, *args, **kw):
                if path.endswith("/daily"):
                    raise OSError("no space")
                write(df, path, *args, **kw)

            monkeypatch.setattr(feed_stream.zones, "write_days", failing)
            with pytest.raises(Exception, match="no space"):
                feed_stream.stream_daily_intensity(spark, files, root, ckpt)
            monkeypatch.undo()
        got = feed_stream.stream_daily_intensity(spark, files, root, ckpt).collect()
        assert [r.period_date for r in got] == [day]


def test_writing_tasks_hold_few_responses_at_once(spark, tmp_path, monkeypatch):
    from pyspark.sql.readwriter import DataFrameWriter
    setting, held, save = "spark.sql.execution.arrow.maxRecordsPerBatch", [], DataFrameWriter.save
    usual = spark.conf.get(setting)
    monkeypatch.setattr(DataFrameWriter, "save", lambda w, *a, **k: (held.append(int(spark.conf.get(setting))), save(w, *a, **k)))
    made_up = spark.range(40).coalesce(1).selectExpr(
        "'national_intensity' AS dataset", "date_add(DATE'2022-01-01', CAST(id AS int)) AS batch_date",
        "CAST(NULL AS int) AS region_group", "'{}' AS body")
    write_feed_files(made_up, str(tmp_path))
    assert held[0] < 40 and spark.conf.get(setting) == usual
    assert len(list((tmp_path / "national_intensity").glob("2022-*.json"))) == 40
