"""History reports on small loaded rows built here (made up for the test)."""

from datetime import date, datetime

from gridmetrics.plans import reports

from tests import sample

L1, L2 = datetime(2022, 1, 2), datetime(2022, 1, 3)
D1, D2 = date(2022, 1, 1), date(2022, 1, 2)


def test_duplicates_conflicts_and_out_of_day_rows(spark):
    nat = [
        ("2022-01-01T23:30Z", "x", 100, None, "low", L1, D1),
        ("2022-01-01T23:30Z", "x", 100, 95, "low", L2, D2),     # carried by the next batch, actual filled
        ("2022-01-01T23:00Z", "x", 100, 90, "low", L1, D1),
        ("2022-01-01T23:00Z", "x", 100, 90, "low", L1, D1),     # an exact repeat
    ]
    raw = sample.raw_tables(spark, national=nat)
    dup = {r.from_date: (r.copies, r.batches, r.conflicting)
           for r in reports.duplicate_periods_report(raw["raw_national_intensity"]).collect()}
    assert dup == {"2022-01-01T23:30Z": (2, 2, True), "2022-01-01T23:00Z": (2, 1, False)}
    ood = [(r.table_name, r.batch_date, r.from_date, r.rows) for r in reports.out_of_day_records(raw).collect()]
    assert ood == [("raw_national_intensity", D2, "2022-01-01T23:30Z", 1)]


def test_missing_periods_and_coverage(spark):
    nat = [(f"2022-01-01T{h:02d}:{m:02d}Z", "x", 1, 1, "low", L1, D1) for h in range(24) for m in (0, 30)
           if (h, m) != (5, 30)]
    raw = sample.raw_tables(spark, national=nat)
    missing = [(r.dataset, r.region_id, r.period_from) for r in reports.missing_periods_report(raw).collect()
               if r.dataset == "national_intensity"]
    assert missing == [("national_intensity", 0, datetime(2022, 1, 1, 5, 30))]
    cov = {(r.table_name, r.batch_date): (r.rows, r.distinct_periods, r.regions, r.complete)
           for r in reports.coverage_calendar(raw).collect()}
    assert cov[("raw_national_intensity", D1)] == (47, 47, 1, False)
    assert cov[("raw_regional", D1)] == (1, 1, 1, False)


def test_freshness_gate_has_no_upper_bound(spark):
    nat = [("2022-01-10T00:00Z", "x", 1, 1, "low", L1, date(2022, 1, 10))]
    raw = sample.raw_tables(spark, national=nat)
    row = reports.freshness_gate(raw["raw_national_intensity"], date(2022, 1, 5)).first()
    assert (row.target_date, row.fresh_rows, row.passed) == (date(2022, 1, 4), 1, True)
    row = reports.freshness_gate(raw["raw_national_intensity"], date(2022, 1, 12)).first()
    assert (row.fresh_rows, row.passed) == (0, False)


def test_region_history_marks_the_latest_name_current(spark):
    from gridmetrics.plans.dimensions import dim_region_history
    # A made-up region renamed on day 2, and another region with two names seen last at the same time.
    reg = [("2022-01-01T00:00Z", "x", 1, "Old Operator", "North", 1, "low", "gas", 1.0, L1, D1),
           ("2022-01-02T00:00Z", "x", 1, "New Operator", "North", 1, "low", "gas", 1.0, L2, D2),
           ("2022-01-02T00:00Z", "x", 2, "Alpha", "South", 1, "low", "gas", 1.0, L2, D2),
           ("2022-01-02T00:00Z", "x", 2, "Beta", "South", 1, "low", "gas", 1.0, L2, D2)]
    raw = sample.raw_tables(spark, regional=reg)["raw_regional"]
    got = {(r.regionid, r.dnoregion): (r.valid_from, r.valid_to, r.is_current)
           for r in dim_region_history(raw).collect()}
    assert got[(1, "Old Operator")] == (datetime(2022, 1, 1), datetime(2022, 1, 1), False)
    assert got[(1, "New Operator")][2] is True
    assert got[(2, "Beta")][2] is True and got[(2, "Alpha")][2] is False
