"""Sequential measures against plain Python folds over small series that the tests build."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from gridmetrics.plans import series
from gridmetrics.plans.analytics import index_transition_counts, greenest_window_per_day

T0 = datetime(2022, 1, 1)


def periods_df(spark, values):
    """National periods every 30 minutes from T0; None values leave a gap in the series."""
    rows = []
    for i, (f, a) in enumerate(values):
        if f == "gap":
            continue
        t = T0 + timedelta(minutes=30 * i)
        rows.append((t, t.date(), f, a))
    return spark.createDataFrame(rows, "period_from timestamp_ntz, period_date date, forecast int, actual int")


def test_ewma_matches_sequential_fold_across_days_and_gaps(spark):
    vals = [(None, None)] * 3 + [(100 + (i * 7) % 50, None) for i in range(150)]
    vals[60] = (None, None)
    vals[70] = ("gap", None)
    got = {r.period_from: r.smoothed for r in series.ewma_intensity(periods_df(spark, vals)).collect()}
    s = None
    for i, (f, _) in enumerate(vals):
        if f == "gap":
            continue
        if f is not None:
            s = float(f) if s is None else 0.1 * f + 0.9 * s
        t = T0 + timedelta(minutes=30 * i)
        assert (got[t] is None) == (s is None)
        if s is not None:
            assert abs(got[t] - s) < 1e-9


def test_interpolation_fills_between_known_actuals(spark):
    vals = [(1, None), (1, 240), (1, None), (1, None), (1, 254)] + [(1, None)] * 100 + [(1, 300), (1, None)]
    got = {r.period_from: (r.actual_filled, r.filled)
           for r in series.actual_gap_interpolation(periods_df(spark, vals)).collect()}
    def at(i):
        return got[T0 + timedelta(minutes=30 * i)]

    assert at(0) == (None, False) and at(1) == (240, False)
    assert at(2) == (245, True) and at(3) == (249, True)
    assert at(len(vals) - 1) == (None, False)
    # Across midnight: linear in time between 254 (index 4) and 300 (index 105).
    assert at(50)[0] == int(254 + (300 - 254) * (50 - 4) / (105 - 4) + 0.5)


def intensity_rows(spark, regions):
    rows = []
    for rid, idxs in regions.items():
        for i, idx in enumerate(idxs):
            if idx == "gap":
                continue
            t = T0 + timedelta(minutes=30 * i)
            rows.append((t, t + timedelta(minutes=30), t.date(), rid, 10 * i, None, idx))
    return spark.createDataFrame(rows, "period_from timestamp_ntz, period_to timestamp_ntz, period_date date, "
                                       "region_id int, forecast_intensity int, actual_intensity int, "
                                       "intensity_index string")


def brute_streaks(idxs):
    best = {}
    i = 0
    while i < len(idxs):
        if idxs[i] in ("low", "very low"):
            j = i
            while j + 1 < len(idxs) and idxs[j + 1] in ("low", "very low"):
                j += 1
            day = (T0 + timedelta(minutes=30 * i)).date()
            n = j - i + 1
            if day not in best or n > best[day][0]:
                best[day] = (n, T0 + timedelta(minutes=30 * i))
            i = j + 1
        else:
            i += 1
    return best


def test_streaks_cross_midnight_and_break_on_gaps(spark):
    idx = (["high"] * 40 + ["low"] * 60 + ["moderate"] + ["very low"] * 3 + ["gap"] + ["low"] * 100 + ["high"])
    got = {(r.region_id, r.period_date): (r.longest_periods, r.streak_start)
           for r in series.low_carbon_streaks(intensity_rows(spark, {7: idx})).collect()}
    exp = {(7, d): v for d, v in brute_streaks(idx).items()}
    assert got == exp


def test_transitions_need_the_next_half_hour(spark):
    idx = ["low", "low", "high", "gap", "high", "moderate"]
    got = {(r.from_index, r.to_index): r.transitions
           for r in index_transition_counts(intensity_rows(spark, {1: idx})).collect()}
    assert got == {("low", "low"): 1, ("low", "high"): 1, ("high", "moderate"): 1}


def test_greenest_window_needs_six_periods(spark):
    idx = ["low"] * 12
    rows = intensity_rows(spark, {1: idx})
    got = greenest_window_per_day(rows).collect()
    assert len(got) == 1 and got[0].window_start == T0 and got[0].window_avg == 25.0
