"""Record validation against hand cases and against the same rules in plain Python."""

from __future__ import annotations

import json
import re
from datetime import date

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gridmetrics.constants import INTENSITY_INDEX_VALUES
from gridmetrics.functions.jsonvalues import strict_array
from gridmetrics.plans import validation

DAY = date(2022, 1, 1)


# The rules once more in plain Python, as an independent check.
def whole(x) -> int | None:
    """The 32-bit integer that a JSON value stands for, or None."""
    if isinstance(x, str):
        text = re.fullmatch(r"([+-]?[0-9]+(?:_[0-9]+)*)(?:[.]0+)?", x.strip())
        x = int(text[1]) if text else None
    elif isinstance(x, float):
        x = int(x) if x == int(x) else None
    return int(x) if x is not None and -(2 ** 31) <= x < 2 ** 31 else None


def is_share(x) -> bool:
    """True for a number, or text of one, from 0 to 100."""
    try:
        return x is not None and 0 <= float(x) <= 100
    except ValueError:
        return False


def run(spark, dataset, records):
    rows = [(dataset, DAY, 0 if dataset.startswith("regional") else None, i, json.dumps(r))
            for i, r in enumerate(records)]
    df = (spark.createDataFrame(rows, "dataset string, batch_date date, region_group int, position int, j string")
          .select("dataset", "batch_date", "region_group", "position", F.parse_json("j").alias("element")))
    kept = {r.position: r for r in validation.validate(df, dataset).collect()}
    rej = {r.position for r in validation.rejected(df).collect()}
    return kept, rej


def intensity(**kw):
    base = {"forecast": 231, "actual": 228, "index": "moderate"}
    base.update(kw)
    return {"from": "2022-01-01T00:00Z", "to": "2022-01-01T00:30Z", "intensity": base}


def test_intensity_cases(spark):
    # Records made up for the test, most of them deliberately malformed.
    recs = [intensity(), intensity(actual=None), intensity(index="extreme"),
            {"from": "a", "to": "b"}, intensity(forecast="231"), intensity(forecast=231.0),
            intensity(forecast=231.5), intensity(forecast=None), intensity(actual="x"),
            dict(intensity(), **{"from": 5}), intensity(index="Low"), 7,
            intensity(forecast=" 1_000 "), intensity(forecast="1e2"), intensity(forecast=True),
            intensity(forecast=2 ** 31), dict(intensity(), extra={"a": 1})]
    expected_kept = {0, 1, 4, 5, 12, 14, 16}
    kept, rej = run(spark, "national_intensity", recs)
    assert set(kept) == expected_kept
    assert rej == set(range(len(recs))) - expected_kept
    assert kept[1].actual is None and kept[4].forecast == 231 and kept[12].forecast == 1000
    assert kept[14].forecast == 1
    missing_actual = intensity()
    del missing_actual["intensity"]["actual"]
    kept, _ = run(spark, "national_intensity", [missing_actual])
    assert kept[0].actual is None


def test_numbers_just_beside_a_whole_one_are_rejected(spark):
    kept, _ = run(spark, "national_intensity", [intensity(forecast=231.0000001), intensity(forecast=231.0)])
    assert set(kept) == {1}


def test_text_after_the_json_value_makes_a_body_unusable(spark):
    # Bodies made up for the test.
    bodies = ['{"data":[1]}', ' {"data":[]} ', '{"data":[1]} xyz', '{"data":[1]}]', '{"data":[1]},{"data":[2]}', '{"data":[1]}],[1', None]
    rows = spark.createDataFrame(list(enumerate(bodies)), "i int, body string")
    got = rows.select("i", strict_array(F.col("body"), ".data").isNotNull().alias("ok")).collect()
    assert {r.i for r in got if r.ok} == {0, 1}


def test_generation_cases(spark):
    base = {"from": "2022-01-01T00:00Z", "to": "2022-01-01T00:30Z"}
    recs = [dict(base, generationmix=[{"fuel": "gas", "perc": 41.3}, {"fuel": "wind", "perc": 25.0}]),
            dict(base, generationmix=[{"fuel": "gas", "perc": 150.0}]),
            dict(base, generationmix=[{"fuel": "gas", "perc": -5.0}]),
            dict(base, generationmix=[{"fuel": "gas", "perc": 0}, {"fuel": "wind", "perc": 100}]),
            dict(base, generationmix=[]),
            dict(base, generationmix=[{"fuel": " Wind ", "perc": "12.5"}]),
            dict(base, generationmix=[{"fuel": 3, "perc": 1.0}])]
    kept, rej = run(spark, "national_generation_mix", recs)
    assert set(kept) == {0, 3, 4, 5} and rej == {1, 2, 6}
    assert kept[5].generationmix[0].fuel == " Wind " and kept[5].generationmix[0].perc == 12.5
    assert kept[4].generationmix == []


def region(rid=1, mix=None, **intensity_kw):
    i = {"forecast": 42, "index": "very low"}
    i.update(intensity_kw)
    return {"regionid": rid, "dnoregion": "Op", "shortname": "North", "intensity": i,
            "generationmix": mix if mix is not None else [{"fuel": "wind", "perc": 80.0}]}


def test_regional_one_bad_value_rejects_the_period(spark):
    base = {"from": "2022-01-01T00:00Z", "to": "2022-01-01T00:30Z"}
    recs = [dict(base, regions=[region(1), region(2)]),
            dict(base, regions=[region(1), region(2, mix=[{"fuel": "gas", "perc": 150}])]),
            dict(base, regions=[region("3"), region(4, actual=None)]),
            dict(base, regions=[region(5, index="extreme")]),
            dict(base, regions=[]),
            dict(base, regions=[dict(region(6), dnoregion=None)])]
    kept, rej = run(spark, "regional_intensity_generation_mix", recs)
    assert set(kept) == {0, 2, 4} and rej == {1, 3, 5}
    assert [r.regionid for r in kept[2].regions] == [3, 4]
    assert kept[0].regions[0].intensity.actual is None


# Values a feed might send for an integer or a share, good and bad alike; made up for the test.
json_values = st.one_of(
    st.integers(min_value=-(2 ** 33), max_value=2 ** 33), st.booleans(), st.none(),
    st.floats(allow_nan=False, allow_infinity=False, min_value=-1e12, max_value=1e12),
    st.sampled_from(["231", " 231 ", "231.0", "1_000", "1e2", "x", "", "-7", "12.5", "+3", "1__0"]),
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(json_values, json_values,
                          st.sampled_from(["low", "Low", "very high", "extreme"])), min_size=1, max_size=8))
def test_intensity_matches_model(spark, cases):
    recs = [intensity(forecast=f, actual=a, index=i) for f, a, i in cases]
    kept, _ = run(spark, "national_intensity", recs)
    for pos, (rec, (f, a, i)) in enumerate(zip(recs, cases)):
        good = whole(f) is not None and (a is None or whole(a) is not None) and i in INTENSITY_INDEX_VALUES
        assert (pos in kept) == good, rec
        if pos in kept:
            assert (kept[pos].forecast, kept[pos].actual) == (whole(f), whole(a))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(st.tuples(st.sampled_from(["gas", 5, None]), json_values), max_size=3),
                min_size=1, max_size=6))
def test_generation_matches_model(spark, mixes):
    base = {"from": "2022-01-01T00:00Z", "to": "2022-01-01T00:30Z"}
    recs = [dict(base, generationmix=[{"fuel": f, "perc": p} for f, p in mix]) for mix in mixes]
    kept, _ = run(spark, "national_generation_mix", recs)
    for pos, mix in enumerate(mixes):
        assert (pos in kept) == all(isinstance(f, str) and is_share(p) for f, p in mix), mix
