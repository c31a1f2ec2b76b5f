"""Column functions: keys, rounding, calendar, fuel, accuracy bands and period text."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from gridmetrics.functions import accuracy, calendar, fuel, keys, numeric, time


def one(spark, col, **lits):
    return spark.range(1).select(col.alias("v")).first()["v"]


def test_surrogate_keys(spark):
    assert one(spark, keys.surrogate_key_md5(F.lit(0))) == "cfcd208495d565ef66e7dff9f98764da"
    assert one(spark, keys.surrogate_key_md5(F.lit("wind"))) == "7e25b972e192b01004b62346ee9975a5"
    ts = F.lit("2022-01-01 00:00:00").cast("timestamp_ntz")
    assert one(spark, keys.surrogate_key_md5(ts, F.lit(0))) == "96b246f54f36618b28a9586fe7d2d600"
    d = F.lit(date(2022, 1, 1))
    assert one(spark, keys.surrogate_key_md5(d, F.lit(0))) == "edb5b32abacc1a52198dbb4cff4b11c7"
    # A NULL field is written as a marker, so it still changes the key.
    assert one(spark, keys.surrogate_key_md5(F.lit(None).cast("int"))) != one(spark, keys.surrogate_key_md5(F.lit("")))


def test_sha256_key_skips_nulls(spark):
    import hashlib
    expected = hashlib.sha256(b"2022-01-01||0").hexdigest()
    assert one(spark, keys.surrogate_key_sha256(F.lit(date(2022, 1, 1)), F.lit(0))) == expected


def test_exact_rounding(spark):
    assert float(one(spark, accuracy.pct_error(F.lit(160), F.lit(137)))) == 14.38
    assert one(spark, accuracy.pct_error(F.lit(0), F.lit(5))) is None
    assert float(one(spark, numeric.rounded_ratio(F.lit(3), F.lit(48), 100, 1))) == 6.3
    assert float(one(spark, numeric.rounded_ratio(F.lit(-1), F.lit(8), 1, 2))) == -0.13
    assert one(spark, numeric.rounded_ratio(F.lit(1), F.lit(0), 1, 2)) is None


@pytest.mark.parametrize("err,band", [(10, "accurate"), (11, "close"), (30, "close"), (31, "off"),
                                      (-10, "accurate"), (-31, "off")])
def test_accuracy_band(spark, err, band):
    assert one(spark, accuracy.accuracy_band(F.lit(100 + err), F.lit(100))) == band


def test_band_of_missing_forecast_is_off(spark):
    assert one(spark, accuracy.accuracy_band(F.lit(100), F.lit(None).cast("int"))) == "off"


def test_calendar(spark):
    d = F.lit(date(2022, 1, 1))
    row = spark.range(1).select(calendar.day_of_week(d).alias("w"), calendar.is_weekend(d).alias("we"),
                                calendar.day_name(d).alias("dn"), calendar.month_name(d).alias("mn")).first()
    assert (row.w, row.we, row.dn, row.mn) == (6, True, "Saturday ", "January  ")
    assert one(spark, calendar.day_of_week(F.lit(date(2022, 1, 2)))) == 0


def test_fuel(spark):
    assert one(spark, fuel.normalize_fuel_name(F.lit(" Wind "))) == "wind"
    assert one(spark, fuel.normalize_fuel_name(F.lit("WIND"))) == "wind"
    for name, cat in [("wind", "renewable"), ("biomass", "renewable"), ("gas", "fossil"),
                      ("coal", "fossil"), ("nuclear", "other"), ("imports", "other")]:
        assert one(spark, fuel.fuel_category(F.lit(name))) == cat


def test_period_text(spark):
    assert one(spark, time.parse_period(F.lit("2022-01-01T23:30Z"))) == datetime(2022, 1, 1, 23, 30)
    assert one(spark, time.period_day(time.parse_period(F.lit("2022-01-01T23:30Z")))) == date(2022, 1, 1)
    assert one(spark, time.try_parse_period(F.lit("2022-01-01 23:30"))) is None
    assert one(spark, time.try_parse_period(F.lit("2022-02-30T00:00Z"))) is None
    with pytest.raises(Exception, match="invalid"):
        one(spark, time.parse_period(F.lit("yesterday")))


def test_slots_and_period_numbers(spark):
    ts = time.parse_period(F.lit("2022-01-01T23:30Z"))
    assert one(spark, time.slot_of_day(ts)) == 47
    a = one(spark, time.period_number(time.parse_period(F.lit("2022-01-01T23:30Z"))))
    b = one(spark, time.period_number(time.parse_period(F.lit("2022-01-02T00:00Z"))))
    assert b - a == 1
