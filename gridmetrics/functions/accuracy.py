"""Forecast error measures of one period."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridmetrics.constants import ACCURATE_MAX_ERROR, CLOSE_MAX_ERROR


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def forecast_error(actual, forecast) -> Column:
    """Signed error: actual minus forecast."""
    return _col(actual) - _col(forecast)


def pct_error(actual, forecast, places: int = 2) -> Column:
    """|actual - forecast| x 100 / actual as an exact decimal rounded to `places`; NULL when actual is 0."""
    a = _col(actual)
    err = F.abs(_col(actual) - _col(forecast)).cast("decimal(20,0)") * F.lit(100).cast("decimal(5,0)")
    return F.round(F.try_divide(err, F.when(a != 0, a.cast("decimal(20,0)"))), places)


def accuracy_band(actual, forecast, accurate_max: int = ACCURATE_MAX_ERROR,
                  close_max: int = CLOSE_MAX_ERROR) -> Column:
    """'accurate' up to accurate_max unsigned error, 'close' up to close_max, else 'off' (NULL too)."""
    e = F.abs(_col(actual) - _col(forecast))
    return (F.when(e <= accurate_max, "accurate")
            .when(e <= close_max, "close")
            .otherwise("off"))
