"""Calendar attributes of a date, as the date dimension exposes them."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_of_week(d) -> Column:
    """Weekday number with Sunday as 0 and Saturday as 6."""
    return (F.dayofweek(_col(d)) - 1).cast("int")


def is_weekend(d) -> Column:
    """True on Saturday and Sunday."""
    return day_of_week(d).isin(0, 6)


def day_name(d) -> Column:
    """Full English day name, space-padded to nine characters ('Saturday ')."""
    return F.rpad(F.date_format(_col(d), "EEEE"), 9, " ")


def month_name(d) -> Column:
    """Full English month name, space-padded to nine characters ('January  ')."""
    return F.rpad(F.date_format(_col(d), "MMMM"), 9, " ")
