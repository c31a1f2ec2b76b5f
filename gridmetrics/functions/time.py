"""Period text parsing and time arithmetic on half-hour periods."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The feed writes a period bound as text such as 2022-01-01T00:30Z (UTC).
PERIOD_TEXT_PATTERN = "yyyy-MM-dd'T'HH:mm'Z'"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def period_form_ok(c) -> Column:
    """Whether text has the period form: 17 characters, 'T' at 11 and 'Z' at 17."""
    c = _col(c)
    return (F.length(c) == 17) & (F.substring(c, 11, 1) == "T") & (F.substring(c, 17, 1) == "Z") \
        & (F.substring(c, 5, 1) == "-") & (F.substring(c, 14, 1) == ":")


def try_parse_period(c) -> Column:
    """Period text to a zone-less timestamp keeping the clock value; NULL when not in the form."""
    c = _col(c)
    clock = F.concat(F.substring(c, 1, 10), F.lit(" "), F.substring(c, 12, 5), F.lit(":00"))
    return F.when(period_form_ok(c), clock.try_cast("timestamp_ntz"))


def parse_period(c, name: str = "period") -> Column:
    """Like try_parse_period, but a non-NULL text outside the period form fails the job.

    The parse is written once, inside coalesce, so it runs once per row.
    """
    c = _col(c)
    fail = F.when(c.isNotNull(), F.raise_error(F.concat(F.lit(f"invalid {name} text: "), c)))
    return F.coalesce(try_parse_period(c), fail.cast("timestamp_ntz"))


def period_day(ts) -> Column:
    """Calendar day on which a period starts."""
    return F.to_date(_col(ts))


def day_text(c) -> Column:
    """First ten characters of a period text: its day as 'YYYY-MM-DD'."""
    return F.substring(_col(c), 1, 10)


def slot_of_day(ts) -> Column:
    """Half-hour slot 0-47 of a timestamp: hour x 2, plus 1 from minute 30."""
    ts = _col(ts)
    return (F.hour(ts) * 2 + F.when(F.minute(ts) >= 30, 1).otherwise(0)).cast("int")


_EPOCH = "1970-01-01 00:00:00"


def epoch_minutes(ts) -> Column:
    """Whole minutes since 1970-01-01 00:00 of a zone-less timestamp (no session zone involved)."""
    epoch = F.lit(_EPOCH).cast("timestamp_ntz")
    return F.timestamp_diff("MINUTE", epoch, _col(ts).cast("timestamp_ntz"))


def period_number(ts, minutes: int = 30) -> Column:
    """Whole periods since 1970-01-01 00:00; consecutive periods differ by one."""
    return F.floor(epoch_minutes(ts) / minutes).cast("long")


def add_minutes(ts, minutes) -> Column:
    """Shift a zone-less timestamp by a number of minutes."""
    m = minutes if isinstance(minutes, Column) else F.lit(minutes)
    return F.timestamp_add("MINUTE", m, _col(ts))


def day_start_text(d) -> Column:
    """Text bound '{D}T00:00Z' of a date."""
    return F.concat(F.date_format(_col(d), "yyyy-MM-dd"), F.lit("T00:00Z"))


def month_start(d) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(d), "month")
