"""Surrogate keys built from column values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridmetrics.constants import SURROGATE_KEY_NULL


def surrogate_key_md5(*cols, null_text: str = SURROGATE_KEY_NULL) -> Column:
    """MD5 hex of the fields as text joined by '-', NULL written as a marker.

    Timestamps hash in their 'YYYY-MM-DD HH:MM:SS' form and dates as 'YYYY-MM-DD'.
    """
    parts = [F.coalesce(F.col(c).cast("string") if isinstance(c, str) else c.cast("string"),
                        F.lit(null_text)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def surrogate_key_sha256(*cols, sep: str = "||") -> Column:
    """Lower-case SHA-256 hex of the fields as text joined by `sep`; NULL fields are skipped."""
    parts = [F.col(c).cast("string") if isinstance(c, str) else c.cast("string") for c in cols]
    return F.sha2(F.concat_ws(sep, *parts), 256)
