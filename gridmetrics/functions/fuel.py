"""Fuel-name normalisation and categories."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridmetrics.constants import FOSSIL_FUELS, RENEWABLE_FUELS


def normalize_fuel_name(c) -> Column:
    """Outer white space removed, then lower-cased: ' Wind ' and 'WIND' become 'wind'."""
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(F.btrim(c, F.lit(" \t\n\r\f\v")))


def fuel_category(c, renewable=RENEWABLE_FUELS, fossil=FOSSIL_FUELS) -> Column:
    """'renewable', 'fossil' or 'other' (nuclear and imports included) for a normalised fuel."""
    c = F.col(c) if isinstance(c, str) else c
    return (F.when(c.isin(*renewable), "renewable")
            .when(c.isin(*fossil), "fossil")
            .otherwise("other"))
