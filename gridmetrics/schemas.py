"""Declared schemas of every stored layer.  Nothing is inferred from files."""

from pyspark.sql import types as T

_S, _I, _L, _F, _D = T.StringType(), T.IntegerType(), T.LongType(), T.FloatType(), T.DoubleType()
_TS, _DATE = T.TimestampNTZType(), T.DateType()


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW_NATIONAL_INTENSITY = _struct(
    ("from_date", _S), ("to_date", _S), ("forecast", _I), ("actual", _I),
    ("intensity_index", _S), ("loaded_at", _TS), ("batch_date", _DATE),
)

RAW_GENERATION = _struct(
    ("from_date", _S), ("to_date", _S), ("fuel", _S), ("perc", _F),
    ("loaded_at", _TS), ("batch_date", _DATE),
)

RAW_REGIONAL = _struct(
    ("from_date", _S), ("to_date", _S), ("regionid", _I), ("dnoregion", _S), ("shortname", _S),
    ("forecast", _I), ("intensity_index", _S), ("fuel", _S), ("perc", _F),
    ("loaded_at", _TS), ("batch_date", _DATE),
)

FEED_RESPONSES = _struct(
    ("fetch_id", _L), ("dataset", _S), ("region_group", _I), ("batch_date", _DATE),
    ("fetched_at", _TS), ("http_status", _I), ("body", _S),
)

RAW_TABLE_SCHEMAS = {
    "raw_national_intensity": RAW_NATIONAL_INTENSITY,
    "raw_generation": RAW_GENERATION,
    "raw_regional": RAW_REGIONAL,
    "feed_responses": FEED_RESPONSES,
}

# Sanitised records, as validation emits them.
INTENSITY_STRUCT = _struct(("forecast", _I), ("actual", _I), ("index", _S))
MIX_ITEM_STRUCT = _struct(("fuel", _S), ("perc", _D))
MIX_ARRAY = T.ArrayType(MIX_ITEM_STRUCT)
REGION_STRUCT = _struct(
    ("regionid", _I), ("dnoregion", _S), ("shortname", _S),
    ("intensity", INTENSITY_STRUCT), ("generationmix", MIX_ARRAY),
)

# Staged (flat) rows.  Dotted names are literal column names.
STAGED_NATIONAL_INTENSITY = _struct(
    ("from", _S), ("to", _S), ("intensity.forecast", _I), ("intensity.actual", _I),
    ("intensity.index", _S),
)
STAGED_GENERATION = _struct(("fuel", _S), ("perc", _D), ("from", _S), ("to", _S))
STAGED_REGIONAL = _struct(
    ("from", _S), ("to", _S), ("regionid", _I), ("dnoregion", _S), ("shortname", _S),
    ("intensity.forecast", _I), ("intensity.index", _S), ("fuel", _S), ("percentage", _D),
)


def with_batch_date(schema: T.StructType) -> T.StructType:
    """A copy of a staged schema with the batch_date partition column added."""
    return T.StructType(list(schema.fields) + [T.StructField("batch_date", _DATE, True)])
