"""Typed reads of JSON values held as variants, with the feed's lenient coercion rules.

Each reader returns the coerced value, or NULL when the value does not pass.
The JSON type of a value comes from schema_of_variant on the leaf, so a
number and a string holding the same digits are told apart.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

INT32_MIN, INT32_MAX = -(2 ** 31), 2 ** 31 - 1

# An integer written as text: optional sign, digits with single underscores between them,
# and an optional fraction of zeros.
INT_TEXT = r"^[+-]?[0-9]+(_[0-9]+)*(\.0+)?$"
# A decimal number written as text, with an optional exponent.
FLOAT_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def once(value: Column, read: Callable[[Column], Column]) -> Column:
    """`read` of a costly value that is computed once, however often `read` uses it."""
    return F.transform(F.array(value), read)[0]


def get(v: Column, path: str) -> Column:
    """The value at a JSON path as a variant; SQL NULL when absent."""
    return F.variant_get(v, path, "variant")


def json_type(v: Column) -> Column:
    """JSON type name of a leaf: STRING, BOOLEAN, BIGINT, DECIMAL(p,s), DOUBLE, VOID (null), ..."""
    return F.schema_of_variant(v)


def _strip(s: Column) -> Column:
    return F.regexp_replace(s, r"^\s+|\s+$", "")


def is_json_null(v: Column) -> Column:
    """True for a JSON null, False for any other value, NULL when absent."""
    return F.is_variant_null(v)


def _typed(v: Column, read: Callable[[Column, Column], Column]) -> Column:
    """`read` of a value and its JSON type, both computed once."""
    return once(v, lambda x: once(json_type(x), lambda t: read(x, t)))


def as_string(v: Column) -> Column:
    """The text of a JSON string; NULL for any other type."""
    return once(v, lambda x: F.when(json_type(x) == "STRING", F.variant_get(x, "$", "string")))


def as_int32(v: Column) -> Column:
    """An integer that fits 32 bits.

    Accepts a JSON integer, a whole-valued number (195.0), a boolean (1 or 0),
    or text that after trimming is an integer with optional underscores
    between digits and an optional zero fraction.  Rejects 195.5, '1e2' and
    other text.
    """
    def read(x: Column, t: Column) -> Column:
        dbl = F.try_variant_get(x, "$", "double")
        text = _strip(F.variant_get(x, "$", "string"))
        digits = F.regexp_replace(F.regexp_replace(text, r"\.0+$", ""), "_", "")
        return (F.when(t.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.try_variant_get(x, "$", "bigint"))
                .when((t.isin("DOUBLE", "FLOAT") | t.startswith("DECIMAL")) & (dbl == F.floor(dbl)) & (F.abs(dbl) < 1e18), dbl.cast("decimal(38,0)"))
                .when(t == "BOOLEAN", F.when(F.variant_get(x, "$", "boolean"), 1).otherwise(0))
                .when((t == "STRING") & text.rlike(INT_TEXT), digits.try_cast("decimal(38,0)")))

    return once(_typed(v, read), lambda whole: F.when(whole.between(INT32_MIN, INT32_MAX), whole.cast("int")))


def as_float(v: Column) -> Column:
    """A finite number: a JSON number, numeric text (trimmed) or a boolean (1.0 or 0.0)."""
    def read(x: Column, t: Column) -> Column:
        text = _strip(F.variant_get(x, "$", "string"))
        return (F.when(t.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
                       | t.startswith("DECIMAL"), F.try_variant_get(x, "$", "double"))
                .when(t == "BOOLEAN", F.when(F.variant_get(x, "$", "boolean"), 1.0).otherwise(0.0))
                .when((t == "STRING") & text.rlike(FLOAT_TEXT), text.try_cast("double")))

    return _typed(v, read)


def as_array(v: Column, path: str) -> Column:
    """The JSON array at a path as array<variant>; NULL when absent or not an array."""
    return F.try_variant_get(v, path, "array<variant>")


def strict_array(text: Column, path: str) -> Column:
    """The JSON array at a path below the root of a text; NULL when the text is not one JSON value alone.

    The parser stops after the first value, so the text is parsed as the first of
    two list items, the second being its own hash: no text can close the list
    itself and put its own hash there.
    """
    own = F.xxhash64(text).cast("string")
    both = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), own, F.lit('"]')))

    def first(items: Column) -> Column:
        alone = get(items, "$[2]").isNull() & (as_string(get(items, "$[1]")) == own)
        return F.when(alone, as_array(items, f"$[0]{path}"))

    return once(both, first)
