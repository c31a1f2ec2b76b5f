"""Data checks.  Each check counts the rows (or repeated values) that violate it.

Checks of one table run together as one job: the row-level ones in a single
aggregate, each uniqueness check as a typed grouped count, and each
relationship as an anti join of the child's distinct keys.  The result is a
small DataFrame with one row per check:
(table_name, check_name, column_name, failures).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

REPORT_COLUMNS = ["table_name", "check_name", "column_name", "failures"]


class DataCheckError(RuntimeError):
    """Raised when a check finds violations and the job is asked to fail on them."""


@dataclass
class TableChecks:
    """The declared checks of one table."""

    not_null: list[str] = field(default_factory=list)
    unique: list[str] = field(default_factory=list)
    unique_combination: list[list[str]] = field(default_factory=list)
    accepted_values: list[tuple[str, tuple]] = field(default_factory=list)
    # (column, parent DataFrame, parent column)
    relationships: list[tuple[str, DataFrame, str]] = field(default_factory=list)
    # (name, columns, condition that marks a violating row)
    row_conditions: list[tuple[str, list[str], object]] = field(default_factory=list)


def _row_checks(table: str, df: DataFrame, spec: TableChecks) -> DataFrame | None:
    entries = []
    for c in spec.not_null:
        entries.append(("not_null", c, F.count_if(F.col(c).isNull())))
    for name, cols, cond in spec.row_conditions:
        entries.append((name, ",".join(cols), F.count_if(F.coalesce(cond, F.lit(False)))))
    if not entries:
        return None
    agg = df.agg(*[e[2].alias(f"c{i}") for i, e in enumerate(entries)])
    rows = F.inline(F.array(*[F.struct(F.lit(table).alias("table_name"), F.lit(n).alias("check_name"),
                                       F.lit(c).alias("column_name"),
                                       F.col(f"c{i}").cast("long").alias("failures"))
                              for i, (n, c, _) in enumerate(entries)]))
    return agg.select(rows)


def _accepted_checks(table: str, df: DataFrame, spec: TableChecks) -> list[DataFrame]:
    out = []
    for c, values in spec.accepted_values:
        bad = df.where(~F.col(c).isin(*values))
        out.append(bad.agg(F.count(F.lit(1)).alias("failures")).select(
            F.lit(table).alias("table_name"), F.lit("accepted_values").alias("check_name"),
            F.lit(c).alias("column_name"), F.col("failures").cast("long")))
    return out


def _packed(df: DataFrame, column: str) -> list[Column]:
    """Columns that are equal just where `column` is; the digests in keys take half the room there.

    Text that is lower-case hexadecimal becomes binary, any other value stays as it is.
    """
    c = F.col(column)
    if not column.endswith("_key") or not isinstance(df.schema[column].dataType, StringType):
        return [c]
    digest = F.lower(F.hex(F.unhex(c))).eqNullSafe(c)
    return [F.when(digest, F.unhex(c)).alias("__digest"), F.when(~digest, c).alias("__text")]


def _unique_checks(table: str, df: DataFrame, spec: TableChecks) -> list[DataFrame]:
    """Repeated values (unique: NULLs skipped) or repeated key combinations (NULLs group together).

    One typed aggregate per check, with a map-side partial count before its shuffle.
    """
    specs = [("unique", [c]) for c in spec.unique] + \
            [("unique_combination_of_columns", cols) for cols in spec.unique_combination]
    out = []
    for name, cols in specs:
        rows = df.where(F.col(cols[0]).isNotNull()) if name == "unique" else df
        repeated = rows.groupBy(*[c for col in cols for c in _packed(df, col)]).count().where(F.col("count") > 1)
        out.append(repeated.agg(F.count(F.lit(1)).alias("failures")).select(
            F.lit(table).alias("table_name"), F.lit(name).alias("check_name"),
            F.lit(",".join(cols)).alias("column_name"), F.col("failures").cast("long")))
    return out


def _relationship_checks(table: str, df: DataFrame, spec: TableChecks) -> list[DataFrame]:
    out = []
    for c, parent, pc in spec.relationships:
        # Count child rows per key first, so only distinct keys meet the parent.
        keys = parent.select(F.col(pc).alias("__parent")).distinct()
        per_key = df.where(F.col(c).isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias("__n"))
        orphans = per_key.join(keys, F.col(c) == F.col("__parent"), "left_anti")
        out.append(orphans.agg(F.coalesce(F.sum("__n"), F.lit(0)).alias("failures")).select(
            F.lit(table).alias("table_name"), F.lit("relationships").alias("check_name"),
            F.lit(c).alias("column_name"), F.col("failures").cast("long")))
    return out


def run_table_checks(table: str, df: DataFrame, spec: TableChecks) -> DataFrame:
    """All declared checks of one table as one small DataFrame of failure counts."""
    parts = [_row_checks(table, df, spec)] + _unique_checks(table, df, spec)
    parts += _accepted_checks(table, df, spec) + _relationship_checks(table, df, spec)
    parts = [p for p in parts if p is not None]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*REPORT_COLUMNS)


def raise_on_failures(report_rows) -> None:
    """Fail the job when any check in the collected report has failures."""
    bad = [r for r in report_rows if r["failures"]]
    if bad:
        detail = "; ".join(f"{r['table_name']}.{r['column_name']} {r['check_name']}={r['failures']}"
                           for r in bad)
        raise DataCheckError(f"{len(bad)} data checks failed: {detail}")
