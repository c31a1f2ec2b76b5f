"""Record validation of the three datasets, as Column expressions over a DataFrame of records.

Each record is first read into typed fields (NULL where a field does not
coerce), then checked on those fields, so the JSON work is done once.  A
record passes when every required field has the right JSON type (with the
feed's lenient number rules) and every closed value is in its set.  Passing
records are emitted in the declared schema; failing ones go to quarantine
with their position and the first rule they break.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmetrics.constants import INTENSITY_INDEX_VALUES, NATIONAL_GENERATION, NATIONAL_INTENSITY, REGIONAL
from gridmetrics.functions.jsonvalues import as_array, as_float, as_int32, as_string, get, is_json_null, once

SHARE_MIN, SHARE_MAX = 0.0, 100.0
KEYS = ["dataset", "batch_date", "region_group", "position"]


def _ok(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


# -- typed reads ---------------------------------------------------------------------------------
def _typed_intensity(obj: Column) -> Column:
    def read(o: Column) -> Column:
        actual_raw = get(o, "$.actual")
        actual = as_int32(actual_raw)
        actual_ok = actual_raw.isNull() | _ok(is_json_null(actual_raw)) | actual.isNotNull()
        return F.struct(as_int32(get(o, "$.forecast")).alias("forecast"), actual.alias("actual"),
                        actual_ok.alias("actual_ok"), as_string(get(o, "$.index")).alias("index"))

    return once(obj, read)


def _typed_mix(mix: Column) -> Column:
    return F.transform(mix, lambda x: F.struct(as_string(get(x, "$.fuel")).alias("fuel"),
                                               as_float(get(x, "$.perc")).alias("perc")))


def _typed_region(r: Column) -> Column:
    mix = as_array(r, "$.generationmix")
    return F.struct(as_int32(get(r, "$.regionid")).alias("regionid"),
                    as_string(get(r, "$.dnoregion")).alias("dnoregion"),
                    as_string(get(r, "$.shortname")).alias("shortname"),
                    _typed_intensity(get(r, "$.intensity")).alias("intensity"),
                    _typed_mix(mix).alias("generationmix"))


def typed_fields(dataset: str, e: Column) -> dict[str, Column]:
    """The record's fields read with their coercion rules (NULL where a field fails), by name."""
    out = {"from": as_string(get(e, "$.from")), "to": as_string(get(e, "$.to"))}
    if dataset == NATIONAL_INTENSITY:
        out["intensity"] = _typed_intensity(get(e, "$.intensity"))
    elif dataset == NATIONAL_GENERATION:
        out["generationmix"] = _typed_mix(as_array(e, "$.generationmix"))
    elif dataset == REGIONAL:
        out["regions"] = F.transform(as_array(e, "$.regions"), _typed_region)
    else:
        raise ValueError(f"unknown dataset {dataset}")
    return out


# -- rules on typed fields -------------------------------------------------------------------------
def _intensity_ok(i: Column) -> Column:
    return (i.isNotNull() & i["forecast"].isNotNull() & _ok(i["actual_ok"])
            & _ok(i["index"].isin(*INTENSITY_INDEX_VALUES)))


def _item_ok(m: Column) -> Column:
    return m["fuel"].isNotNull() & _ok(m["perc"].between(SHARE_MIN, SHARE_MAX))


def _mix_ok(mix: Column) -> Column:
    return mix.isNotNull() & _ok(F.forall(mix, lambda m: _ok(_item_ok(m))))


def _region_ok(r: Column) -> Column:
    return (r["regionid"].isNotNull() & r["dnoregion"].isNotNull() & r["shortname"].isNotNull()
            & _intensity_ok(r["intensity"]) & _mix_ok(r["generationmix"]))


def rules(dataset: str) -> list[tuple[str, Column]]:
    """(field, passes) pairs over the typed fields, in the order they are reported."""
    out = [("from", F.col("from").isNotNull()), ("to", F.col("to").isNotNull())]
    if dataset == NATIONAL_INTENSITY:
        i = F.col("intensity")
        out += [("intensity", i.isNotNull()), ("intensity.forecast", i["forecast"].isNotNull()),
                ("intensity.actual", _ok(i["actual_ok"])),
                ("intensity.index", _ok(i["index"].isin(*INTENSITY_INDEX_VALUES)))]
    elif dataset == NATIONAL_GENERATION:
        out += [("generationmix", _mix_ok(F.col("generationmix")))]
    else:
        regions = F.col("regions")
        out += [("regions", regions.isNotNull() & _ok(F.forall(regions, lambda r: _ok(_region_ok(r)))))]
    return out


def _reason(dataset: str) -> Column:
    out = None
    for name, ok in rules(dataset):
        cond = ~_ok(ok)
        out = F.when(cond, F.lit(f"invalid {name}")) if out is None else out.when(cond, F.lit(f"invalid {name}"))
    return out


def assess(records: DataFrame, dataset: str) -> DataFrame:
    """Records of one dataset (variant `element`) with typed fields and `reason` (NULL when valid)."""
    rows = records.where(F.col("dataset") == dataset)
    extra = [c for c in rows.columns if c not in KEYS and c != "element"]
    fields = typed_fields(dataset, F.col("element"))
    names = list(fields)
    typed = rows.select(*KEYS, *extra, "element", F.struct(*[c.alias(n) for n, c in fields.items()]).alias("_t"))
    # Passing the typed fields through a one-row explode keeps Catalyst from inlining their
    # expressions into the rule checks and the output: each record is read once.
    typed = typed.select(*KEYS, *extra, "element", F.explode(F.array("_t")).alias("_t"))
    typed = typed.select(*KEYS, *extra, "element", *[F.col("_t")[n].alias(n) for n in names])
    return typed.withColumn("reason", _reason(dataset))


def _sanitized(dataset: str) -> list[Column]:
    bounds = [F.col("from"), F.col("to")]
    if dataset == NATIONAL_INTENSITY:
        i = F.col("intensity")
        return bounds + [i["forecast"].alias("forecast"), i["actual"].alias("actual"), i["index"].alias("index")]
    if dataset == NATIONAL_GENERATION:
        return bounds + [F.col("generationmix")]
    return bounds + [F.transform("regions", lambda r: F.struct(
        r["regionid"].alias("regionid"), r["dnoregion"].alias("dnoregion"), r["shortname"].alias("shortname"),
        F.struct(r["intensity"]["forecast"].alias("forecast"), r["intensity"]["actual"].alias("actual"),
                 r["intensity"]["index"].alias("index")).alias("intensity"),
        r["generationmix"].alias("generationmix"))).alias("regions")]


def valid_records(assessed: DataFrame, dataset: str) -> DataFrame:
    """Passing records of an assessed dataset in the declared schema."""
    keys = ["batch_date", "region_group", "position"] if dataset == REGIONAL else ["batch_date", "position"]
    return assessed.where(F.col("reason").isNull()).select(*keys, *_sanitized(dataset))


def validate(records: DataFrame, dataset: str) -> DataFrame:
    """Passing records of one dataset with their coerced values."""
    return valid_records(assess(records, dataset), dataset)


def rejected(records: DataFrame) -> DataFrame:
    """Every record that fails its dataset's rules, with position, reason and JSON text."""
    out = None
    for ds in (NATIONAL_INTENSITY, NATIONAL_GENERATION, REGIONAL):
        part = (assess(records, ds).where(F.col("reason").isNotNull())
                .select("dataset", "batch_date", "region_group", "position", "reason",
                        F.to_json("element").alias("record")))
        out = part if out is None else out.unionByName(part)
    return out


def counts_from_verdicts(verdicts: DataFrame, chosen: DataFrame) -> DataFrame:
    """Kept of total per dataset, day and group from (keys, ok) rows; days without records give 0 of 0."""
    counts = (verdicts.groupBy("dataset", "batch_date", "region_group")
              .agg(F.count(F.lit(1)).alias("total_records"), F.count_if("ok").alias("kept_records")))
    keys = chosen.select("dataset", "batch_date", "region_group")
    cond = [keys[k].eqNullSafe(counts[k]) for k in ("dataset", "batch_date", "region_group")]
    return (keys.join(counts, cond, "left")
            .select(keys["dataset"], keys["batch_date"], keys["region_group"],
                    F.coalesce("total_records", F.lit(0)).cast("long").alias("total_records"),
                    F.coalesce("kept_records", F.lit(0)).cast("long").alias("kept_records")))


def validation_counts(records: DataFrame, chosen: DataFrame) -> DataFrame:
    """Kept of total per dataset, day and group that has a chosen fetch (empty days give 0 of 0)."""
    verdicts = None
    for ds in (NATIONAL_INTENSITY, NATIONAL_GENERATION, REGIONAL):
        part = assess(records, ds).select("dataset", "batch_date", "region_group",
                                          F.col("reason").isNull().alias("ok"))
        verdicts = part if verdicts is None else verdicts.unionByName(part)
    return counts_from_verdicts(verdicts, chosen)
