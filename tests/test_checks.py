"""Every kind of data check, each with a passing and a failing input built here (made up for the test)."""

from pyspark.sql import functions as F

from gridmetrics.operators.checks import DataCheckError, TableChecks, raise_on_failures, run_table_checks


def failures(spark, rows, schema, spec):
    df = spark.createDataFrame(rows, schema)
    return {(r.check_name, r.column_name): r.failures for r in run_table_checks("t", df, spec).collect()}


def test_each_check_counts_its_violations(spark):
    parent = spark.createDataFrame([("a",), ("b",)], "k string")
    rows = [(1, "a", "x", "renewable", 5), (1, "a", None, "fossil", 2000), (2, None, None, "coal", None),
            (None, "z", None, "other", -1), (None, "z", None, "coal", 3)]
    spec = TableChecks(
        not_null=["id"], unique=["id"], unique_combination=[["code", "name"]],
        accepted_values=[("category", ("renewable", "fossil", "other"))],
        relationships=[("code", parent, "k")],
        row_conditions=[("in_range", ["v"], (F.col("v") < 0) | (F.col("v") > 1000))])
    got = failures(spark, rows, "id int, code string, name string, category string, v int", spec)
    assert got[("not_null", "id")] == 2
    assert got[("unique", "id")] == 1                      # 1 repeats; NULL ids are skipped
    assert got[("unique_combination_of_columns", "code,name")] == 1   # (z, NULL) twice: NULLs group
    assert got[("accepted_values", "category")] == 2       # two rows hold 'coal'
    assert got[("relationships", "code")] == 2             # two rows point at 'z'; NULL passes
    assert got[("in_range", "v")] == 2                     # 2000 and -1; NULL passes


def test_clean_table_passes_and_strict_mode_raises(spark):
    spec = TableChecks(not_null=["id"], unique=["id"])
    df = spark.createDataFrame([(1,), (2,)], "id int")
    rows = run_table_checks("t", df, spec).collect()
    assert all(r.failures == 0 for r in rows)
    raise_on_failures(rows)
    bad = run_table_checks("t", spark.createDataFrame([(1,), (1,)], "id int"), spec).collect()
    try:
        raise_on_failures(bad)
        raise AssertionError("expected a failure")
    except DataCheckError as e:
        assert "unique" in str(e)


def test_repeated_keys_are_found_whether_digests_or_other_text(spark):
    keys = ["00ff", "00ff", "00FF", "ff", "0ff", "xyz", "xyz", "", "", None, None]
    got = failures(spark, [(k,) for k in keys], "some_key string", TableChecks(unique=["some_key"]))
    assert got == {("unique", "some_key"): 3}
    df = spark.createDataFrame([(k,) for k in keys], "some_key string")
    assert "unhex" in run_table_checks("t", df, TableChecks(unique=["some_key"]))._jdf.queryExecution().toString()
