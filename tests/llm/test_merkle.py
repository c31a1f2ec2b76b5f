"""Merkle proofs against a tree built plainly; rows are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gridmetrics.llm import merkle

SCHEMA = "id long, part string, text string, place string"


def plain_root(digests):
    while len(digests) > 1:
        digests = [merkle.hashed("".join(digests[i:i + 8])) for i in range(0, len(digests), 8)]
    return digests[0]


def rows():
    out = [(i, "big", f"text {i}", "x") for i in range(5000)] + [(i, None, None, "x") for i in range(9)]
    return out + [(7, "é", "", "x"), (None, "é", "no id", "x")] + [(1, "same", "copy", "x")] * 20


@pytest.fixture(scope="module")
def kept(spark):
    df = spark.createDataFrame(rows(), SCHEMA).withColumn("leaf", merkle.row_digest(F.col("id"), F.col("text")))
    changed = F.when(F.col("id") == 4999, merkle.row_digest(F.col("id"), F.lit("changed"))).otherwise(F.col("leaf"))
    return merkle.manifest(df.withColumn("now", changed), "part", ["id"])


def leaf(i, text):
    return merkle.hashed("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (i, text)))


def test_all_rows_fold_to_the_plain_root_except_the_changed_one(kept):
    parts = {}
    for i, part, text, _ in rows():
        parts.setdefault(part, []).append((i is not None, i or 0, leaf(i, text)))
    roots = {p: plain_root([d for *_, d in sorted(x)]) for p, x in parts.items()}
    root = plain_root([roots[p] for p in sorted(roots, key=lambda p: (p is not None, (p or "").encode()))])
    out = merkle.proofs(kept, kept.leaves, "now", ["id", "part", "text", "place"]).collect()
    assert len(out) == len(rows()) and kept.root == root
    assert all(r.subroot == roots[r.part] and r.root == root for r in out)
    assert [r.id for r in out if not r.verified] == [4999]


def test_a_few_rows_are_proven_without_the_others(kept):
    few = kept.leaves.where("row_id IN (0, 3, 4500, 4999) AND row_part = 'big'")
    out = {r.id: r for r in merkle.proofs(kept, few, "now", ["id"]).collect()}
    whole = {r.id: r for r in merkle.proofs(kept, kept.leaves.where("row_part = 'big'"), "now", ["id"]).collect()}
    assert out == {i: whole[i] for i in (0, 3, 4500, 4999)}


def test_an_empty_table_has_no_root(spark):
    empty = merkle.manifest(spark.createDataFrame([], SCHEMA).withColumn("leaf", F.lit("")), "part", ["id"])
    assert empty.root is None and merkle.proofs(empty, empty.leaves, "leaf", ["id"]).count() == 0
