"""The text pipeline on small tables; all texts are made up for the tests."""

from __future__ import annotations

import os

import numpy as np
import pytest

import corpus_pipeline
from gridmetrics.llm import exact, mixing, quality, simhash, toxicity
from gridmetrics.llm.tables import keyed

# Names that the operators use themselves must not get in the way.
DOCS = "doc_id long, text string, lang string, source string, n_chars long, y string, toxicity_score string, row_key string"
WORDS = [f"word{i}" for i in range(400)]


def text(seed, words=120):
    return " ".join(np.random.default_rng(seed).choice(WORDS, words))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, text(i), "en", "ab"[i % 2]) for i in range(40)]
    rows += [(100 + i, text(i), "en", "a") for i in range(5)]  # exact copies
    rows += [(200 + i, text(i, 3000), "en", "b") for i in range(3)] + [(300 + i, text(i, 3000) + " end", "en", "b") for i in range(3)]
    rows += [(None, text(900), None, None), (None, text(901), None, None), (7, text(902), "en", "a"), (8, None, "de", "a"), (9, "", "de", "b")]
    rows += [(400 + i, f"{text(1000 + i, 30)} vile scum", "en", "a") for i in range(40)]
    spark.createDataFrame([(*r, None, "y", "score", "key") for r in rows], DOCS).repartition(3).write.parquet(f"{out}/documents.parquet")
    labels = [(i, 1, 0) for i in range(40)] + [(400 + i, 0, 1) for i in range(40)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{out}/labels.parquet")
    return out


@pytest.mark.parametrize("in_files", [True, False])
def test_rows_in_files_are_named_by_their_place(spark, folder, in_files):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    rows, key = keyed(docs, in_files)
    assert key != "row_key" and rows.select(key).distinct().count() == docs.count() == rows.count()


def test_each_stage_keeps_what_it_should(spark, folder, tmp_path):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    clean = corpus_pipeline.drop_toxic(spark, docs, folder)
    ids = {r.doc_id for r in clean.collect()}
    assert clean.columns == docs.columns and not any(i and i >= 400 for i in ids) and set(range(40)) <= ids
    one = corpus_pipeline.drop_exact_copies(spark, docs, folder).collect()
    assert len(one) == len({r.text or "" for r in docs.collect()}) and {r.y for r in one} == {"y"}
    assert sum(r.doc_id is None for r in one) == 2 and sum(r.doc_id == 7 for r in one) == 2
    near = corpus_pipeline.drop_near_copies(spark, docs, folder).collect()
    assert {200, 201, 202} <= {r.doc_id for r in near} and not {300, 301, 302} & {r.doc_id for r in near}
    assert sorted(map(str, near)) == sorted(map(str, simhash.drop_near_duplicates(docs).collect()))
    mixed = corpus_pipeline.mix_sources(spark, docs, folder).collect()
    taken = mixing.mix(docs).where("size > 0").agg({"taken": "sum"}).first()[0]
    assert abs(sum(len((r.text or "").split()) for r in mixed) - taken) <= 0.01 * taken and {r.row_key for r in mixed} == {"key"}


def test_all_stages_run_one_after_the_other(spark, folder, monkeypatch):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("no tokenizer folder")
    out = corpus_pipeline.run(spark, folder)
    assert out.count() > 0 and {"doc_id", "start", "length", "ids"} <= set(out.columns)


def test_empty_tables_give_empty_results(spark, tmp_path):
    out = str(tmp_path)
    spark.createDataFrame([], DOCS).write.parquet(f"{out}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{out}/labels.parquet")
    assert toxicity.toxicity_scores(spark, out).count() == quality.quality_scores(spark, out).count() == 0
    docs = spark.read.parquet(f"{out}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, out).count() == 0, name
    assert exact.exact_duplicates(spark, out).count() == 0
