"""Fill-in-the-middle texts against cuts found by a plain regular expression; all texts are made up for the tests."""

from __future__ import annotations

import re
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridmetrics.llm import infill

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
PIECES = ["oak", "Übung", " ", "\n\t", "漢字", "x", " ", "  ", "<", ">", "\x0b", "\x1c", "á", "🙂"]
TEXTS = [None, "", " ", "word", " word ", "<P>", "a <S> b", "tail \n", "\n\nhead"] + [
    "".join(np.random.default_rng(i).choice(PIECES, i * 7)) for i in range(1, 60)] + ["slow " * 20_000 + "é" * 9_000]


@pytest.mark.parametrize("block_bytes", [1, 2, 7, 64, 4096])
def test_every_cut_lies_where_the_pattern_says(block_bytes):
    for text in TEXTS[1:50]:
        units = UNIT.findall(text)
        index = infill.UnitIndex(text.encode(), block_bytes)
        assert (index.units, index.points) == (len(units), len(text))
        for k in range(len(units) + 1):
            head = "".join(units[:k])
            assert index.cut(k) == (len(head.encode()), len(head))


def expected(doc_id, text):
    text, units = text or "", UNIT.findall(text or "")
    draw = sha256(f"42:{doc_id}".encode()).hexdigest()
    h = [int(draw[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 80:
        return len(units), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(units), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def test_training_texts_follow_the_draw_and_can_be_restored(spark):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(3, TEXTS[3], "x"), (None, "no id", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string")
    out = infill.transform(docs).withColumn("back", infill.restored(F.col("output"), F.col("form"))).collect()
    assert {r.form for r in out} == {"plain", "spm", "psm"}
    want = sorted((str(i), *map(str, expected("null" if i is None else i, t)), t or "") for i, t, _ in rows)
    assert sorted((str(r.doc_id), *map(str, (r.n, r.form, r.prefix_chars, r.middle_chars, r.output)), r.back) for r in out) == want


def test_no_rows_give_no_rows(spark):
    assert infill.transform(spark.createDataFrame([], "doc_id long, text string")).count() == 0
