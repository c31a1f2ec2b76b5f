"""Fill-in-the-middle training texts: a span is cut out of a text and moved to its end.

Cuts fall between units (a word with the white space before it, or white space
at the end).  Whole texts are indexed in blocks, so a cut is found by descending
over block counts and then reading one block.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmetrics.llm.tables import read

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
BLOCK_BYTES = 4096
SEED = 42
#: Percentages of texts that are transformed, and of these that put the suffix first.
TRANSFORMED, SUFFIX_FIRST = 50, 80

#: ASCII white space, by byte value.
SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


class UnitIndex:
    """A Fenwick tree over the blocks of a UTF-8 text that counts the units and the code points of each."""

    def __init__(self, text: bytes, block_bytes: int = BLOCK_BYTES):
        self.text, self.block_bytes = text, block_bytes
        self.blocks = -(-len(text) // block_bytes)
        units, points = [0] * (self.blocks + 1), [0] * (self.blocks + 1)
        for b in range(self.blocks):
            part = np.frombuffer(text, np.uint8, min(block_bytes, len(text) - b * block_bytes), b * block_bytes)
            units[b + 1] = len(self._ends(b))
            points[b + 1] = int(np.count_nonzero((part & 0xC0) != 0x80))
        self.units, self.points = sum(units), sum(points)
        for i in range(1, self.blocks + 1):
            above = i + (i & -i)
            if above <= self.blocks:
                units[above] += units[i]
                points[above] += points[i]
        self._unit_tree, self._point_tree = units, points

    def _ends(self, block: int) -> np.ndarray:
        """Where units end in a block: after the last byte of each word, and after white space that ends the text."""
        start = block * self.block_bytes
        part = SPACE[np.frombuffer(self.text, np.uint8, min(self.block_bytes + 1, len(self.text) - start), start)]
        ends = np.flatnonzero(~part[:-1] & part[1:]) + 1
        if start + self.block_bytes >= len(self.text):
            ends = np.append(ends, len(self.text) - start)
        return ends

    def cut(self, unit: int) -> tuple[int, int]:
        """The byte and the code point after the first `unit` units."""
        if unit == 0:
            return 0, 0
        block, points, left = 0, 0, unit
        step = 1 << self.blocks.bit_length()
        while step := step >> 1:
            if block + step <= self.blocks and self._unit_tree[block + step] < left:
                block += step
                left -= self._unit_tree[block]
                points += self._point_tree[block]
        start = block * self.block_bytes
        end = start + int(self._ends(block)[left - 1])
        inside = np.frombuffer(self.text, np.uint8, end - start, start)
        return end, points + int(np.count_nonzero((inside & 0xC0) != 0x80))


def infilled(text: bytes, draw: str, transformed: int = TRANSFORMED,
             suffix_first: int = SUFFIX_FIRST) -> tuple[int, str, int | None, int | None, bytes]:
    """A text's units, form, code points of prefix and middle, and its training text.

    `draw` is a hex digest that decides both cuts and the form.  Form `plain` leaves
    the text as it is: that is so for empty texts and those that hold a marker.
    """
    index = UnitIndex(text)
    one, two, use, order = (int(draw[i:i + 8], 16) for i in range(0, 32, 8))
    if not text or use % 100 >= transformed or any(m in text for m in (PREFIX, SUFFIX, MIDDLE)):
        return index.units, "plain", None, None, text
    (a, a_points), (b, b_points) = map(index.cut, sorted((one % (index.units + 1), two % (index.units + 1))))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if order % 100 < suffix_first:
        form, out = "spm", b"".join((SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle))
    else:
        form, out = "psm", b"".join((PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle))
    return index.units, form, a_points, b_points - a_points, out


def transform(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", seed: int = SEED,
              transformed: int = TRANSFORMED, suffix_first: int = SUFFIX_FIRST) -> DataFrame:
    """Rows (id_column, n, form, prefix_chars, middle_chars, output), one for each row of `docs`.

    The seed and the id decide each row's cuts and form, so reruns and repeated rows
    agree.  A null text counts as empty; null ids draw as the text `null`.
    """
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            out = [infilled(t.as_py() or b"", sha256(f"{seed}:{'null' if i is None else i}".encode()).hexdigest(),
                            transformed, suffix_first) for i, t in zip(b.column(0).to_pylist(), b.column(1))]
            n, form, prefix, middle, text = zip(*out) if out else [()] * 5
            yield pa.record_batch([b.column(0), pa.array(n, pa.int64()), pa.array(form, pa.string()), pa.array(prefix, pa.int64()),
                                   pa.array(middle, pa.int64()), pa.array(text, pa.binary()).cast(pa.string())],
                                  ["id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("binary")).mapInArrow(
        apply, "id long, n long, form string, prefix_chars long, middle_chars long, output string").withColumnRenamed(
        "id", id_column)


def restored(output: Column, form: Column) -> Column:
    """The text that a training text was made from."""
    psm, spm = ("(?s)^" + "(.*)".join(m.decode() for m in order) + "(.*)$"
                for order in ((PREFIX, SUFFIX, MIDDLE), (SUFFIX, PREFIX, MIDDLE)))
    return (F.when(form == "psm", F.regexp_replace(output, psm, "$1$3$2"))
            .when(form == "spm", F.regexp_replace(output, spm, "$2$3$1")).otherwise(output))


def infilled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's cuts and form, with digests of its training text and of the text restored from it."""
    out = transform(read(spark, folder, "documents"))
    return out.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                      F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
                      F.sha2(restored(F.col("output"), F.col("form")).cast("binary"), 256).alias("restored_sha256"))
