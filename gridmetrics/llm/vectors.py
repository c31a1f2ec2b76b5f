"""Near-duplicate embeddings through an inverted multi-index: a product grid of two small codebooks."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmetrics.llm.components import components, local_roots
from gridmetrics.llm.tables import read, stored

MIN_COSINE = 0.98
#: Vectors that codebooks are fitted on at most; vectors per cell aimed at; vectors of a cell compared at once.
MAX_SAMPLE, CELL_ROWS, BLOCK_ROWS, MAX_CODES = 20_000, 500, 2_048, 256


def fit_codebook(half: np.ndarray, codes: int, seed: int = 3) -> np.ndarray:
    """Centres of `codes` clusters of the rows of `half`, by a few rounds of k-means."""
    rng = np.random.default_rng(seed)
    half = np.unique(half, axis=0)
    centres = half[rng.choice(len(half), min(codes, len(half)), replace=False)]
    for _ in range(12):
        nearest = _distances(half, centres).argmin(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, half)
        sizes = np.bincount(nearest, minlength=len(centres))
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    return np.unique(centres, axis=0)


def _distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances of all rows to all centres."""
    return np.maximum((x * x).sum(1)[:, None] - 2 * x @ centres.T + (centres * centres).sum(1), 0)


def gaps(x: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's nearest centre, and the squared distance to each centre's region at least.

    The region of a centre lies behind the plane half-way between it and the
    row's own centre.
    """
    d = _distances(x, centres)
    own = d.argmin(1)
    between = np.sqrt(_distances(centres, centres))[own]
    plane = (d - d[np.arange(len(x)), own][:, None]) / np.maximum(2 * between, 1e-12)
    return own, np.maximum(plane - 1e-9, 0) ** 2


def nearest_cells(first: np.ndarray, second: np.ndarray, limit: float) -> Iterator[tuple[int, int]]:
    """Cells of the grid in order of their distance, the sum of both halves' distances, up to `limit`.

    A multi-sequence traversal: both halves are sorted once, and a heap holds the
    cells next to those visited.
    """
    a, b = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    heap, seen = [(first[a[0]] + second[b[0]], 0, 0)], {(0, 0)}
    while heap and heap[0][0] <= limit:
        _, i, j = heapq.heappop(heap)
        yield int(a[i]), int(b[j])
        for i, j in ((i + 1, j), (i, j + 1)):
            if i < len(a) and j < len(b) and (i, j) not in seen:
                seen.add((i, j))
                heapq.heappush(heap, (first[a[i]] + second[b[j]], i, j))


def unit(vectors: pa.Array) -> np.ndarray:
    """Vectors scaled to length one, in double precision; the largest component is taken out first, against overflow."""
    x = vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)
    x = x / np.abs(x).max(1, keepdims=True)
    return x / np.sqrt((x * x).sum(1, keepdims=True))


def comparable(vector: Column) -> Column:
    """True for vectors that have a direction: no null or non-finite component, and not all zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def near_vectors(table: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Rows (vec_id, n_links, component_id, kept) for each row of `table` (vec_id, embedding, label).

    Vectors of equal label and length are linked from a cosine of `min_cosine` on, always
    verified in double precision.  A vector visits every cell that a linked one can
    lie in, so both ends of a link find and count it.  Vectors without a label or
    direction link with nothing.  Equal vectors are grouped first and counted as
    linked with each other.
    """
    table = table.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("v"))
    good = table.where(F.col("label").isNotNull() & comparable(F.col("v")))
    shortest, longest = good.agg(F.min(F.size("v")), F.max(F.size("v"))).first()
    alone = table.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    if longest is None:
        return alone
    if shortest < longest:  # zeros at the end change no cosine; the length becomes part of the label
        good = good.select("vec_id", F.struct("label", F.size("v").alias("size")).alias("label"),
                           F.concat("v", F.array_repeat(F.lit(0.0), F.lit(longest) - F.size("v"))).alias("v"))
    distinct = stored(good.groupBy("label", "v").agg(F.min("vec_id").alias("rep"), F.count(F.lit(1)).alias("n")), "vectors")
    sample = unit(distinct.orderBy(F.xxhash64("rep"), "rep").limit(MAX_SAMPLE).select("v").toArrow()["v"].combine_chunks())
    per_label = distinct.groupBy("label").count().agg(F.avg("count")).first()[0]
    half, codes = max(1, sample.shape[1] // 2), int(np.clip(np.sqrt(per_label / CELL_ROWS), 2, MAX_CODES))
    books = [fit_codebook(sample[:, :half], codes), fit_codebook(sample[:, half:], codes)]
    limit = 2 - 2 * min_cosine + 1e-9  # squared distance of unit vectors that are just linked

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = unit(batch.column(1))
            (a, ga), (b, gb) = gaps(x[:, :half], books[0]), gaps(x[:, half:], books[1])
            rows = [(k, i * MAX_CODES + j, i == a[k] and j == b[k])
                    for k in range(len(x)) for i, j in {(int(a[k]), int(b[k])), *nearest_cells(ga[k], gb[k], limit)}]
            at, cell, home = zip(*rows)
            taken = batch.take(pa.array(at))
            yield pa.record_batch([*taken.columns, pa.array(cell, pa.int64()), pa.array(home)],
                                  ["label", "v", "rep", "n", "cell", "home"])

    visits = stored(distinct.select("label", "v", "rep", "n").mapInArrow(
        visit, f"{distinct.schema['label'].name} {distinct.schema['label'].dataType.simpleString()}, "
               "v array<double>, rep long, n long, cell long, home boolean"), "visits")
    # Blocks of large cells: every visitor meets every resident in exactly one block.
    blocks = visits.groupBy("label", "cell").agg(
        F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("visitors"), F.ceil(F.greatest(F.count_if("home"), F.lit(1)) / BLOCK_ROWS).alias("residents"))
    dealt = visits.join(blocks, ["label", "cell"]).withColumn("h", F.xxhash64("rep"))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    visitors = dealt.withColumn("r", every("residents")).select(
        "label", "cell", F.pmod("h", "visitors").alias("q"), "r", "rep", "n", "v", F.lit(False).alias("resident"))
    residents = dealt.where("home").withColumn("q", every("visitors")).select(
        "label", "cell", "q", F.pmod("h", "residents").alias("r"), "rep", "n", "v", F.lit(True).alias("resident"))

    def verify(block: pa.Table) -> pa.Table:
        resident = block["resident"].to_numpy()
        rep, n = block["rep"].to_numpy(), block["n"].to_numpy()
        x = unit(block["v"].combine_chunks())
        v, r = np.flatnonzero(~resident), np.flatnonzero(resident)
        linked = (x[v] @ x[r].T >= min_cosine) & (rep[v][:, None] != rep[r])
        i, j = np.nonzero(linked)
        ids, where = np.unique(rep, return_inverse=True)
        root = local_roots(len(ids), where[v[i]], where[r[j]])
        links = np.bincount(where[v], linked @ n[r], len(ids)).astype(np.int64)
        return pa.table({"rep": ids, "links": links, "root": ids[root]})

    found = stored(visitors.union(residents).groupBy("label", "cell", "q", "r").applyInArrow(
        verify, "rep long, links long, root long"), "vector-links")
    links = found.groupBy("rep").agg(F.sum("links").alias("links"))
    groups = components(found.where("rep <> root").select(F.col("rep").alias("a"), F.col("root").alias("b")))
    answers = distinct.join(links, "rep").join(groups, F.col("rep") == F.col("node"), "left").select(
        "label", "v", (F.col("links") + F.col("n") - 1).alias("links"), F.coalesce("component", "rep").alias("component"))
    linked = good.join(answers, ["label", "v"]).select(
        "vec_id", F.col("links").alias("n_links"), F.col("component").alias("component_id"))
    rest = table.where(F.col("label").isNull() | ~comparable(F.col("v")))
    return linked.withColumn("kept", F.col("vec_id") == F.col("component_id")).union(
        rest.select("vec_id", F.lit(0).cast("long"), "vec_id", F.lit(True)))


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding with the number of its near duplicates and their group."""
    return near_vectors(read(spark, folder, "embeddings"))
