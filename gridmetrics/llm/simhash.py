"""Near-duplicate texts by SimHash fingerprints that differ in few bits, compared exactly in tiles."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmetrics.llm.components import components, local_roots
from gridmetrics.llm.tables import keyed, read, stored

HASH_SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 3
#: Fingerprints in one tile, and pairs compared at once inside a task.
TILE_ROWS, BLOCK_PAIRS = 16_384, 1 << 21


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a UTF-8 text as a signed integer.

    A-Z become lower case, words end at ASCII white space, and every run of
    `shingle_words` words votes with its XXH64.  Shorter texts vote once, whole;
    a text without words has fingerprint 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), ">u8")
    votes = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.uint32)
    return int.from_bytes(np.packbits(votes * 2 > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Rows (id, fp) for every row of `docs`."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            fps = [fingerprint(t.as_py(), shingle_words) for t in b.column(1)]
            yield pa.record_batch([b.column(0), pa.array(fps, pa.int64())], ["id", "fp"])

    return docs.select(F.col(id_column).cast("long"), F.col(text_column).cast("binary")).mapInArrow(
        compute, "id long, fp long")


def _quarters(fps: np.ndarray) -> np.ndarray:
    """Bits set in each 16-bit quarter, one row per fingerprint."""
    return np.bitwise_count(fps.view(np.uint16).reshape(-1, 4)).astype(np.int8)


def _runs(fps: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order that brings equal quarter counts together, those counts, and where each run of them starts."""
    counts = _quarters(fps)
    order = np.lexsort(counts.T)
    counts = counts[order]
    starts = np.flatnonzero(np.r_[True, (counts[1:] != counts[:-1]).any(1)])
    return order, counts[starts], np.r_[starts, len(fps)]


def tile_links(a: np.ndarray, b: np.ndarray, max_distance: int) -> np.ndarray:
    """Roots of the fingerprints a followed by b when those within `max_distance` bits are linked.

    Small tiles are compared whole.  Larger ones first fall into runs with equal
    bit counts per quarter, and runs whose counts differ by more than the
    distance are skipped, which loses no link.
    """
    parent = np.arange(len(a) + len(b))
    if len(a) * len(b) <= BLOCK_PAIRS:
        jobs, oa, ob = [(0, len(a), 0, len(b))], np.arange(len(a)), np.arange(len(b))
    else:
        (oa, ca, sa), (ob, cb, sb) = _runs(a), _runs(b)
        jobs = [(sa[i], sa[i + 1], sb[j], sb[j + 1]) for i in range(len(ca))
                for j in np.flatnonzero(np.abs(cb - ca[i]).sum(1) <= max_distance)]
    a, b = a[oa], b[ob]
    for lo, hi, left, right in jobs:
        step = max(1, BLOCK_PAIRS // (right - left))
        for at in range(lo, hi, step):
            i, j = np.nonzero(np.bitwise_count(a[at:min(hi, at + step), None] ^ b[None, left:right]) <= max_distance)
            if len(i):
                parent = local_roots(len(parent), oa[at + i], len(a) + ob[left + j], parent)
    return parent


def fingerprint_links(distinct: DataFrame, max_distance: int) -> DataFrame:
    """Links (a, b) that connect all rows of `distinct` (fp, rep) within `max_distance` bits.

    A tile holds fingerprints with equal bit counts in their upper and in their
    lower half, at most about TILE_ROWS of them.  Only tiles whose counts differ by
    at most the distance meet.  A pair of tiles returns at most one link per
    fingerprint, enough to connect what it found, and never every pair.
    """
    keyed = distinct.where("rep IS NOT NULL").select(
        "fp", "rep", F.bit_count(F.shiftrightunsigned("fp", 32)).alias("hi"),
        F.bit_count(F.col("fp").bitwiseAND(F.lit(0xFFFFFFFF))).alias("lo"))
    # At most 33 x 33 rows: a half has 0 to 32 bits set.
    parts = keyed.groupBy("hi", "lo").agg(F.ceil(F.count(F.lit(1)) / TILE_ROWS).alias("parts"))
    tiles = stored(
        keyed.join(F.broadcast(parts), ["hi", "lo"])
             .groupBy("hi", "lo", F.pmod(F.xxhash64("fp"), F.col("parts")).alias("part"))
             .agg(F.collect_list(F.struct("fp", "rep")).alias("x"))
             .select("hi", "lo", "part", F.col("x.fp").alias("fps"), F.col("x.rep").alias("reps")), "tiles")
    steps = [(i, j) for i in range(max_distance + 1) for j in range(-max_distance, max_distance + 1)
             if i + abs(j) <= max_distance and (i, j) >= (0, 0)]
    meets = F.explode(F.array(*(F.struct((F.col("hi") + i).alias("hi"), (F.col("lo") + j).alias("lo")) for i, j in steps)))
    left = tiles.select("hi", "lo", "part", "fps", "reps", meets.alias("other"))
    right = tiles.select(*(F.col(c).alias(f"{c}2") for c in tiles.columns))
    pairs = left.join(right, (F.col("other.hi") == F.col("hi2")) & (F.col("other.lo") == F.col("lo2"))
                      & ((F.col("hi") != F.col("hi2")) | (F.col("lo") != F.col("lo2")) | (F.col("part") <= F.col("part2"))))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                a, ra, b, rb = (c[row].values.to_numpy(zero_copy_only=False) for c in batch.columns)
                root = tile_links(a.view(np.uint64), b.view(np.uint64), max_distance)
                linked, reps = np.flatnonzero(root != np.arange(len(root))), np.concatenate([ra, rb])
                yield pa.record_batch([pa.array(reps[linked]), pa.array(reps[root[linked]])], ["a", "b"])

    return pairs.select("fps", "reps", "fps2", "reps2").repartition(
        max(pairs.sparkSession.sparkContext.defaultParallelism * 4, 32)).mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Rows (id_column, fingerprint, component_id), one for each row of `docs`.

    Documents whose fingerprints differ in at most `max_distance` bits are
    linked; component_id is the smallest id reachable over links.  Equal
    fingerprints are grouped first, so copies add no comparisons.  Null and empty
    texts share fingerprint zero.  A null id takes part in no link beyond the
    rows with its own fingerprint.
    """
    fps = stored(fingerprints(docs, shingle_words, id_column, text_column), "fingerprints")
    distinct = stored(fps.groupBy("fp").agg(F.min("id").alias("rep")), "distinct-fingerprints")
    found = components(stored(fingerprint_links(distinct, max_distance), "fingerprint-links"))
    groups = distinct.join(found, F.col("rep") == F.col("node"), "left").select(
        "fp", F.coalesce("component", "rep").alias("component_id"))
    return fps.join(groups, "fp").select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, in_files: bool = False) -> DataFrame:
    """`docs` with one document of each group of near duplicates: the one with the smallest id, null last.

    `in_files`: `docs` is read straight from files (see `keyed`).
    """
    rows, key = keyed(docs, in_files)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", key))[key].alias(key)
    groups = stored(near_duplicates(rows.select(key, "text"), id_column=key).join(
        rows.select(key, "doc_id"), key).select(key, "doc_id", "component_id"), "near-copies")
    dropped = stored(groups.select(key).join(groups.groupBy("component_id").agg(first), key, "left_anti"), "dropped-near-copies")
    return rows.join(dropped, key, "left_anti").select(*docs.columns)


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint and its group of near duplicates."""
    return near_duplicates(read(spark, folder, "documents"))
