"""Remove long passages that occur before, found through a family of sampled suffix arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridmetrics.llm.tables import keyed, read, stored

#: Bytes of a repeat at least.  A suffix is sampled where a quarter as many bytes hash lowest among their neighbours.
MATCH = 100
#: Bytes hashed at once, and windows of one sampled suffix that a task compares in memory.
CHUNK_BYTES, GROUP_WINDOWS = 1 << 21, 1 << 21
BASE = 0x9E3779B97F4A7C15
#: Stands for a null id.
NO_ID = -(1 << 63)
U = np.uint64


def window_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of the `length` bytes from each position of `data` on."""
    step, size, out, covered = (data.astype(U) + U(1)) * U(0xD6E8FEB86659FD93), 1, None, 0
    while size <= length:
        if length & size:
            # The powers of two that make up the length, the smallest first.
            tail = step[covered:] if out is None else step[covered:len(out) + covered]
            out = tail if out is None else out[:len(tail)] * U(pow(BASE, size, 1 << 64)) + tail
            covered += size
        if size * 2 <= length:
            step = step[:-size] * U(pow(BASE, size, 1 << 64)) + step[size:]
        size *= 2
    out = out[:len(data) - length + 1]
    out = (out ^ (out >> U(31))) * U(0xBF58476D1CE4E5B9)
    return out ^ (out >> U(29))


def suffix_runs(data: np.ndarray, ends: np.ndarray, match: int) -> tuple[np.ndarray, ...]:
    """Windows of `match` bytes in runs that share their sampled suffix: key, sign, first window, windows.

    `ends` holds the end of the text at each byte; no window crosses it.  Which
    suffix is sampled depends on a window's bytes alone, so equal windows have
    equal keys; runs with equal key and sign hold the same bytes.
    """
    anchor, n = match // 4, len(data)
    padded = np.concatenate([data, np.zeros(2 * match, np.uint8)])
    keys = window_hashes(padded, anchor)[:n + match]
    bits = int(len(keys)).bit_length()
    lowest = (keys >> U(bits) << U(bits)) | np.arange(len(keys), dtype=U)
    width, size = match - anchor + 1, 1
    while size * 2 <= width:
        lowest, size = np.minimum(lowest[:-size], lowest[size:]), size * 2
    lowest = np.minimum(lowest[:n], lowest[width - size:width - size + n])
    windows = np.flatnonzero(np.arange(n) + match <= ends)
    sampled = (lowest[windows] & U((1 << bits) - 1)).astype(np.int64)
    if not len(windows):
        return (np.zeros(0, np.int64),) * 4
    start = np.flatnonzero(np.r_[True, (sampled[1:] != sampled[:-1]) | (np.diff(windows) != 1)])
    first, last = windows[start], windows[np.r_[start[1:], len(windows)] - 1]
    whole = window_hashes(padded, match)
    sign = (whole[first] * U(0x94D049BB133111EB)) ^ whole[last] + (last - first).astype(U)
    return keys[sampled[start]].view(np.int64), sign.view(np.int64), first, last - first + 1


def _segments(batch: pa.RecordBatch, match: int) -> Iterator[list[tuple[int, int, int, bytes]]]:
    """Texts of a batch by id and row, in lists of about CHUNK_BYTES; longer texts in pieces that overlap by a window."""
    part, size = [], 0
    for doc, row, text in sorted(zip(*(c.to_pylist() for c in batch.columns))):
        for at in range(0, max(1, len(text) - match + 1), CHUNK_BYTES):
            piece = text[at:at + CHUNK_BYTES + match - 1]
            part.append((doc, row, at, piece))
            size += len(piece)
            if size >= CHUNK_BYTES:
                yield part
                part, size = [], 0
    if part:
        yield part


def sampled_suffixes(docs: DataFrame, match: int) -> DataFrame:
    """The runs of all `docs` (doc, row, text): key, sign, doc, row, start, n and whether the run is known to be a repeat.

    A run that occurs before in the same chunk of texts is a repeat; it no longer
    needs its key and gets one of its own document, so that a passage of very
    many documents reaches the shuffle once per chunk.
    """
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _segments(batch, match):
                docs, rows, places, texts = zip(*part)
                sizes = np.array([len(t) for t in texts])
                owner, ends = np.repeat(np.arange(len(part)), sizes), np.repeat(np.cumsum(sizes), sizes)
                key, sign, first, n = suffix_runs(np.frombuffer(b"".join(texts), np.uint8), ends, match)
                begin, who = np.cumsum(sizes) - sizes, owner[first]
                doc, row, start = np.array(docs)[who], np.array(rows)[who], np.array(places)[who] + first - begin[who]
                order = np.lexsort((start, row, doc, sign, key))
                before = np.r_[order[:1], order[:-1]]
                again = np.zeros(len(key), bool)
                again[order] = ((key[order] == key[before]) & (sign[order] == sign[before])
                                & ((doc[order] != doc[before]) | (row[order] != row[before]) | (start[order] != start[before])))
                key = np.where(again, doc * 0x5851F42D4C957F2D, key)
                yield pa.record_batch([pa.array(x) for x in (key, sign, doc, row, start, n, again)],
                                      ["key", "sign", "doc", "row", "start", "n", "again"])

    return docs.select("doc", "row", "text").mapInArrow(
        compute, "key long, sign long, doc long, row long, start long, n long, again boolean")


class SuffixFamily:
    """Sampled suffix arrays of all texts seen so far, in levels that double in size.

    A new batch gets an array of its own, which is merge-scanned with the existing
    levels; then levels of equal size merge.  So n batches keep about log2(n)
    levels and each entry is rewritten about log2(n) times.  Batches come in the
    order of their ids: a passage counts as a repeat of any earlier batch.  Rows
    with one id are texts of their own, in the order of `row`, which tells them
    apart in all batches.  The
    family reads the texts of earlier batches again where a match is partial, so
    `docs` must come from stored tables.
    """

    def __init__(self, spark: SparkSession, match: int = MATCH, group_windows: int = GROUP_WINDOWS):
        self.spark, self.match, self.group_windows = spark, match, group_windows
        self.levels: list[tuple[int, DataFrame]] = []
        self.texts: DataFrame | None = None

    def add(self, docs: DataFrame, more_batches: bool = True) -> DataFrame:
        """Rows (doc, row, start, end): bytes of `docs` (doc, row, text) covered by windows that also start earlier.

        Spans may overlap.  Set `more_batches` to False for the last batch, whose
        array then need not be kept.
        """
        self.texts = docs if self.texts is None else self.texts.union(docs)
        runs = sampled_suffixes(docs, self.match).withColumn("new", F.lit(True))
        for _, level in self.levels:
            runs = runs.union(level.withColumns({"again": F.lit(False), "new": F.lit(False)}))
        # One shuffle and one sort by suffix serve both: equal runs, and suffixes whose surroundings differ.
        same, suffix = Window.partitionBy("key", "sign").orderBy("doc", "row", "start"), Window.partitionBy("key")
        scanned = runs.repartition("key").withColumn("again", F.col("again") | (F.rank().over(same) > 1)).withColumn(
            "partial", ~F.col("again") & (F.min("sign").over(suffix) != F.max("sign").over(suffix)))
        found = stored(scanned if more_batches else scanned.where("again OR partial").drop("sign"), "suffix-matches")
        if more_batches:
            self._keep(found.where("new AND NOT again").select("key", "sign", "doc", "row", "start", "n"))
        windows = found.where("again AND new").select("doc", "row", "start", "n").union(self._partial(found.where("partial")))
        return windows.select("doc", "row", "start", (F.col("start") + F.col("n") + (self.match - 1)).alias("end"))

    def _keep(self, level: DataFrame) -> None:
        """Add a level of size one, and merge levels while the last two are equally large."""
        self.levels.append((1, stored(level.sortWithinPartitions("key", "sign"), "suffix-level")))
        while len(self.levels) > 1 and self.levels[-1][0] == self.levels[-2][0]:
            (size, a), (_, b) = self.levels.pop(), self.levels.pop()
            merged = a.union(b).repartition("key").sortWithinPartitions("key", "sign")
            self.levels.append((2 * size, stored(merged, "suffix-level")))

    def _partial(self, runs: DataFrame) -> DataFrame:
        """Windows (doc, row, start, n) of new texts that occur earlier, where only part of a run does."""
        match, limit = self.match, self.group_windows

        def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for doc, row, text, new, runs in zip(*(c.to_pylist() for c in batch.columns)):
                    yield pa.RecordBatch.from_pylist([
                        {"key": r["key"], "doc": doc, "row": row, "start": r["start"], "new": new,
                         "bytes": text[r["start"]:r["start"] + r["n"] + match - 1]} for r in runs],
                        pa.schema([("key", pa.int64()), ("doc", pa.int64()), ("row", pa.int64()), ("start", pa.int64()),
                                   ("new", pa.bool_()), ("bytes", pa.binary())]))

        wanted = runs.groupBy("doc", "row").agg(F.first("new").alias("new"),
                                                F.collect_list(F.struct("key", "start", "n")).alias("runs"))
        parts = self.texts.join(wanted, ["doc", "row"]).select("doc", "row", "text", "new", "runs").mapInArrow(
            surroundings, "key long, doc long, row long, start long, new boolean, bytes binary")

        def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held: list[pa.RecordBatch] = []
            for batch in batches:
                held.append(batch)
                if sum(b.column(5).nbytes for b in held) > limit:
                    rows = pa.Table.from_batches(held)
                    keys = rows["key"].to_numpy()
                    last = int(np.searchsorted(keys, keys[-1]))  # the last suffix may go on in the next batch
                    if last:
                        yield _repeats(rows.slice(0, last), match, True)
                        held = rows.slice(last).combine_chunks().to_batches()
                    else:
                        yield _repeats(rows, match, False)
                        held = []
                        for batch in batches:  # a very common suffix: the rest of its windows go the same way
                            keys = batch.column(0).to_numpy()
                            end = int(np.searchsorted(keys, rows["key"][0].as_py(), "right"))
                            yield _repeats(pa.Table.from_batches([batch.slice(0, end)]), match, False)
                            if end < len(keys):
                                held = [batch.slice(end)]
                                break
            if held:
                yield _repeats(pa.Table.from_batches(held), match, True)

        found = stored(parts.repartition("key").sortWithinPartitions("key").mapInArrow(
            compare, "doc long, row long, start long, n long, new boolean, hash long"), "partial-matches")
        # Windows of suffixes too common for one task: Spark finds the first of each.
        left = found.where("hash IS NOT NULL")
        first = left.groupBy("hash").agg(F.min(F.struct("doc", "row", "start")).alias("first"))
        late = left.join(first, "hash").where(F.struct("doc", "row", "start") != F.col("first"))
        return (found.where("hash IS NULL").select("doc", "row", "start", "n")
                .union(late.where("new").select("doc", "row", "start", "n")))


def _repeats(rows: pa.Table, match: int, complete: bool) -> pa.RecordBatch:
    """Windows in `rows` (key, doc, row, start, new, bytes) that occur earlier in them, in runs.

    If the rows are not complete, every window by itself with its hash.
    """
    texts = rows["bytes"].to_pylist()
    sizes = np.array([len(t) for t in texts], np.int64)
    begin = np.cumsum(sizes) - sizes
    data = np.frombuffer(b"".join(texts), np.uint8)
    hashes = window_hashes(data, match) if len(data) >= match else np.zeros(0, U)
    owner = np.repeat(np.arange(len(texts)), np.maximum(sizes - match + 1, 0))
    at = np.arange(len(owner)) - np.repeat(np.cumsum(np.maximum(sizes - match + 1, 0)), np.maximum(sizes - match + 1, 0)) \
        + sizes[owner] - match + 1
    hashes = hashes[begin[owner] + at]
    doc, row, start, new = (rows[c].to_numpy()[owner] for c in ("doc", "row", "start", "new"))
    start = start + at
    n = np.ones(len(doc), np.int64)
    if complete:
        order = np.lexsort((start, row, doc, hashes))
        h, d, r, s = hashes[order], doc[order], row[order], start[order]
        group = np.flatnonzero(np.r_[True, h[1:] != h[:-1]][:len(h)])
        lead = np.repeat(group, np.diff(np.r_[group, len(h)]))
        late = np.zeros(len(h), bool)
        late[order] = (d != d[lead]) | (r != r[lead]) | (s != s[lead])
        keep = np.flatnonzero(late & new)
        doc, row, start, new, owner = doc[keep], row[keep], start[keep], new[keep], owner[keep]
        run = np.flatnonzero(np.r_[True, (owner[1:] != owner[:-1]) | (np.diff(start) != 1)][:len(start)])
        n = np.diff(np.r_[run, len(start)])
        doc, row, start, new, hashes = doc[run], row[run], start[run], new[run], None
    return pa.record_batch([pa.array(doc), pa.array(row), pa.array(start), pa.array(n), pa.array(new),
                            pa.nulls(len(doc), pa.int64()) if complete else pa.array(hashes.view(np.int64))],
                           ["doc", "row", "start", "n", "new", "hash"])


def cut_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Rows (doc, n_bytes, n_removed, n_spans, kept): each text's bytes without its spans (doc, row, start, end)."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                kept, at, runs = [], 0, 0
                for s in sorted((s["start"], min(s["end"], len(text))) for s in spans or ()):
                    if s[0] > at or not runs:
                        kept.append(text[at:s[0]])
                        runs += 1
                    at = max(at, s[1])
                kept = b"".join([*kept, text[at:]])
                out.append((len(text), len(text) - len(kept), runs, kept))
            yield pa.record_batch([batch.column(0), *(pa.array(c) for c in zip(*out))] if out else
                                  [batch.column(0), *(pa.array([], t) for t in (pa.int64(),) * 3 + (pa.binary(),))],
                                  ["doc", "n_bytes", "n_removed", "n_spans", "kept"])

    lists = spans.groupBy("doc", "row").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    return docs.join(lists, ["doc", "row"], "left").select("doc", "text", "spans").mapInArrow(
        cut, "doc long, n_bytes long, n_removed long, n_spans long, kept binary")


def as_bytes(docs: DataFrame, row_column: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Rows (doc, row, text) with texts as UTF-8; null text is empty, and a null id counts as the lowest number."""
    return docs.select(F.coalesce(F.col(id_column).cast("long"), F.lit(NO_ID)).alias("doc"), F.col(row_column).alias("row"),
                       F.coalesce(F.col(text_column), F.lit("")).cast("binary").alias("text"))


def without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats an earlier passage, and a digest of what is left.

    Documents with a null id come first.  Documents with one id stay apart; the
    one stored first counts as earlier.  Without documents there are no rows.
    """
    docs = as_bytes(*keyed(read(spark, folder, "documents").select("doc_id", "text"), in_files=True))
    spans = SuffixFamily(spark).add(docs, more_batches=False)
    return cut_spans(docs, spans).select(F.nullif("doc", F.lit(NO_ID)).alias("doc_id"), "n_bytes", "n_removed", "n_spans",
                                         F.sha2("kept", 256).alias("kept_sha256"))
