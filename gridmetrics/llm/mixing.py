"""Mix sources to target weights: choose whole documents whose sizes add up to each source's budget."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridmetrics.llm.tables import free_name, keyed, read, stored

#: Weights of the sources in code-point order, repeating; the size of the mix; copies a document may have.
WEIGHTS, SHARE, MAX_COPIES, SEED = (3, 1, 2), 1.5, 2, 17
#: The dynamic programme fits at most this many words; what is above is taken in whole documents first.
FIT_WORDS = 1 << 15
#: Documents of one source and size are ranked in this many parts, so that no task ranks a whole hot group.
RANK_PARTS = 64


def word_count(text: Column) -> Column:
    """Runs of characters that are not ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, share: float = SHARE) -> DataFrame:
    """Add each source's target to `sizes` (source, source_size): words in proportion to weight.

    No target exceeds MAX_COPIES times its source; the excess goes to the others
    by weight.  So every target is the smaller of its cap and of weight times one
    common level, which cumulative sums over the sources in order of cap per
    weight give exactly.  The table has one row per source.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    w = F.element_at(F.array(*map(F.lit, weights)), (rank % len(weights) + 1).cast("int"))
    ranked = sizes.withColumn("weight", w).withColumn("cap", F.col("source_size") * MAX_COPIES)
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) * share - F.sum("cap").over(order) + F.col("cap"))
             / (F.sum("weight").over(everything) - F.sum("weight").over(order) + F.col("weight")))
    levels = ranked.withColumn("level", level).withColumn("open", F.col("level") * F.col("weight") <= F.col("cap"))
    first = F.min(F.when(F.col("open"), F.struct(F.col("cap") / F.col("weight"), "level"))).over(everything)["level"]
    return levels.select("source", "source_size", F.least(
        F.col("cap").cast("double"), F.coalesce(first * F.col("weight"), F.col("cap"))).alias("target"))


def fit_budget(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their lengths add up to `budget`.

    An equal share of every length is taken first, which keeps the mix of short
    and long documents, then whole documents from the longest down until less
    than FIT_WORDS is left.  The rest is a bounded knapsack: sums that the
    remaining documents can make are bits of one integer, and the sum nearest to
    the budget is traced back.
    """
    total = int((lengths * counts).sum())
    if budget <= 0 or total == 0:
        return np.zeros_like(counts)
    if budget >= total:
        return counts.copy()
    taken = (counts * (budget / total)).astype(np.int64)
    left = budget - int((taken * lengths).sum())
    for i in np.argsort(-lengths, kind="stable"):
        if left < FIT_WORDS or not lengths[i]:
            break
        n = min(int(counts[i] - taken[i]), (left - FIT_WORDS) // int(lengths[i]) + 1, left // int(lengths[i]))
        taken[i] += n
        left -= n * int(lengths[i])
    mask, sums, items = (1 << (2 * left + 1)) - 1, 1, []
    for i in np.argsort(lengths, kind="stable"):
        size, free = int(lengths[i]), int(counts[i] - taken[i])
        if not 0 < size <= 2 * left:
            continue
        free, part = min(free, 2 * left // size), 1
        while free > 0 and not sums >> left & 1:
            n = min(part, free)
            items.append((i, n, sums))
            sums |= (sums << n * size) & mask
            free, part = free - n, part * 2
    rest, above = (sums & (1 << left) - 1).bit_length() - 1, sums >> left
    if above and (above & -above).bit_length() - 1 < left - rest:
        rest = left + (above & -above).bit_length() - 1
    for i, n, before in reversed(items):
        if not before >> rest & 1:
            taken[i] += n
            rest -= n * int(lengths[i])
    return taken


def _fit(pdf: pd.DataFrame) -> pd.DataFrame:
    """Documents to take of each length of one source; base copies go to every document."""
    pdf = pdf.sort_values("size").reset_index(drop=True)
    size, target = int(pdf.source_size[0]), float(pdf.target[0])
    base = min(int(target // size), MAX_COPIES) if size else 0
    take = fit_budget(pdf["size"].to_numpy(), pdf.n.to_numpy(), round(target) - base * size)
    return pdf[["source", "size", "source_size", "target"]].assign(base=base, take=take)


def mix(docs: DataFrame, weights: tuple = WEIGHTS, share: float = SHARE, seed: int = SEED,
        id_column: str = "doc_id", source_column: str = "source", text_column: str = "text",
        carried: tuple[str, ...] = ()) -> DataFrame:
    """Rows (id_column, size, source_size, target, taken, copies, *carried), one for each row of `docs`.

    Documents are counted by source and exact size; each source fits its budget
    on these counts, and documents of one size are taken in a seeded order, so
    reruns agree.  A null source is a source of its own, last in order.  Documents
    without words have size 0 and are taken as often as their whole source is.
    """
    sized = stored(docs.select(F.col(id_column).alias("id"), F.col(source_column).cast("string").alias("source"),
                               word_count(F.col(text_column)).alias("size"), *carried), "sizes")
    sized = sized.withColumn("h", F.xxhash64(F.coalesce("id", *carried), F.lit(seed))).withColumn("part", F.pmod("h", F.lit(RANK_PARTS)))
    parts = sized.groupBy("source", "size", "part").agg(F.count(F.lit(1)).alias("n"))
    by_size = parts.groupBy("source", "size").agg(F.sum("n").alias("n"))
    targets = source_targets(by_size.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size")))
    plan = by_size.alias("l").join(targets.alias("t"), F.col("l.source").eqNullSafe(F.col("t.source"))).select(
        "l.source", "size", "n", "source_size", "target").groupBy("source").applyInPandas(
        _fit, "source string, size long, source_size long, target double, base int, take long")
    offsets = parts.select("source", "size", "part", (F.sum("n").over(
        Window.partitionBy("source", "size").orderBy("part")) - F.col("n")).alias("before"))
    cut = offsets.alias("o").join(plan.alias("p"), F.col("o.source").eqNullSafe(F.col("p.source"))
                                  & (F.col("o.size") == F.col("p.size"))).select(
        "o.source", "o.size", "part", "source_size", "target", "base", (F.col("take") - F.col("before")).alias("take"))
    ranked = sized.withColumn("rank", F.row_number().over(
        Window.partitionBy("source", "size", "part").orderBy("h", "id", *carried)))
    copies = (F.col("base") + (F.col("rank") <= F.col("take")).cast("int")).alias("copies")
    return ranked.alias("r").join(cut.alias("c"), F.col("r.source").eqNullSafe(F.col("c.source"))
                                  & (F.col("r.size") == F.col("c.size")) & (F.col("r.part") == F.col("c.part"))).select(
        F.col("id").alias(id_column), "r.size", "source_size", "target", copies, *carried).select(
        id_column, "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies", *carried)


def mixed_documents(docs: DataFrame, in_files: bool = False) -> DataFrame:
    """The mix itself: `docs` with each document as often as the mix takes it.

    `in_files`: `docs` is read straight from files (see `keyed`).
    """
    rows, key = keyed(docs, in_files)
    copies, copy = free_name(rows, "copies"), free_name(rows, "copy")
    taken = stored(mix(rows.select("doc_id", "source", "text", key), carried=(key,)).where("copies > 0").select(
        key, F.col("copies").alias(copies)), "taken-documents")
    # Nearly every document has a row here, so it is merged at every size rather than sent to all tasks at some.
    return rows.join(taken.hint("merge"), key).withColumn(copy, F.explode(F.sequence(F.lit(1), copies))).select(*docs.columns)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of every document."""
    return mix(read(spark, folder, "documents"))
