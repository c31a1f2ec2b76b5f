"""A Merkle manifest of a table: one root digest for all rows, and proofs that single rows belong to it.

Every group of rows (a language, say) has a tree of its own with `FANOUT`
children per node; the roots of these trees are the leaves of one top tree.
Leaves are numbered in order, so a node is known by its tree, level and place.

Proofs are made for blocks of neighbouring leaves at once.  A block works out
which nodes it cannot derive from its own leaves, fetches exactly those, derives
the rest, and reads every leaf's proof from the nodes it then holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmetrics.llm.tables import stored

FANOUT = 8
#: Levels of a block: it holds FANOUT ** BLOCK_LEVELS leaves at most.
BLOCK_LEVELS = 4
BLOCK = FANOUT ** BLOCK_LEVELS
#: The tree over the roots of all other trees, which are numbered from 0.
TOP = -1

PROVEN = ("subroot string, root string, proof_sha256 string, folded_root string, verified boolean")


def hashed(parts: str) -> str:
    """The lower-case hex SHA-256 of texts joined together."""
    return sha256(parts.encode()).hexdigest()


def row_digest(*columns: Column) -> Column:
    """A row's leaf digest: each value as its length in bytes, a colon and its text, or `-` for null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)).cast("binary"), 256)


def numbered(rows: DataFrame, order: list[str], name: str) -> DataFrame:
    """`rows` stored with their place in `order` (nulls first) as column `name`, counted from 0.

    Rows are dealt to tasks by ranges and numbered there; only each task's row
    count passes through a single window.
    """
    ids = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                 .withColumn("_id", F.monotonically_increasing_id()), "numbered")
    part, within = F.shiftrightunsigned("_id", 33), F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))
    counts = ids.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    before = counts.select("_part", F.expr("sum(_rows) OVER (ORDER BY _part) - _rows").alias("_before"))
    return (ids.withColumn("_part", part).join(F.broadcast(before), "_part")  # one row for each task that wrote rows
            .withColumn(name, F.col("_before") + within).drop("_id", "_part", "_before"))


def widths(leaves: int) -> list[int]:
    """Nodes on each level of a tree, from its leaves up to its root."""
    out = [leaves]
    while out[-1] > 1:
        out.append(-(-out[-1] // FANOUT))
    return out


def _parents(digests: list[str], first: int) -> list[str]:
    """Digests of the parents of neighbouring nodes whose first has the place `first`, a multiple of FANOUT."""
    assert first % FANOUT == 0
    return [hashed("".join(digests[i:i + FANOUT])) for i in range(0, len(digests), FANOUT)]


def grown(leaves: DataFrame) -> DataFrame:
    """All nodes (tree, level, place, digest) above and including `leaves` (tree, size, place, digest).

    Each pass lifts blocks of leaves by up to BLOCK_LEVELS levels, so a tree of 68
    billion leaves takes three passes.
    """
    def lift(level: int):
        def block(table: pa.Table) -> pa.Table:
            order = table.column("place").to_numpy().argsort()
            size, tree, place = (table.column(c)[0].as_py() for c in ("size", "tree", "place"))
            digests = table.column("digest").take(order).to_pylist()
            first, levels, places, out = place // BLOCK * BLOCK, [], [], []
            for up, width in enumerate(widths(size)[level + 1:][:BLOCK_LEVELS], 1):
                digests, first = _parents(digests, first), first // FANOUT
                levels += [level + up] * len(digests)
                places += range(first, first + len(digests))
                out += digests
            n = len(out)
            return pa.table([pa.array([tree] * n, pa.int64()), pa.array([size] * n, pa.int64()),
                             pa.array(levels, pa.int32()), pa.array(places, pa.int64()), pa.array(out, pa.string())],
                            ["tree", "size", "level", "place", "digest"])
        return block

    wide = leaves.select("tree", "size", F.lit(0).alias("level"), "place", "digest")
    passes, level = [wide], 0
    largest = leaves.agg(F.max("size")).first()[0] or 0
    while level + 1 < len(widths(largest)):
        here = passes[-1].where((F.col("level") == level) & (F.col("size") > FANOUT ** level))
        passes.append(stored(here.groupBy("tree", F.expr(f"place div {BLOCK}")).applyInArrow(
            lift(level), "tree long, size long, level int, place long, digest string"), "tree-nodes"))
        level += BLOCK_LEVELS
    out = passes[0]
    for p in passes[1:]:
        out = out.union(p)
    return out


@dataclass(frozen=True)
class Manifest:
    """Leaves and nodes (tree, level, place, digest).

    A leaf holds its row's columns, named with the prefix row_, its digest, and
    its tree, that tree's size, its place there and the number of trees.
    """

    leaves: DataFrame
    nodes: DataFrame

    @property
    def root(self) -> str | None:
        """The digest of the whole table, or None for an empty one."""
        top = self.nodes.where(F.col("tree") == TOP).orderBy(F.desc("level")).first()
        return top and top["digest"]


def manifest(rows: DataFrame, tree: str, order: list[str], digest: str = "leaf") -> Manifest:
    """The manifest of `rows`: a tree for each value of column `tree` (null is one), its leaves in `order`.

    `digest` names the column with each row's leaf digest.  Ties in `order` are
    broken by the digest, and equal rows are leaves side by side.  No rows give no
    nodes.
    """
    named = rows.select(*(F.col(c).alias(f"row_{c}") for c in rows.columns), F.col(tree).alias("of"), F.col(digest).alias("digest"))
    placed = numbered(named, ["of", *(f"row_{c}" for c in order), "digest"], "at")
    sizes = placed.groupBy("of").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("size"))
    trees = numbered(sizes, ["of"], "tree").withColumnRenamed("of", "tree_of")
    n = trees.count()
    leaves = stored(placed.join(trees, F.col("of").eqNullSafe(F.col("tree_of"))).select(
        *(f"row_{c}" for c in rows.columns), "digest", "tree", "size", (F.col("at") - F.col("first")).alias("place"),
        F.lit(n).cast("long").alias("trees")), "leaves")
    nodes = grown(leaves.select("tree", "size", "place", "digest"))
    tops = nodes.groupBy("tree").agg(F.max_by("digest", "level").alias("digest"))
    top = grown(stored(tops.select(F.lit(TOP).cast("long").alias("tree"), F.lit(n).cast("long").alias("size"),
                                   F.col("tree").alias("place"), "digest"), "tree-roots"))
    return Manifest(leaves, nodes.union(top).drop("size"))


def missing(places: np.ndarray, width: list[int]) -> Iterator[tuple[int, np.ndarray]]:
    """The nodes that the leaves at `places` need from elsewhere, level by level, to derive their root."""
    held = np.unique(places)
    for level, n in enumerate(width[:-1]):
        parents = np.unique(held // FANOUT)
        children = (parents[:, None] * FANOUT + np.arange(FANOUT)).ravel()
        children = children[children < n]
        yield level, np.setdiff1d(children, held, assume_unique=True)
        held = parents


class Branch:
    """The part of one tree above some of its leaves."""

    def __init__(self, held: dict[int, str], fetched: dict[tuple[int, int], str], width: list[int]):
        self.joined: list[dict[int, str]] = []  # for each level, the children's digests by parent
        for level in range(len(width) - 1):
            held = held | {place: d for (at, place), d in fetched.items() if at == level}
            runs: dict[int, list[str]] = {}
            for place in sorted(held):
                runs.setdefault(place // FANOUT, []).append(held[place])
            self.joined.append({p: "".join(r) for p, r in runs.items()})
            held = {p: hashed(j) for p, j in self.joined[-1].items()}
        (self.root,) = held.values()

    def siblings(self, place: int) -> Iterator[tuple[str, str]]:
        """For each level, the digests left and right of the node on the way up from leaf `place`."""
        for level in self.joined:
            run, at = level[place // FANOUT], place % FANOUT * 64
            yield run[:at], run[at + 64:]
            place //= FANOUT


def proofs(kept: Manifest, asked: DataFrame, current: str, columns: list[str]) -> DataFrame:
    """Check `asked`, any rows of `kept.leaves`, against the manifest.

    Returns `columns` (named without the prefix row_) and subroot, root, proof_sha256
    (of all siblings on the way to the root), folded_root and verified: whether the
    digest in column `current`, folded with the proof, gives the root again.
    """
    held = ["tree", "size", "trees", "place"]
    block = F.expr(f"place div {BLOCK}").alias("block")
    asked = asked.select(*held, "digest", F.col(f"row_{current}").alias("current"),
                         *(F.col(f"row_{c}").alias(f"out_{c}") for c in columns))

    def needed(key: tuple, table: pa.Table) -> pa.Table:
        tree, size, trees = (table.column(c)[0].as_py() for c in ("tree", "size", "trees"))
        parts = [(tree, level, p) for level, p in missing(table.column("place").to_numpy(), widths(size))]
        parts += [(TOP, level, p) for level, p in missing(np.array([tree]), widths(trees))]
        of, levels = (np.concatenate([np.full(len(p), x[i]) for *x, p in parts] or [np.zeros(0)]) for i in (0, 1))
        places = np.concatenate([p for *_, p in parts] or [np.zeros(0)])
        return pa.table([pa.array([k.as_py()] * len(places), pa.int64()) for k in key]
                        + [pa.array(of.astype("i8")), pa.array(levels.astype("i4")), pa.array(places.astype("i8"))],
                        ["in_tree", "in_block", "tree", "level", "place"])

    wanted = asked.select(*held).groupBy("tree", block).applyInArrow(
        needed, "in_tree long, in_block long, tree long, level int, place long")
    fetched = wanted.join(kept.nodes, ["tree", "level", "place"])

    def expand(table: pa.Table, nodes: pa.Table) -> pa.Table:
        tree, size, trees = (table.column(c)[0].as_py() for c in ("tree", "size", "trees"))
        got: dict[int, dict[tuple[int, int], str]] = {tree: {}, TOP: {}}
        for of, level, place, digest in zip(*(nodes.column(c).to_pylist() for c in ("tree", "level", "place", "digest"))):
            got[of][level, place] = digest
        places = table.column("place").to_pylist()
        own = Branch(dict(zip(places, table.column("digest").to_pylist())), got[tree], widths(size))
        top = Branch({tree: own.root}, got[TOP], widths(trees))
        above = list(top.siblings(tree))
        rest = "".join(a + b for a, b in above)
        digests, folded = [], []
        for place, node in zip(places, table.column("current").to_pylist()):
            way = list(own.siblings(place))
            digests.append(hashed("".join(a + b for a, b in way) + rest))
            for left, right in way + above:
                node = hashed(left + node + right)
            folded.append(node)
        n = len(places)
        out = [table.column(f"out_{c}") for c in columns] + [
            pa.array([own.root] * n), pa.array([top.root] * n), pa.array(digests), pa.array(folded),
            pa.array([f == top.root for f in folded])]
        return pa.table(out, [*columns, "subroot", "root", "proof_sha256", "folded_root", "verified"])

    schema = ", ".join(f"`{c}` {asked.schema[f'out_{c}'].dataType.simpleString()}" for c in columns)
    return asked.groupBy("tree", block).cogroup(fetched.groupBy("in_tree", "in_block")).applyInArrow(
        expand, f"{schema}, {PROVEN}")
