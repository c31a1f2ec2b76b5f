"""Pack documents into training sequences, each filled with lexically related text."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gridmetrics.llm.tables import read, stored

TOKENIZER_FILE, END_ID, WINDOW = "word_bpe_49k.json", 2, 4096
#: How the vocabulary marks tokens that end a word.
WORD_END = "</w>"
#: BM25 constants, tokens in one index shard, and pieces whose ids a task remembers.
K1, B, SHARD_TOKENS, CACHED_PIECES = 1.2, 0.75, 4_000_000, 600_000
#: Documents whose ids a task holds before it passes them on.
ENCODED_ROWS = 500
#: Documents whose terms are sorted at once.
TERM_ROWS = 256
#: Terms in more than this share of a shard's documents have a column in its matrix.
COMMON = 1 / 8
#: Numbers in a topic vector; rounds that find its axes, and at most about so many documents and tokens to learn them from.
DIMENSIONS, AXES_ROUNDS, AXES_DOCS, AXES_TOKENS = 64, 4, 4000, 5_000_000
#: Documents per shard that shape the topic tree and that measure its leaves; the most of the former in one leaf.
TREE_SAMPLE, SIZE_SAMPLE, LEAF_SAMPLE = 24, 512, 6


#: The tokenizer encodes these pieces one by one in lower-cased Latin-1 text: endings, letters, a digit, other signs.
PIECES = re.compile(r"[a-zªµºß-öø-ÿ]+|'(?:s|t|re|ve|m|ll|d)|[0-9²³¹¼-¾]|[^\t-\r \x85\xa0a-zªµºß-öø-ÿ0-9²³¹¼-¾]+")


def split_pieces(text: str) -> tuple[list[str], bool]:
    """Parts of `text` that the tokenizer encodes alike alone and in the text, and whether they are its own pieces.

    They are for Latin-1 text, and few of them are new in each text.
    Other alphabets, and texts that may name a special token, are only split at white space.
    """
    if "<|" not in text:
        try:
            text.encode("latin-1")
            return PIECES.findall(text.lower()), True
        except UnicodeEncodeError:
            pass
    return re.findall(r"[^\t-\r ]+", text), False


def encode_pieces(tokenizer: Tokenizer, pieces: list[str], last: np.ndarray | None = None) -> list[bytes]:
    """Token ids of each piece; all go through the tokenizer as one text, which takes half the time.

    `last` marks the ids that end a word, and is given only for the tokenizer's own
    pieces; those of others are told apart by their places in the text.
    """
    if not pieces:
        return []
    encoding = tokenizer.encode(" ".join(pieces), add_special_tokens=False)
    ids = np.array(encoding.ids, np.uint16)
    ends = [] if last is None else (np.flatnonzero(last[ids]) + 1).tolist()
    if len(ends) != len(pieces):
        starts = np.array(encoding.offsets, np.int64).reshape(-1, 2)[:, 0]
        ends = np.searchsorted(starts, np.cumsum([len(p) + 1 for p in pieces])).tolist()
    return [ids[a:b].tobytes() for a, b in zip([0, *ends], ends)]


@lru_cache(1)
def tokenizer_and_pieces(path: str) -> tuple[Tokenizer, np.ndarray, dict[str, bytes]]:
    """The tokenizer, which ids end a word, and the ids of pieces met so far; a Python worker keeps them between tasks."""
    tokenizer = Tokenizer.from_file(path)
    if tokenizer.get_vocab_size() > 1 << 16:
        raise ValueError("token ids of this vocabulary do not fit 16 bits")
    last = np.zeros(1 << 16, bool)
    last[[i for token, i in tokenizer.get_vocab().items() if token.endswith(WORD_END)]] = True
    return tokenizer, last, {}


def encode(docs: DataFrame, tokenizer_path: str, end_id: int = END_ID,
           id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Rows (id, n, ids): every text as unsigned 16-bit little-endian token ids, then `end_id`.

    For tokenizers that split text as `split_pieces` does, so that each piece is
    encoded once and looked up from then on, up to CACHED_PIECES of them.  Null text is empty text.
    """
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (tokenizer, last, known), end = tokenizer_and_pieces(tokenizer_path), np.uint16(end_id).tobytes()
        for batch in (b.slice(at, ENCODED_ROWS) for b in batches for at in range(0, b.num_rows, ENCODED_ROWS)):
            out = []
            for text in batch.column(1):
                pieces, own = split_pieces((text.as_py() or b"").decode("utf-8", "replace"))
                new = list(set(pieces).difference(known))
                known.update(zip(new, encode_pieces(tokenizer, new, last if own else None)))
                out.append(b"".join(map(known.__getitem__, pieces)) + end)
                if len(known) > CACHED_PIECES:  # the pieces met first are the frequent ones
                    for piece in new:
                        del known[piece]
            yield pa.record_batch([batch.column(0), pa.array([len(x) // 2 for x in out], pa.int64()),
                                   pa.array(out, pa.binary())], ["id", "n", "ids"])

    return docs.select(F.col(id_column).cast("long"), F.col(text_column).cast("binary")).mapInArrow(
        compute, "id long, n long, ids binary")


def distinct_terms(docs: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct terms of all documents in one row, how often each occurs, and how many each document has."""
    found = []
    for at in range(0, len(docs), TERM_ROWS):
        part = docs[at:at + TERM_ROWS]
        keys = np.repeat(np.arange(len(part), dtype=np.uint32) << 16, [len(d) for d in part]) | np.concatenate(part)
        keys.sort()
        first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][:len(keys)])
        found.append(((keys[first] & 0xFFFF).astype(np.uint16), np.diff(np.r_[first, len(keys)]),
                      np.bincount(keys[first] >> 16, minlength=len(part))))
    return tuple(np.concatenate(x) for x in zip(*found))


def document_frequencies(encoded: DataFrame) -> np.ndarray:
    """In how many documents each token id occurs; one number per id of the vocabulary, however many documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(1 << 16, np.int64)
        for batch in batches:
            if batch.num_rows:
                terms = distinct_terms([np.frombuffer(x.as_py(), np.uint16) for x in batch.column(0)])[0]
                seen += np.bincount(terms, minlength=len(seen))
        some = np.flatnonzero(seen)
        yield pa.record_batch([pa.array(some), pa.array(seen[some])], ["token", "n"])

    total = np.zeros(1 << 16, np.int64)
    for r in encoded.select("ids").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n")).collect():
        total[r[0]] = r[1]
    return total


def bm25_terms(docs: list[np.ndarray], idf: np.ndarray, mean_length: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct terms of all documents in one row, their BM25 weights, and where each document's terms start."""
    flat, tf, sizes = distinct_terms(docs)
    length = np.repeat([len(d) for d in docs], sizes)
    weight = idf[flat] * tf * (K1 + 1) / (tf + K1 * (1 - B + B * length / mean_length))
    return flat, weight.astype(np.float32), np.r_[0, np.cumsum(sizes)]


class Bm25Index:
    """BM25 weights of one shard's documents, by term: a matrix for common terms, lists of documents for the others."""

    def __init__(self, docs: list[np.ndarray], idf: np.ndarray, mean_length: float):
        self.size = len(docs)
        self.terms, weight, self.at = bm25_terms(docs, idf, mean_length)
        owner = np.repeat(np.arange(self.size), np.diff(self.at))
        common = np.bincount(self.terms, minlength=len(idf)) > self.size * COMMON
        self.column = np.where(common, np.cumsum(common) - 1, -1)
        dense = common[self.terms]
        self.matrix = np.zeros((self.size, common.sum()), np.float32)
        self.matrix[owner[dense], self.column[self.terms[dense]]] = weight[dense]
        rare = self.terms[~dense]
        order = np.argsort(rare, kind="stable")
        self.owner, self.weight = owner[~dense][order], weight[~dense][order]
        self.starts = np.searchsorted(rare[order], np.arange(len(idf) + 1))

    def scores(self, doc: int) -> np.ndarray:
        """BM25 scores of all documents for all terms of `doc`."""
        terms = self.terms[self.at[doc]:self.at[doc + 1]]
        columns = self.column[terms]
        query = np.zeros(self.matrix.shape[1], np.float32)
        query[columns[columns >= 0]] = 1
        spans = [slice(a, b) for a, b in zip(self.starts[terms], self.starts[terms + np.int64(1)]) if a < b]
        found = self.matrix @ query
        if spans:
            found = found + np.bincount(np.concatenate([self.owner[s] for s in spans]),
                                        np.concatenate([self.weight[s] for s in spans]), self.size)
        return found


def related_order(lengths: np.ndarray, index: Bm25Index, window: int) -> np.ndarray:
    """Documents in the order they fill windows.

    A seed's best unused neighbours fill its window; the one that crosses the
    window's end goes on in the next window and is its seed.
    """
    unused, order, seed, position = np.ones(len(lengths), bool), [np.array([0])], 0, int(lengths[0])
    unused[0] = False
    while unused.any():
        free = np.flatnonzero(unused)
        ranked = free[np.argsort(-index.scores(seed)[free], kind="stable")]
        ends = np.cumsum(lengths[ranked])
        taken = ranked[:np.searchsorted(ends, window - position % window) + 1]
        order.append(taken)
        unused[taken] = False
        position += int(ends[len(taken) - 1])
        seed = int(taken[-1])
    return np.concatenate(order)


def cut_points(total: int, window: int) -> np.ndarray:
    """Starts of the sequences: full windows, then falling powers of two, so that nothing is padded."""
    points, rest = list(range(0, total, window)), total % window
    at = total - rest
    while rest:
        part = 1 << (rest.bit_length() - 1)
        at, rest = at + part, rest - part
        points += [at] * bool(rest)
    return np.array(points)


def weighted_terms(docs: list[np.ndarray], df: np.ndarray, idf: np.ndarray,
                   mean_length: float) -> list[tuple[np.ndarray, np.ndarray]]:
    """Terms of each document with weights whose products over shared terms grow with the BM25 score."""
    if not docs:
        return []
    flat, weight, at = bm25_terms(docs, idf, mean_length)
    weight *= ((df > 1) / np.sqrt(idf)).astype(np.float32)[flat]  # a term that no other document has relates to none
    return [(flat[a:b], weight[a:b] / max(1e-9, np.linalg.norm(weight[a:b]))) for a, b in zip(at, at[1:])]


def topic_axes(rows: list[tuple[np.ndarray, np.ndarray]], terms: int) -> np.ndarray:
    """One vector per term: the main singular directions of the documents `rows`, by subspace iteration.

    Terms that occur in the same documents get near vectors, so documents can be
    close that share a topic and few words.
    """
    axes = np.random.default_rng(0).standard_normal((terms, DIMENSIONS), np.float32)
    for _ in range(AXES_ROUNDS):
        found = np.zeros_like(axes)
        for t, w in rows:
            found[t] += w[:, None] * (w @ axes[t])
        axes = np.linalg.qr(found)[0]
    return axes


def topic_vectors(rows: list[tuple[np.ndarray, np.ndarray]], axes: np.ndarray) -> np.ndarray:
    """The place of each document among the topics, as a unit vector."""
    vectors = np.array([w @ axes[t] for t, w in rows], np.float32).reshape(-1, axes.shape[1])
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


class TopicTree:
    """Splits documents in two by their vectors again and again, so that related documents reach the same or a near leaf."""

    def __init__(self, sample: np.ndarray, leaf: int = LEAF_SAMPLE):
        self.normals, self.offsets, self.children, self.leaves = [], [], [], 0
        self._grow(sample, leaf)
        self.normals = np.array(self.normals, np.float32).reshape(-1, sample.shape[1])

    def _grow(self, sample: np.ndarray, leaf: int) -> int:
        """Number of the node that splits `sample`, or -1 - n for leaf n."""
        sides = two_means(sample) if len(sample) > leaf else None
        if sides is None:
            self.leaves += 1
            return -self.leaves
        node, (low, high) = len(self.normals), (sample[~sides].mean(0), sample[sides].mean(0))
        self.normals.append(high - low)
        self.offsets.append(float((high - low) @ (high + low)) / 2)
        self.children.append((0, 0))
        sides = sample @ self.normals[node] > self.offsets[node]
        self.children[node] = self._grow(sample[~sides], leaf), self._grow(sample[sides], leaf)
        return node

    def find(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector."""
        node = np.full(len(vectors), 0 if self.children else -1)
        children, offsets = np.array(self.children).reshape(-1, 2), np.array(self.offsets)
        while (inner := np.flatnonzero(node >= 0)).size:
            at = node[inner]
            node[inner] = children[at, (np.einsum("ij,ij->i", vectors[inner], self.normals[at]) > offsets[at]).astype(int)]
        return -1 - node


def two_means(sample: np.ndarray) -> np.ndarray | None:
    """Which rows belong to the second of two clusters, started along the widest direction; None if all rows are alike."""
    centred = sample - sample.mean(0)
    axis = centred[np.argmax((centred ** 2).sum(1))]
    for _ in range(8):
        axis = centred.T @ (centred @ axis)
        if not (size := np.linalg.norm(axis)) > 1e-9:
            return None
        axis = axis / size
    sides = centred @ axis > 0
    for _ in range(8):
        if sides.all() or not sides.any():
            return None
        low, high = centred[~sides].mean(0), centred[sides].mean(0)
        sides = centred @ (high - low) > (high - low) @ (high + low) / 2
    return None if sides.all() or not sides.any() else sides


def related_shards(encoded: DataFrame, df: np.ndarray, idf: np.ndarray, documents: int, mean_length: float,
                   shard_tokens: int) -> DataFrame:
    """`encoded` with a column shard: lexically related documents share one, of about `shard_tokens` tokens.

    A tree over a sample of the documents orders all of them by topic.  Shards are
    stretches of that order.  They end between leaves; only a leaf larger than a
    shard, such as one of many copies, is dealt to several.
    """
    total = documents * mean_length
    shards = max(1, round(total / shard_tokens))
    if shards == 1:
        return encoded.withColumn("shard", F.lit(0).cast("long"))

    def sampled(share: float) -> DataFrame:
        return encoded.where(F.pmod(F.xxhash64("id", "ids"), F.lit(1 << 40)) < F.lit(int(min(1, share) * (1 << 40))))

    def terms(ids: Iterable) -> list[tuple[np.ndarray, np.ndarray]]:
        return weighted_terms([np.frombuffer(x, np.uint16) for x in ids], df, idf, mean_length)

    # Both limits hold however large the corpus is.
    learnt_from = sampled(min(AXES_DOCS / documents, AXES_TOKENS / total)).select("ids").collect()
    axes = topic_axes(terms(sorted(bytes(r[0]) for r in learnt_from)), len(idf))

    def vectors(ids: pa.Array) -> np.ndarray:
        return topic_vectors(terms(x.as_py() for x in ids), axes)

    def vector_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([pa.array([v.tobytes() for v in vectors(batch.column("ids"))], pa.binary())], ["vector"])

    def leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("leaf", pa.array(tree.find(vectors(batch.column("ids"))), pa.int64()))

    def placed(docs: DataFrame) -> DataFrame:
        return docs.select("id", "n", "ids").mapInArrow(leaves, "id long, n long, ids binary, leaf long")

    # About 6 kB per shard.
    sample = sampled(shards * TREE_SAMPLE / documents).mapInArrow(vector_bytes, "vector binary").collect()
    tree = TopicTree(np.frombuffer(b"".join(sorted(bytes(r[0]) for r in sample)), np.float32).reshape(-1, DIMENSIONS))
    tokens = np.zeros(tree.leaves)
    for r in placed(sampled(shards * SIZE_SAMPLE / documents)).groupBy("leaf").agg(F.sum("n")).collect():
        tokens[r[0]] = r[1]
    share = tokens / max(1, tokens.sum()) * shards  # of each leaf, in shards
    begins = np.cumsum(share) - share
    large = share > 1
    begins, widths = np.where(large, begins, begins + share / 2), np.where(large, share, 0)
    places = encoded.sparkSession.createDataFrame(
        list(zip(range(tree.leaves), begins.tolist(), widths.tolist())), "leaf long, begin double, width double")
    part = F.pmod(F.xxhash64("id", "ids"), F.lit(1 << 20)) / (1 << 20)
    return placed(encoded).join(F.broadcast(places), "leaf").select(
        "id", "n", "ids", F.least(F.floor(F.col("begin") + F.col("width") * part), F.lit(shards - 1)).alias("shard"))


def pack(encoded: DataFrame, window: int = WINDOW, shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Pieces of `encoded` documents (id, n, ids) laid out in sequences of at most `window` tokens.

    Returns doc_id, start, length, doc_tokens, sequence_id, offset and ids (the
    piece's ids, unsigned 32-bit little-endian).  Every token lies in exactly one
    piece.  Related documents are brought together in shards of about `shard_tokens`
    tokens; a task holds one shard's index and packs it, with term statistics of
    the whole corpus.  No documents give no rows.
    """
    total = encoded.agg(F.sum("n"), F.count(F.lit(1))).first()
    mean = (total[0] or 0) / max(1, total[1])
    df = document_frequencies(encoded)
    idf = np.log1p((total[1] - df + 0.5) / (df + 0.5))

    def fill(table: pa.Table) -> pa.Table:
        tokenizer_and_pieces.cache_clear()  # all texts are encoded; a shard's index takes this memory
        table = table.sort_by([("id", "ascending"), ("n", "ascending")])
        shard, ids = table["shard"][0].as_py(), [np.frombuffer(x.as_py(), np.uint16) for x in table["ids"]]
        lengths = np.array([len(x) for x in ids])
        order = related_order(lengths, Bm25Index(ids, idf, mean), window)
        begins = np.cumsum(lengths[order]) - lengths[order]
        whole = int(lengths.sum())
        sequences = cut_points(whole, window)
        at = np.union1d(begins, sequences)
        doc = np.searchsorted(begins, at, "right") - 1
        sequence = np.searchsorted(sequences, at, "right") - 1
        start, length = at - begins[doc], np.diff(np.r_[at, whole])
        rows = order[doc]
        return pa.table({
            "doc_id": table["id"].take(pa.array(rows)), "start": start, "length": length, "doc_tokens": lengths[rows],
            "sequence_id": (shard << 32) + sequence, "offset": at - sequences[sequence],
            "ids": pa.array([ids[r][s:s + n].astype("<u4").tobytes() for r, s, n in zip(rows, start, length)], pa.binary())})

    return related_shards(encoded, df, idf, total[1], mean, shard_tokens).groupBy("shard").applyInArrow(
        fill, "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and pack `docs`; the tokenizer file lies in `tokenizer_dir`, by default $TOKENIZER_DIR."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack(stored(encode(docs, path), "token-ids"))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies, with a checksum of its token ids."""
    return pack_documents(read(spark, folder, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
