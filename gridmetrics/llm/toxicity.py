"""A convolutional classifier of toxic texts, trained in numpy."""

from __future__ import annotations

import pickle
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmetrics.llm.labelled import held_out, labelled_rows, training_rows
from gridmetrics.llm.tables import free_name, read

#: Labelled documents that the first steps of fitting use at most, and tasks at most that learn from all of them after.
FIRST_ROWS, SHARDS = 8_000, 256
#: Numbers of a model that are averaged together.
BLOCK = 1 << 15
#: Hash buckets of the embeddings, their length, filters of each width, and the widths in words.
BUCKETS, DIM, FILTERS, WIDTHS = 1 << 15, 16, 12, (1, 2, 3)
#: Letters of the word starts that are embedded with the word; parts of a word together.
STARTS = (3, 4, 5, 7)
STEPS, BATCH_DOCS, RATE, SEED = 600, 32, 0.08, 11
EVIDENCE_SCALE = 0.2
#: Characters scored together, and words whose filter responses a task remembers (60 MB).
CHUNK_CHARS, CACHED_WORDS = 1 << 18, 200_000
#: Name of the column that scoring adds.
SCORE = "toxicity_score"
WORD = re.compile(r"[^\W_]+")


def word_parts(word: str) -> list[int]:
    """Buckets of a word and of its first letters; a start as long as the word counts as the word."""
    parts = [word, *(f"{word[:n]}-" if len(word) > n else word for n in STARTS)]
    return [zlib.crc32(p.encode()) % BUCKETS for p in parts]


@dataclass
class Texts:
    """Texts as numbers: distinct words by their parts, and each text's words with padding after it."""

    parts: np.ndarray
    words: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def read_texts(texts: list[str | None]) -> Texts:
    """Word 0 is padding; a text without words is one padding word."""
    known: dict[str, int] = {}
    pad, lists, at, starts, ends = [0] * (max(WIDTHS) - 1), [], 0, [], []
    for text in texts:
        words = [known.setdefault(w, len(known) + 1) for w in WORD.findall((text or "").lower())] or [0]
        starts.append(at)
        ends.append(at + len(words))
        lists.append(np.array(words + pad, np.int32))
        at = ends[-1] + len(pad)
    parts = np.array([[BUCKETS] * (1 + len(STARTS)), *map(word_parts, known)], np.int32)
    return Texts(parts, np.concatenate(lists), np.array(starts), np.array(ends))


@dataclass
class ToxicityModel:
    """Embeddings (the last one, of padding, stays zero), filters by width, and the output layer."""

    embeddings: np.ndarray
    filters: dict[int, np.ndarray]
    bias: np.ndarray
    output: np.ndarray
    offset: np.ndarray
    thresholds: dict[str, float] = field(default_factory=dict)
    #: Sums of squared gradients, which make the steps of later training smaller.
    squares: list[np.ndarray] = field(default_factory=list)

    def parameters(self) -> list[np.ndarray]:
        """All arrays that training changes."""
        return [self.embeddings, *self.filters.values(), self.bias, self.output, self.offset]

    def responses(self, words: np.ndarray, vectors: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """For each width, every filter's response at every word."""
        for width, weights in self.filters.items():
            out = (vectors @ weights[0])[words]
            for o in range(1, width):
                out[:-o] += (vectors @ weights[o])[words[o:]]
            yield width, out

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Probability of being toxic for each text."""
        return Scorer(self).score(texts)


class Scorer:
    """Scores texts with one model and remembers what each word adds to every filter.

    A corpus repeats its words, so hashing, embedding and filtering happen once
    for each of up to CACHED_WORDS words; a text then costs lookups and maxima.
    """

    def __init__(self, model: ToxicityModel):
        self.model = model
        self.weights = [(width, offset, w) for width, ws in model.filters.items() for offset, w in enumerate(ws)]
        self.forget(0)

    def forget(self, most: int) -> None:
        """Start with an empty memory that has room for `most` words at least; word 0 is padding."""
        self.known: dict[str, int] = {}
        self.tables = [np.zeros((1 + max(most, CACHED_WORDS), FILTERS), np.float32) for _ in self.weights]

    def learn(self, words: list[list[str]]) -> None:
        """Take all new words of some texts into memory."""
        new = set().union(*words) - self.known.keys()
        if len(self.known) + len(new) >= len(self.tables[0]):
            new = set().union(*words)
            self.forget(len(new))
        if new:
            at = len(self.known) + 1
            self.known.update(zip(new, range(at, at + len(new))))
            vectors = self.model.embeddings[np.array([word_parts(w) for w in new])].mean(1)
            for table, (_, _, w) in zip(self.tables, self.weights):
                table[at:at + len(new)] = vectors @ w

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Probability of being toxic for each text; a text without words is one padding word."""
        words = [WORD.findall((text or "").lower()) for text in texts]
        self.learn(words)
        pad = max(WIDTHS) - 1
        lengths = np.array([max(len(w), 1) for w in words])
        ends = np.cumsum(lengths + pad) - pad
        ids = np.zeros(ends[-1] + pad, np.int32)
        for w, end in zip(words, ends):
            ids[end - len(w):end] = list(map(self.known.__getitem__, w))
        spans, pooled, out = np.c_[ends - lengths, ends].ravel(), [], None
        for table, (width, offset, _) in zip(self.tables, self.weights):
            if offset:
                out[:-offset] += table[ids[offset:]]
            else:
                out = table[ids]
            if offset == width - 1:
                pooled.append(np.maximum.reduceat(out, spans)[::2])
        m = self.model
        hidden = np.maximum(np.concatenate(pooled, 1) + m.bias, 0)
        return 1 / (1 + np.exp(-(hidden @ m.output + m.offset[0]).astype(float)))


def bucket_evidence(t: Texts, y: np.ndarray) -> np.ndarray:
    """For each bucket, how clearly it is commoner in toxic documents (log odds over their standard error)."""
    seen = np.full((2, BUCKETS + 1), 0.5)
    for start, end, toxic in zip(t.starts, t.ends, y == 1):
        seen[int(toxic), np.unique(t.parts[t.words[start:end]])] += 1
    odds = np.log(seen[1] / seen[0]) - np.log(((y == 1).sum() + 1) / ((y != 1).sum() + 1))
    return (odds / np.sqrt((1 / seen).sum(0)))[:BUCKETS]


def train(texts: list[str | None], y: np.ndarray, seed: int = SEED) -> ToxicityModel:
    """Fit by adaptive gradient steps on small batches; only each filter's strongest place gets a gradient.

    A filter can only learn from words that it already ranks first, so one
    dimension of the embeddings starts with each bucket's evidence: otherwise
    the toxic words of a whole language may never be found.
    """
    rng = np.random.default_rng(seed)
    n = FILTERS * len(WIDTHS)
    draw = lambda *shape, scale: rng.normal(0, scale, shape).astype(np.float32)
    model = ToxicityModel(np.r_[draw(BUCKETS, DIM, scale=0.3), np.zeros((1, DIM), np.float32)],
                          {w: draw(w, DIM, FILTERS, scale=0.3) for w in WIDTHS}, np.zeros(n, np.float32),
                          draw(n, scale=0.3), np.array([np.log((y.mean() + 1e-3) / (1.001 - y.mean()))], np.float32))
    t = read_texts(texts)
    model.embeddings[:BUCKETS, 0] = bucket_evidence(t, y) * EVIDENCE_SCALE
    for weights in model.filters.values():
        weights[:, 0] = np.abs(weights[:, 0])
    model.squares = [np.full_like(p, 1e-6) for p in model.parameters()]
    pos, neg = np.flatnonzero(y == 1), np.flatnonzero(y != 1)
    # A quarter of each batch is toxic, so that rare labels are learnt too.
    descend(model, t, y, (np.r_[rng.choice(pos, BATCH_DOCS // 4), rng.choice(neg, BATCH_DOCS - BATCH_DOCS // 4)]
                          for _ in range(STEPS if len(pos) and len(neg) else 0)))
    return model


def learn_all(model: ToxicityModel, texts: list[str | None], y: np.ndarray, seed: int = SEED) -> None:
    """Go on training `model` with every one of these texts, in batches of which a quarter is toxic."""
    if not len(y):
        return
    rng = np.random.default_rng(seed)
    toxic = BATCH_DOCS // 4
    kinds = [(np.flatnonzero(y == 1), toxic), (np.flatnonzero(y != 1), BATCH_DOCS - toxic)]
    n = max(-(-len(ids) // size) for ids, size in kinds)
    # The rarer kind is repeated until it fills its part of all batches.
    parts = [np.resize(rng.permutation(ids), (n, size)) for ids, size in kinds if len(ids)]
    descend(model, read_texts(texts), y, iter(np.concatenate(parts, 1)))


def descend(model: ToxicityModel, t: Texts, y: np.ndarray, batches: Iterator[np.ndarray]) -> None:
    """Change `model` by one gradient step for each batch of texts."""
    sums = {id(p): s for p, s in zip(model.parameters(), model.squares)}

    def step(p: np.ndarray, grad: np.ndarray) -> None:
        sums[id(p)] += grad * grad
        p -= RATE * grad / np.sqrt(sums[id(p)])

    for batch in batches:
        part = np.concatenate([np.arange(t.starts[d], t.ends[d] + max(WIDTHS) - 1) for d in batch])
        used, words = np.unique(t.words[part], return_inverse=True)
        vectors = model.embeddings[t.parts[used]].mean(1)
        ends = np.cumsum(t.ends[batch] - t.starts[batch] + max(WIDTHS) - 1)
        starts = np.r_[0, ends[:-1]]
        found = {w: (np.array([s + r[s:e - max(WIDTHS) + 1].argmax(0) for s, e in zip(starts, ends)]), r)
                 for w, r in model.responses(words, vectors)}
        raw = np.concatenate([np.take_along_axis(r, at, 0) for at, r in found.values()], 1) + model.bias
        hidden = np.maximum(raw, 0)
        p = 1 / (1 + np.exp(-(hidden @ model.output + model.offset[0])))
        g = ((p - y[batch]) / BATCH_DOCS).astype(np.float32)
        g_raw = g[:, None] * model.output * (raw > 0)
        g_vectors = np.zeros_like(vectors)
        g_filters = {}
        for k, (w, (at, _)) in enumerate(found.items()):
            g_w = g_raw[:, k * FILTERS:(k + 1) * FILTERS]
            g_filters[w] = np.empty_like(model.filters[w])
            for o in range(w):
                word = words[at + o]
                g_filters[w][o] = np.einsum("bf,bfd->df", g_w, vectors[word])
                np.add.at(g_vectors, word, g_w[:, :, None] * model.filters[w][o].T)
        some = np.flatnonzero(np.abs(g_vectors).sum(1))
        rows, where = np.unique(t.parts[used[some]], return_inverse=True)
        g_rows = np.zeros((len(rows), DIM), np.float32)
        np.add.at(g_rows, where.reshape(len(some), -1), (g_vectors[some] / t.parts.shape[1])[:, None])
        acc = sums[id(model.embeddings)]
        acc[rows] += g_rows * g_rows
        model.embeddings[rows] -= RATE * g_rows / np.sqrt(acc[rows])
        model.embeddings[BUCKETS] = 0
        step(model.output, hidden.T @ g + 1e-4 * model.output)
        step(model.offset, np.array([g.sum()]))
        step(model.bias, g_raw.sum(0))
        for w, grad in g_filters.items():
            step(model.filters[w], grad)


#: Thresholds to choose from.
OPTIONS = [float(t) for t in np.round(np.arange(0.2, 0.81, 0.05), 2)]


def best_thresholds(scored: DataFrame) -> dict[str, float]:
    """For each `lang`, the threshold of SCORE with the fewest errors; of several, the one nearest to a half.

    Languages without both kinds of document get none.
    """
    toxic = F.col("y") == 1
    errors = [F.count_if((F.col(SCORE) >= t) != toxic) for t in OPTIONS]
    rows = (scored.where(F.col("lang").isNotNull()).groupBy("lang")
            .agg(F.count_if(toxic).alias("toxic"), F.count_if(~toxic).alias("clean"), F.array(*errors).alias("errors"))
            .where("toxic > 0 AND clean > 0").collect())  # one row a language
    return {r.lang: min(zip(r.errors, (abs(t - 0.5) for t in OPTIONS), OPTIONS))[2] for r in rows}


def fit(docs: DataFrame, labels: DataFrame, first: int = FIRST_ROWS) -> ToxicityModel:
    """Train on all labelled documents and calibrate a threshold for each language.

    Training starts with at most `first` documents and goes on with all others but a
    fifth.  Thresholds come from that fifth, which the model has not learnt from so
    far; it does so last.  A language without both kinds of document there keeps the
    threshold 0.5.  Without labelled documents every text scores next to 0.
    """
    docs = docs.select("doc_id", "text", "lang")
    checks = F.pmod(F.xxhash64("doc_id", F.lit(SEED)), F.lit(5)) == 0
    for pool in (labels.where(~checks), labels):
        rows = training_rows(docs, pool, "toxic", first).select("doc_id", "text", "y").toPandas().sort_values("doc_id")
        if len(rows):
            break
    else:
        return ToxicityModel(np.zeros((BUCKETS + 1, DIM), np.float32),
                             {w: np.zeros((w, DIM, FILTERS), np.float32) for w in WIDTHS},
                             np.zeros(len(WIDTHS) * FILTERS), np.zeros(len(WIDTHS) * FILTERS), np.array([-20.0]))
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast((rows.text.tolist(), rows.y.to_numpy()))  # at most `first` documents

    def start(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _ in parts:
            yield pd.DataFrame({"model": [pickle.dumps(train(*shared.value))]})

    model = pickle.loads(spark.range(0, 1, 1, 1).mapInPandas(start, "model binary").first().model)
    known = labelled_rows(docs, labels, "toxic")
    learn_in_shards(model, known.where(~checks))
    thresholds = best_thresholds(score(known.where(checks), model))
    learn_in_shards(model, known.where(checks))
    model.thresholds, model.squares = thresholds, []
    return model


def learn_in_shards(model: ToxicityModel, known: DataFrame) -> None:
    """Go on training with all rows of `known`: each task with its own, then their changes are averaged."""
    shared = known.sparkSession.sparkContext.broadcast(model)

    def learn(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = pickle.loads(pickle.dumps(shared.value))
        for part in parts:
            size = part.text.str.len().fillna(0).cumsum() // (16 * CHUNK_CHARS)
            for _, some in part.groupby(size):
                learn_all(own, some.text.tolist(), some.y.to_numpy())
        change = _numbers(own) - _numbers(shared.value)
        for at in range(0, len(change) if change.any() else 0, BLOCK):
            yield pd.DataFrame({"at": [at], "change": [change[at:at + BLOCK].tobytes()]})

    def average(part: pd.DataFrame) -> pd.DataFrame:
        # A word counts in the shards that hold it.
        changes = np.stack([np.frombuffer(c, np.float32) for c in sorted(part.change)])
        mean = changes.sum(0) / np.maximum((changes != 0).sum(0), 1)
        return part.head(1).assign(change=[mean.astype(np.float32).tobytes()])

    kind = "at int, change binary"
    changes = known.select("text", "y").coalesce(SHARDS).mapInPandas(learn, kind).groupBy("at").applyInPandas(average, kind)
    for r in changes.collect():  # as large as the model
        change, begin = np.frombuffer(r.change, np.float32), 0
        for p in model.parameters():
            low, high = max(r.at, begin), min(r.at + len(change), begin + p.size)
            if low < high:
                p.reshape(-1)[low - begin:high - begin] += change[low - r.at:high - r.at]
            begin += p.size


def _numbers(model: ToxicityModel) -> np.ndarray:
    return np.concatenate([p.ravel() for p in model.parameters()]).astype(np.float32)


def score(docs: DataFrame, model: ToxicityModel, text_column: str = "text", score_column: str = SCORE) -> DataFrame:
    """`docs` with a column `score_column`: how likely the whole text is toxic.  Null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # 2 MB whatever the corpus

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = Scorer(shared.value)
        for texts in batches:
            chunk = texts.str.len().fillna(0).cumsum() // CHUNK_CHARS
            yield pd.Series(np.concatenate([scorer.score(part.tolist()) for _, part in texts.groupby(chunk)] or [np.zeros(0)]))

    return docs.withColumn(score_column, scored(F.col(text_column)))


def threshold(model: ToxicityModel, lang_column: str = "lang") -> Column:
    """The calibrated threshold of each row's language; 0.5 for null and for languages without one."""
    pairs = [F.lit(x) for pair in sorted(model.thresholds.items()) for x in pair]
    return F.coalesce(F.create_map(*pairs)[F.col(lang_column)], F.lit(0.5)) if pairs else F.lit(0.5)


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """`docs` without those that score at or above the threshold of their language."""
    column = free_name(docs, SCORE)
    return score(docs, model, score_column=column).where(F.col(column) < threshold(model)).select(*docs.columns)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score, and whether its language's threshold rejects it."""
    docs = read(spark, folder, "documents").select("doc_id", "text", "lang")
    model = fit(docs, read(spark, folder, "labels"))
    return score(docs, model).select(
        "doc_id", held_out().alias("held_out"), F.col(SCORE).alias("score"), (F.col(SCORE) >= 0.5).cast("int").alias("predicted"),
        (F.col(SCORE) >= threshold(model)).alias("rejected"))
