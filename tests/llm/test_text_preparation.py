"""Operators of text preparation against brute force on small rows; all texts here are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gridmetrics.llm import exact, html_text, mixing, packing, quality, repeats, simhash, toxicity, vectors, warc

WORDS = ["river", "stone", "bridge", "winter", "bread", "lamp", "horse", "valley", "glass", "music", "paper", "garden"]
DOCS = "doc_id long, text string, lang string, source string, n_chars long, size string"


def prose(seed: int, words: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join(f"{WORDS[i]}{n}" for i, n in zip(rng.integers(0, len(WORDS), words), rng.integers(0, 50, words)))


@pytest.fixture(scope="module")
def rows():
    long = prose(1, 6000)
    near = prose(2, 400)
    texts = [prose(0, 80)] * 4 + [None, "", " \t\n", "one", "two words", long, long, near, long.replace("river", "lake", 1),
                                  prose(3, 60) + prose(2, 40), "É" * 150 + near[:300]] + [prose(i, 30 + i) for i in range(10, 40)]
    return [(i, t, [None, "en", "de"][i % 3], [None, "a", "b", "a"][i % 4], None, "x") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS)


def test_exact_copies_keep_the_largest_id_and_known_texts_keep_theirs(spark, docs, rows, tmp_path):
    index = exact.DigestIndex(spark, str(tmp_path / "index"), buckets=4)
    groups = defaultdict(list)
    for r in rows:
        groups[r[1] or ""].append(r[0])
    got = {r.doc_id: r for r in index.add(docs).collect()}
    assert len(got) == len(rows)
    for text, ids in groups.items():
        for i in ids:
            assert (got[i].keep_id, got[i].group_size, got[i].kept) == (max(ids), len(ids), i == max(ids))
            assert got[i].text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    later = index.add(spark.createDataFrame([(900, "one"), (901, "a new text")], "doc_id long, text string"))
    assert {r.doc_id: (r.keep_id, r.kept) for r in later.collect()} == {900: (7, False), 901: (901, True)}
    assert exact.drop_copies(docs.union(docs), exact.DigestIndex(spark, str(tmp_path / "other"))).count() == len(groups)


def test_fingerprint_groups_equal_all_pairs(docs, rows):
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    fps = {r[0]: simhash.fingerprint((r[1] or "").encode()) & (1 << 64) - 1 for r in rows}
    group = {i: i for i in fps}
    for _ in fps:
        for i in fps:
            group[i] = min(group[j] for j in fps if (fps[i] ^ fps[j]).bit_count() <= 3)
    assert {i: (r.fingerprint, r.component_id) for i, r in got.items()} == {i: (f"{fps[i]:016x}", group[i]) for i in fps}
    assert group[12] == 9 and fps[4] == 0


def test_large_tiles_skip_no_link(monkeypatch):
    rng = np.random.default_rng(4)
    a = rng.integers(0, 1 << 63, 300).astype(np.uint64)
    b = a ^ (np.uint64(1) << rng.integers(0, 63, 300).astype(np.uint64))
    whole = simhash.tile_links(a, b, 3)
    monkeypatch.setattr(simhash, "BLOCK_PAIRS", 100)
    assert (simhash.tile_links(a, b, 3) == whole).all() and (whole[300:] == whole[:300]).all()


def test_mix_meets_its_targets(docs, rows):
    got = mixing.mix(docs).collect()
    again = {r.doc_id: r.taken for r in mixing.mix(docs).collect()}
    taken, target, total = defaultdict(int), {}, 0
    for r in got:
        source = rows[r.doc_id][3]
        assert r["size"] == len((rows[r.doc_id][1] or "").split()) and r.taken in (0, r["size"], 2 * r["size"])
        assert again[r.doc_id] == r.taken
        taken[source], target[source], total = taken[source] + r.taken, r.target, total + r["size"]
    assert len(got) == len(rows) and abs(sum(target.values()) - 1.5 * total) < 1e-3
    assert max(abs(taken[s] - target[s]) for s in target) <= 3_100  # half of the longest document


def test_budget_fit_finds_the_nearest_sum():
    rng = np.random.default_rng(8)
    for _ in range(40):
        lengths, budget = rng.choice(np.arange(1, 400), 7, replace=False), int(rng.integers(1, 900))
        if budget < lengths.sum():
            take = mixing.fit_budget(lengths, np.ones(7, np.int64), budget)
            sums = [sum(n for k, n in enumerate(lengths) if m >> k & 1) for m in range(128)]
            assert abs(int(take @ lengths) - budget) == min(abs(int(x) - budget) for x in sums) and take.max() <= 1
    take = mixing.fit_budget(np.array([3, 7, 50]), np.array([4, 2, 3]), 73)
    assert (take * [3, 7, 50]).sum() == 73 and (take <= [4, 2, 3]).all()
    assert mixing.fit_budget(np.array([0, 5]), np.array([9, 1]), 2).tolist()[1] == 0


def test_pieces_are_encoded_as_in_the_whole_text(monkeypatch, spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    tokenizer, draw = Tokenizer.from_file(path), random.Random(3)
    signs = [chr(c) for c in range(256)] + list("sstTreVvmlld  \n..") * 6
    wide = signs + list("ǅ€“’İΣσς漢\u0301\u200b\u2003\u3000") * 4 + ["<|endoftext|>"] * 5
    texts = ["".join(draw.choices(s, k=40)) for s in (signs, wide) for _ in range(300)]
    monkeypatch.setattr(packing, "CACHED_PIECES", 50)
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in packing.encode(rows, path).collect():
        expected = tokenizer.encode(texts[r.id], add_special_tokens=False).ids + [packing.END_ID]
        assert np.frombuffer(r.ids, np.uint16).tolist() == expected


def test_packed_pieces_hold_every_token_once(docs, rows):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for p in packing.pack_documents(docs).collect():
        pieces[p.doc_id].append(p)
        sequences[p.sequence_id].append(p)
    for r in rows:
        ids = tokenizer.encode(r[1] or "", add_special_tokens=False).ids + [packing.END_ID]
        own = sorted(pieces[r[0]], key=lambda p: p.start)
        assert [p.start for p in own] == np.cumsum([0, *(p.length for p in own)])[:-1].tolist()
        assert np.concatenate([np.frombuffer(p.ids, "<u4") for p in own]).tolist() == ids
    for s in sequences.values():
        s.sort(key=lambda p: p.offset)
        ends = np.cumsum([0, *(p.length for p in s)]).tolist()
        assert [p.offset for p in s] == ends[:-1] and ends[-1].bit_count() == 1 and ends[-1] <= packing.WINDOW


def test_stages_keep_texts_with_null_or_repeated_ids(spark, tmp_path):
    texts = [prose(i, 60) for i in range(100, 106)]
    ids = [None, None, 7, 7, 8, 9]
    rows = [(i, t, "en", "a", None, "x") for i, t in zip([*ids, 3, None], [*texts, texts[2], texts[0]])]
    docs = spark.createDataFrame(rows, DOCS)
    index = exact.DigestIndex(spark, str(tmp_path / "index"))
    for left in (exact.drop_copies(docs, index), exact.drop_copies(docs, index)):
        assert sorted((r.text, r.doc_id or 0) for r in left.collect()) == sorted((t, i or 0) for i, t in zip(ids, texts))
    near = simhash.drop_near_duplicates(docs).collect()
    assert sorted((r.text, r.doc_id or 0) for r in near) == sorted((t, i or 0) for i, t in zip([None, None, 3, 7, 8, 9], texts))
    mixed = mixing.mixed_documents(docs)
    assert mixed.count() == mixing.mix(docs).agg(F.sum("copies")).first()[0]
    assert {r.text for r in mixed.collect()} == set(texts)


def test_related_documents_share_sequences_across_shards(spark):
    draw, topics = np.random.default_rng(5), 12  # made-up token ids: each topic has 300 of its own beside 300 common ones
    topic = draw.integers(0, topics, 1500)
    ids = [np.r_[draw.integers(10, 310, 60), 1000 + 300 * t + draw.integers(0, 300, 40)].astype(np.uint16) for t in topic]
    encoded = spark.createDataFrame([(i, len(x), x.tobytes()) for i, x in enumerate(ids)], "id long, n long, ids binary")
    pieces = packing.pack(encoded, window=1000, shard_tokens=15_000).collect()
    assert sum(p.length for p in pieces) == 150_000 and len({p.sequence_id >> 32 for p in pieces}) > 5
    sequences = defaultdict(lambda: np.zeros(topics))
    for p in pieces:
        sequences[p.sequence_id][topic[p.doc_id]] += p.length
    assert sum(s.max() for s in sequences.values()) > 0.8 * 150_000


def test_scores_use_all_terms_of_a_document():
    docs = [np.arange(10, 60, dtype=np.uint16), np.arange(40, 60, dtype=np.uint16), np.arange(10, 25, dtype=np.uint16),
            *(np.arange(100 + i, 130 + i, dtype=np.uint16) for i in range(20))]
    scores = packing.Bm25Index(docs, np.ones(1 << 16), 30).scores(0)
    for doc, score in zip(docs, scores):
        weight = (packing.K1 + 1) / (1 + packing.K1 * (1 - packing.B + packing.B * len(doc) / 30))
        assert score == pytest.approx(weight * len(np.intersect1d(doc, docs[0])), rel=1e-5)


def plain_cut(texts: list[tuple[int, bytes]], match: int) -> dict[int, bytes]:
    seen, out = set(), {}
    for i, t in sorted(texts):
        gone = bytearray(len(t))
        for p in range(len(t) - match + 1):
            if t[p:p + match] in seen:
                gone[p:p + match] = b"\1" * match
            seen.add(t[p:p + match])
        out[i] = bytes(c for c, g in zip(t, gone) if not g)
    return out


@pytest.mark.parametrize("group_windows", [repeats.GROUP_WINDOWS, 2_000])
def test_repeated_passages_go_in_one_batch_and_in_several(spark, docs, rows, group_windows):
    data = repeats.as_bytes(docs.withColumn("place", F.lit(0)), "place")
    expected = plain_cut([(r[0], (r[1] or "").encode()) for r in rows], 100)
    once = repeats.cut_spans(data, repeats.SuffixFamily(spark, group_windows=group_windows).add(data, False))
    assert {r.doc: bytes(r.kept) for r in once.collect()} == expected
    family, got = repeats.SuffixFamily(spark, group_windows=group_windows), {}
    for low, high in ((0, 10), (10, 12), (12, 100)):
        batch = data.where(F.col("doc").between(low, high - 1))
        got |= {r.doc: bytes(r.kept) for r in repeats.cut_spans(batch, family.add(batch)).collect()}
    assert got == expected and [n for n, _ in family.levels] == [2, 1]


def test_repeats_keep_texts_with_null_or_repeated_ids_apart(spark, tmp_path):
    rng = np.random.default_rng(3)
    a, b, c = ("".join(map(chr, rng.integers(97, 123, 300))) for _ in range(3))
    data = [(1, a), (1, b), (1, b[:200] + "!"), (None, c), (None, None), (-1, c[100:]), (2, a[:50] + c[:99])]
    spark.createDataFrame(data, "doc_id long, text string").coalesce(1).write.parquet(str(tmp_path / "documents.parquet"))
    got = repeats.without_repeats(spark, str(tmp_path)).collect()
    assert Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans) for r in got) == Counter([
        (1, 300, 0, 0), (1, 300, 0, 0), (1, 201, 200, 1), (None, 300, 0, 0), (None, 0, 0, 0), (-1, 200, 200, 1), (2, 149, 0, 0)])
    spark.createDataFrame([], "doc_id long, text string").write.parquet(str(tmp_path / "none" / "documents.parquet"))
    assert repeats.without_repeats(spark, str(tmp_path / "none")).collect() == []


def test_near_vectors_equal_all_pairs(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(60, 8))
    data = [(i, v.tolist(), i % 2) for i, v in enumerate(np.r_[base, base * 2, base + rng.normal(0, 0.06, base.shape)])]
    data += [(500, None, 1), (501, [0.0] * 8, 1), (502, [float("nan")] + [1.0] * 7, 0), (503, data[0][1], None), (504, data[0][1], 0)]
    got = {r.vec_id: r for r in vectors.near_vectors(
        spark.createDataFrame(data, "vec_id long, embedding array<double>, label int")).collect()}
    good = [d for d in data if d[0] < 500 or d[0] == 504]
    x = np.array([d[1] for d in good])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    label = np.array([d[2] for d in good])
    linked = (x @ x.T >= 0.98) & (label[:, None] == label)
    assert len(got) == len(data) and {got[i].n_links for i in (500, 501, 502, 503)} == {0}
    assert [got[d[0]].n_links for d in good] == (linked.sum(1) - 1).tolist()
    assert got[504].component_id == 0 and not got[504].kept and got[0].kept


def test_vectors_link_with_those_of_their_length(spark):
    data = [(1, [1.0, 2.0], 0), (2, [2.0, 4.0], 0), (3, [1.0, 2.0, 0.0], 0), (4, [1.0, 2.0, 0.0], 0), (5, [1.0, 2.0, 0.01], 0),
            (6, [1.0, 2.0], 1), (7, [], 0), (8, [1.0, 2.0], None), (9, [None, 2.0], 0), (10, None, 0)]
    table = spark.createDataFrame(data, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: (r.n_links, r.component_id) for r in vectors.near_vectors(table).collect()}
    assert got == {1: (1, 1), 2: (1, 1), 3: (2, 3), 4: (2, 3), 5: (2, 3), **{i: (0, i) for i in (6, 7, 8, 9, 10)}}
    assert vectors.near_vectors(table.limit(0)).count() == 0


def test_near_vectors_that_differ_in_one_direction(spark):
    rng = np.random.default_rng(6)  # made-up vectors, spread along one of 64 dimensions
    x = rng.normal(0, 0.01, (1200, 64))
    x[:, 0] += 1
    x[:, 1] += rng.uniform(-1, 1, len(x))
    got = {r.vec_id: r.n_links for r in vectors.near_vectors(spark.createDataFrame(
        [(i, v.tolist(), 0) for i, v in enumerate(x)], "vec_id long, embedding array<double>, label int")).collect()}
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    assert [got[i] for i in range(len(x))] == ((x @ x.T >= vectors.MIN_COSINE).sum(1) - 1).tolist()


def test_archives_round_trip(spark, tmp_path):
    page = "<p>café</p>\r\n\r\n" * 100
    data = [(1, "http://a", page), (2, None, page), (3, "http://c\r\nX: y", "<p>small</p>"), (4, "u", "<p>small</p>"), (5, "u", None)]
    warc.write_archives(spark.createDataFrame(data, "page_id long, url string, html string"), str(tmp_path / "w"))
    records = warc.read_archives(spark, str(tmp_path / "w"))
    assert {r.page_id: r.payload and r.payload.decode() for r in records.collect()} == {
        1: None, 2: page, 3: "<p>small</p>", 4: "<p>small</p>", 5: b""}
    got = {r.page_id: (r.payload_bytes, r.record_type, r.refers_to) for r in warc.resolve(records).collect()}
    size = len(page.encode())
    assert got[1] == (size, "revisit", 2) and got[2] == (size, "response", None) and got[5] == (0, "response", None)
    assert got[3] == got[4] == (12, "response", None)


def test_archived_rows_with_one_page_id_keep_their_own_payloads(spark, tmp_path):
    long, other = "<p>first</p>" * 100, "<p>another</p>" * 100
    data = [(1, "u", long), (1, "u", other), (2, "v", long), (None, "w", long)]
    warc.write_archives(spark.createDataFrame(data, "page_id long, url string, html string"), str(tmp_path / "w"))
    got = warc.resolve(warc.read_archives(spark, str(tmp_path / "w"))).collect()
    assert sorted((r.page_id or 0, r.payload_bytes, r.record_type, r.refers_to or 0) for r in got) == [
        (0, len(long), "response", 0), (1, len(long), "revisit", 2), (1, len(other), "response", 0), (2, len(long), "response", 0)]


def test_page_text_without_the_rest_of_the_page():
    unseen = """<html><body><div class="navbar"><a href=1>Start</a></div><div class="entry-content"><h1>Bees &amp; wax</h1>
        <p>The hive <b>hum</b>s all day, and at night it is quiet enough to hear the rain.<p>End.</div><script>x("</p>")</script>
        <div class="cookie-banner"><p>We use cookies on this site, do you accept them?</p></div><footer>Bye</footer>"""
    model = html_text.train(html_text.labelled_pages())
    assert html_text.main_texts([unseen, None, ""], model) == [
        "Bees & wax The hive hums all day, and at night it is quiet enough to hear the rain. End.", "", ""]


def test_page_inside_a_form_and_form_inside_an_article():
    article = """<div class="entry-content"><h1>Bees</h1><p>The hive hums all day, and at night it is quiet enough to hear the rain.</p>
        <p>In short <math><mi>E</mi><mo>=</mo><mi>m</mi></math>, as the keeper likes to say to guests.</p>{}</div>"""
    text = ("Bees The hive hums all day, and at night it is quiet enough to hear the rain. "
            "In short E=m, as the keeper likes to say to guests.")
    letter = "<form><label>Mail</label><p>Subscribe to our letter</p><input><button>Go</button></form>"
    pages = [f'<body><form id="page"><div class="navbar"><a href=1>Start</a></div>{article.format("")}</form></body>',
             f"<body>{article.format(letter)}</body>"]
    assert html_text.main_texts(pages, html_text.train(html_text.labelled_pages())) == [text, text]


def held_out_rows(data_dir: str, label: str):
    import pandas as pd
    rows = pd.read_parquet(f"{data_dir}/sf0.1/documents.parquet").merge(pd.read_parquet(f"{data_dir}/sf0.1/labels.parquet"), on="doc_id")
    held = rows.doc_id.map(lambda i: zlib.crc32(str(i).encode()) % 5 == 0).to_numpy()
    return rows.text.tolist(), rows[label].to_numpy(), held


def test_toxicity_on_held_out_documents(data_dir):
    texts, y, held = held_out_rows(data_dir, "toxic")
    model = toxicity.train([t for t, h in zip(texts, held) if not h], y[~held])
    found = model.score([t for t, h in zip(texts, held) if h]) >= 0.5
    assert found[y[held] == 1].mean() > 0.75 and found[y[held] == 0].mean() < 0.01
    assert len(model.score([None, ""])) == 2


def test_quality_on_held_out_documents(data_dir):
    texts, y, held = held_out_rows(data_dir, "quality")
    x = np.array([quality.text_features(t) for t in texts])
    model = quality.train(x[~held], y[~held])
    assert ((model.score(x[held]) >= quality.PREDICTED_FROM) == y[held]).mean() > 0.97


def test_empty_tables_and_stages(spark, docs, tmp_path):
    none = docs.limit(0)
    assert simhash.near_duplicates(none).count() == mixing.mix(none).count() == packing.pack_documents(none).count() == 0
    assert exact.DigestIndex(spark, str(tmp_path / "i")).add(none).count() == 0
    assert simhash.drop_near_duplicates(docs.union(docs)).columns == mixing.mixed_documents(docs).columns == docs.columns


def test_toxicity_scores_do_not_depend_on_batches_or_memory(spark, monkeypatch):
    # Made-up texts: "grubbel" and "snarv" stand for toxic words.
    texts = [f"{prose(i, 20)} {['', '', 'grubbel', '', '', 'snarv'][i % 6]}" for i in range(120)]
    model = toxicity.train(texts, np.array([i % 3 == 2 for i in range(120)], int))
    odd = [None, "", " \n", "?!", "snarv", prose(5, 30_000) + " grubbel", prose(7, 25), prose(7, 25)]
    whole = model.score(odd)
    assert whole[0] == whole[1] == whole[2] == whole[3] < 0.5 and whole[6] == whole[7] < 0.5 < min(whole[4:6])
    monkeypatch.setattr(toxicity, "CACHED_WORDS", 10)
    small = toxicity.Scorer(model)
    assert np.allclose(np.concatenate([small.score([t]) for t in odd]), whole, atol=1e-5)
    docs = spark.createDataFrame(list(enumerate(odd)), "doc_id long, text string")
    got = {r.doc_id: r[toxicity.SCORE] for r in toxicity.score(docs, model).collect()}
    assert np.allclose([got[i] for i in range(len(odd))], whole, atol=1e-5)


def test_toxicity_is_learnt_from_all_labelled_documents(spark):
    # Made-up texts: "grubbel" and "snarv" stand for toxic words; the first steps never see most documents.
    texts = [f"{prose(i, 20)} {['', '', 'grubbel', '', '', 'snarv'][i % 6]}" for i in range(600)]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i % 3 == 2)) for i in range(600)], "doc_id long, toxic int")
    few = toxicity.fit(docs, labels.where("doc_id % 6 <> 5"), first=60)
    more = toxicity.fit(docs, labels, first=60)
    assert set(few.thresholds) == set(more.thresholds) == {"en"}
    clean, toxic = more.score([prose(700, 20), prose(700, 20) + " snarv"])
    assert clean < 0.5 < toxic and not np.allclose(few.embeddings, more.embeddings)
    seen = []
    toxicity.descend, plain = (lambda m, t, y, batches: seen.extend(np.concatenate(list(batches)))), toxicity.descend
    try:
        toxicity.learn_all(more, texts, np.arange(600) % 3 == 2)
    finally:
        toxicity.descend = plain
    assert set(seen) == set(range(600))
