"""Piece lattice against all segmentations, languages on held-out texts, vector search against all pairs."""

from __future__ import annotations

import heapq
import random
import time
from array import array
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sensorlake.llm import language_id, vector_search
from sensorlake.llm.piece_lattice import PieceLattice, segment_texts
from sensorlake.llm.queries import document_pieces, tokenizer_file


@pytest.fixture(scope="module")
def lattice():
    return PieceLattice(tokenizer_file("piece_bpe_32k.model"))


def all_segmentations(lattice, text):
    """Scores of every way to spell a short text with pieces or, for letters without a piece, bytes."""
    text = "▁" + text.replace(" ", "▁")
    piece = lambda w: (found := lattice.starts.get(w)) and found[1] and found
    scores = [[0.0]] + [[] for _ in text]
    for b in range(1, len(text) + 1):
        for a in range(b):
            if found := piece(text[a:b]):
                scores[b] += [s + found[0] for s in scores[a]]
        if not piece(text[b - 1]):
            scores[b] += [s + lattice.byte_score * len(text[b - 1].encode()) for s in scores[b - 1]]
    return sorted(scores[-1], reverse=True)


@pytest.mark.parametrize("text", ["the cat", "a  b", " lead", "end. ", "x᪥y", "tion.", "aaaa", "no, no!", "😀", "\n", "▁"])
def test_best_segmentations_equal_all_of_them(lattice, text):
    want = all_segmentations(lattice, text)
    for n in (1, 2, 7):
        got = lattice.segment([text], n)[0]
        assert [s for s, _ in got] == pytest.approx(want[:n])
        assert len({ids for _, ids in got}) == len(got)
        assert {lattice.decode(ids) for _, ids in got} == {text.replace("▁", " ")}


def test_long_texts_without_spaces_take_seconds(lattice):
    """Made-up letters and digits, and one letter over and over: both have very many equally good segmentations."""
    some = random.Random(8)
    for text in ("".join(some.choices("abcdefghijklmnopqrstuvwxyz0123456789", k=40_000)), "a" * 40_000):
        began = time.monotonic()
        got = lattice.segment([text], 3)[0]
        assert time.monotonic() - began < 20
        assert len({ids for _, ids in got}) == 3 and {lattice.decode(ids) for _, ids in got} == {text}


def test_search_goes_no_further_than_the_best_texts_need(monkeypatch, spark, data_dir):
    """In a long text many words have a close second choice, so hardly any word needs its third."""
    rows = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").filter("length(text) > 2000").orderBy("doc_id").limit(20).collect()
    steps, pop = [], heapq.heappop
    monkeypatch.setattr(heapq, "heappop", lambda queue: steps.append(1) or pop(queue))
    found = PieceLattice(tokenizer_file("piece_bpe_32k.model")).segment([r.text for r in rows], 10)
    assert len(rows) == 20 and all(len(f) == 10 for f in found)
    assert len(steps) < 120 * len(rows)


def test_texts_are_restored(spark, data_dir):
    odd = spark.createDataFrame([(-1, None), (-2, ""), (None, "é 漢字\n\t  x "), (-3, "a"), (-3, "a")], "doc_id long, text string")
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("doc_id", "text").unionByName(odd)
    got = segment_texts(docs, tokenizer_file("piece_bpe_32k.model"), 2)
    assert got.filter("NOT restored").count() == 0
    assert got.filter("rank = 1").count() == docs.count()
    assert segment_texts(docs.limit(0), tokenizer_file("piece_bpe_32k.model"), 2).count() == 0


def test_every_document_has_its_ten_best_segmentations(spark, data_dir, lattice):
    rows = document_pieces(spark, f"{data_dir}/sf0.001").select("doc_id", "rank", "score", "ids", "restored").collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").collect() if len(r.text or "") > 50}
    assert texts and all(r.restored for r in rows)
    found = {}
    for r in sorted(rows, key=lambda r: r.rank):
        found.setdefault(r.doc_id, []).append(r)
    for doc_id in texts:
        scores = [r.score for r in found[doc_id]]
        assert [r.rank for r in found[doc_id]] == list(range(1, 11)) and len({tuple(r.ids) for r in found[doc_id]}) == 10
        assert all(a >= b - 1e-6 for a, b in zip(scores, scores[1:]))


def test_languages_of_held_out_texts(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").filter("length(text) > 300")
    model = language_id.fit_text_model(docs.filter("doc_id % 2 = 0"))
    rows = docs.filter("doc_id % 2 = 1").select(F.col("doc_id").alias("id"), "text", F.lit(None).cast("string").alias("declared"), F.lit(None).cast("string").alias("host"), F.lit(None).cast("string").alias("suffix"))
    found = {r.id: r.language for r in language_id.identify_languages(rows, model).collect()}
    true = {r.doc_id: r.lang for r in docs.filter("doc_id % 2 = 1").select("doc_id", "lang").collect()}
    assert found.keys() == true.keys()
    assert sum(found[i] == true[i] for i in true) >= 0.95 * len(true)


def test_a_language_of_only_short_or_only_long_documents_is_kept(spark, data_dir):
    lang, text = F.col("lang"), F.col("text")
    long = F.repeat(text, (20_000 / F.length("text")).cast("int") + 1)
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").filter("length(text) > 300").withColumn(
        "text", F.when(lang == "fr", F.substring("text", 100, 150)).when(lang == "de", long).otherwise(text))
    count = lambda df: {r.lang: r["count"] for r in df.groupBy("lang").count().collect()}
    had, kept = count(docs), count(language_id.keep_known_languages(docs))
    assert {"de", "fr"} <= had.keys()
    assert all(kept.get(x, 0) >= 0.95 * n for x, n in had.items())


def test_evidence_decides_where_the_text_says_little(spark):
    import numpy as np
    table = np.log(np.full((language_id.BUCKETS, 2), 1 / language_id.BUCKETS)).astype("float32")
    model = language_id.TextModel(["de", "en"], table, -50.0)
    rows = [(1, "x", "de", None, None), (2, "x", None, "h", "org"), (3, " ", "de", "h", "org"), (4, None, None, None, None), (5, "x", "zz", None, None)]
    rows += [(10 + i, "x", "en", "h", "org") for i in range(5)]
    got = {r.id: r for r in language_id.identify_languages(spark.createDataFrame(rows, "id long, text string, declared string, host string, suffix string"), model).collect()}
    assert [got[i].language for i in (1, 3, 4, 10)] == ["de", "und", "und", "en"]
    assert got[1].confidence > 0.8 and len(got) == len(rows)


def test_page_evidence(spark):
    pages = [(1, "https://u@Blog.Example.DE:80/x", "<!doctype html><HTML class=a LANG='de-AT'><script>if (a<b) en()</script><p>Hallo<!-- no --> Welt"), (2, None, None), (3, "x", "")]
    got = {r.id: r for r in language_id.page_evidence(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert (got[1].declared, got[1].host, got[1].suffix, got[1].text.split()) == ("de", "blog.example.de", "de", ["Hallo", "Welt"])
    assert (got[2].host, got[2].declared, got[3].host, got[3].suffix) == (None,) * 4


def plain_nearest(vectors, queries, k):
    out = []
    for q, v in vectors:
        if q in queries:
            scored = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in vectors if i != q)[:k]
            out += [(q, r, i, round(-s, 9)) for r, (s, i) in enumerate(scored, 1)]
    return Counter(out)


def test_nearest_equals_all_pairs_when_every_leaf_is_visited(spark):
    rng = random.Random(1)
    vectors = [(i, [float(rng.randint(-3, 3)) for _ in range(3)] + [1.0]) for i in range(150)] + [(200 + i, [1.0, 2.0, 3.0, 1.0]) for i in range(60)]
    bad = [(300, None), (301, [0.0] * 4), (302, [1.0, None, 1.0, 1.0]), (303, [float("nan")] * 4), (304, [float("inf")] * 4), (305, [1.0]), (0, vectors[0][1])]
    frame = spark.createDataFrame(vectors + bad, "vec_id long, embedding array<float>")
    queries = {i for i, _ in vectors if i % 20 == 0}
    got = vector_search.nearest(frame, frame.filter("vec_id % 20 = 0"), k=20, n_trees=2, depth=3, n_leaves=16).collect()
    assert Counter((r.query_id, r.rank, r.vec_id, round(r.score, 9)) for r in got) == plain_nearest(vectors, queries, 20)
    few = vector_search.nearest(frame.filter("vec_id < 4"), frame.filter("vec_id = 0"), k=20, depth=2)
    assert few.count() == 3
    assert vector_search.nearest(frame.limit(0), frame, k=5).count() == 0


def test_ties_go_to_the_smallest_ids(spark):
    vectors = [(i, [1.0, float(i), 0.0]) for i in range(1, 61)] + [(100, [1.0, 0.0, 0.0])]
    frame = spark.createDataFrame(vectors[::-1], "vec_id long, embedding array<double>").repartition(3)
    found = vector_search.nearest(frame, frame.filter("vec_id = 100"), k=5, n_trees=1, depth=1, n_leaves=2).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in found] == [(i, 1.0) for i in range(1, 6)]


def test_recall_of_the_default_search(spark, data_dir):
    import numpy as np
    frame = spark.read.parquet(f"{data_dir}/sf0.1/embeddings.parquet")
    rows = [(r.vec_id, r.embedding) for r in frame.select("vec_id", "embedding").collect()]
    ids, all_vectors = np.array([i for i, _ in rows]), np.array([v for _, v in rows], dtype=float)
    got = {}
    for r in vector_search.nearest(frame, frame.filter("vec_id % 20 = 0")).collect():
        got.setdefault(r.query_id, set()).add(r.vec_id)
    hits = 0
    for q, found in got.items():
        score = all_vectors @ all_vectors[ids == q][0]
        score[ids == q] = -np.inf
        hits += len(found & set(ids[np.argsort(-score)[:20]].tolist()))
    assert hits >= 0.9 * 20 * len(got)


def test_pipeline_drops_bad_texts_and_copies(spark):
    rng = random.Random(2)
    prose = lambda: " ".join("".join(rng.choice("aeioustrn") for _ in range(rng.randint(2, 8))) for _ in range(80))
    docs = [(i, prose(), "en", "s", 0, "extra") for i in range(60)]
    docs += [(100, docs[0][1], "en", "s", 0, "extra"), docs[1], (101, None, "en", "s", 0, None), (102, "buy now " * 50, "en", "s", 0, None)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long, kept string")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns = frame.columns
        frame = stage(spark, frame, "")
        assert frame.columns == columns
    assert sorted(r.doc_id for r in frame.collect()) == list(range(60))
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, spark.createDataFrame([], frame.schema), "").count() == 0
