"""Corpus operators against brute force, on small texts made up for the tests."""

import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tagseries.llm import exact_documents, languages, near_documents, near_vectors, repeated_passages, toxic_spans, words

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, n long, spans string, hash string"


def _texts():
    rng = random.Random(3)
    words = ["".join(rng.choice("abcdeést") for _ in range(rng.randint(3, 8))) for _ in range(400)]
    long = [rng.choice(words) for _ in range(200)]
    near = long[:90] + ["other"] + long[91:]
    passage = [rng.choice(words) for _ in range(45)]
    texts = [None, "", " \t\n", "one", "One", "a b", " ".join(long), " ".join(near), " ".join(long)]
    texts += [" ".join([rng.choice(words) for _ in range(30)] + passage) for _ in range(3)]
    return texts + ["x " * 120, "tab one\x1ctwo"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, 1, "taken", "name") for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def _by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_repeated_passages(docs):
    got, words = _by_id(repeated_passages.remove_repeated_passages(docs)), [WORD.findall(t or "") for t in _texts()]
    windows = [tuple(w[i : i + 35]) for w in words for i in range(len(w) - 34)]
    for k, own in enumerate(words):
        keep = [True] * len(own)
        for i in range(len(own) - 34):
            if windows.count(tuple(own[i : i + 35])) > 1:
                keep[i : i + 35] = [False] * 35
        left = [w for w, kept in zip(own, keep) if kept]
        assert (got[k].n_words, got[k].n_removed) == (len(own), len(own) - len(left))
        assert got[k].kept_sha256 == hashlib.sha256(" ".join(left).encode()).hexdigest()


def test_near_documents(docs):
    got, sets = _by_id(near_documents.near_duplicates(docs)), []
    for text in _texts():
        w = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    assert [got[k].n_shingles for k in range(len(sets))] == [len(s) for s in sets]
    for k, s in enumerate(sets):
        linked = [j for j, o in enumerate(sets) if s and 100 * len(s & o) >= 75 * len(s | o)]
        assert got[k].component_id == min(linked, default=k)


def test_exact_documents(docs):
    got, texts = _by_id(exact_documents.exact_duplicates(docs)), [t or "" for t in _texts()]
    for k, text in enumerate(texts):
        same = [i for i, t in enumerate(texts) if t == text]
        assert (got[k].keep_id, got[k].group_size, got[k].kept) == (max(same), len(same), max(same) == k)


def test_languages_and_toxicity(spark, docs):
    rows = [(i, ("the cat and the dog " if i % 2 else "der hund und die katze ") * 3, "en" if i % 2 else "de") for i in range(20)]
    model = languages.fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    found = spark.createDataFrame([(1, "the dog"), (2, "die katze"), (3, None), (4, "12 !")], "doc_id long, text string")
    assert [r.lang_pred for r in languages.identify_languages(found, model).orderBy("doc_id").collect()] == ["en", "de", "und", "und"]
    rng = random.Random(5)
    plain = [" ".join("".join(rng.choice("aeiklmnrst") for _ in range(4)) for _ in range(20)) for _ in range(200)]
    texts = spark.createDataFrame([(i, t + (" vile!" if i % 5 == 0 else "")) for i, t in enumerate(plain)], "doc_id long, text string")
    labels = texts.select("doc_id", (F.col("doc_id") % 5 == 0).cast("int").alias("toxic"))
    spans = toxic_spans.fit_spans(texts, labels)
    new = spark.createDataFrame([(1, "a VILE river"), (2, "a green river"), (3, None)], "doc_id long, text string")
    got = _by_id(toxic_spans.score_spans(new, spans))
    assert [got[k].predicted for k in (1, 2, 3)] == [1, 0, 0]
    assert [(s.start, s.end) for s in got[1].spans] == [(2, 6)]


def test_near_vectors(spark):
    a, b = [1.0] + [0.0] * 15, [0.96, 0.28] + [0.0] * 14
    rows = [(1, a, 1), (2, a, 1), (3, b, 1), (4, a, 2), (5, None, 1), (6, [0.0] * 16, 1), (7, a, None), (8, [float("nan")] * 16, 1), (9, [-x for x in a], 1)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors.near_vectors(vectors).collect()}
    assert got == {1: (2, 1), 2: (2, 1), 3: (2, 1)} | {i: (0, i) for i in range(4, 10)}


def _edits(a, b):
    """How many words must be replaced, added or taken away."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("n", [4, 16, 32])
def test_vectors_at_the_threshold(spark, n):
    draw = np.random.default_rng(17)
    rows = []
    for i in range(400):
        x, y = np.linalg.qr(draw.normal(size=(n, 2)))[0].T
        rows += [(2 * i, x.tolist(), i), (2 * i + 1, (0.9301 * x + (1 - 0.9301**2) ** 0.5 * y).tolist(), i)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    assert near_vectors.near_vectors(vectors).where("n_links = 1").count() == len(rows)


def test_scores_do_not_depend_on_how_texts_are_cut():
    rng = np.random.default_rng(2)
    model = toxic_spans.SpanModel(rng.normal(0, 3, toxic_spans.BUCKETS).astype(np.float32), -6.0, np.array([[0.9, 0.1], [0.4, 0.6]]))
    texts = [t for t in _texts() for _ in range(4)]
    batch = pa.RecordBatch.from_arrays([pa.array(texts)], ["text"])
    whole = toxic_spans._score(model, batch["text"])[0]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(toxic_spans, "SCORED_BYTES", 1000)
        patch.setattr(words, "RUN_BYTES", 300)
        slices = list(toxic_spans._slices(batch, "text"))
    assert len(slices) > 5 and sum(s.num_rows for s in slices) == len(texts)
    assert np.allclose(np.concatenate([toxic_spans._score(model, s["text"])[0] for s in slices]), whole)
    assert [s.num_rows for s in toxic_spans._slices(batch.slice(0, 0), "text")] == [0]
