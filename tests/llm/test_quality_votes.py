"""Text measures against plain Python, and verdicts on texts made up here."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tagseries.llm import quality_votes as quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _prose(rng, words, n):
    return " ".join(rng.choice(words) + ("." if rng.random() < 0.1 else "") for _ in range(n))


def _measured(text):
    text = text or ""
    words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    again = {j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(again)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdeéstß字") for _ in range(rng.randint(3, 7))) for _ in range(500)]
    good = [_prose(rng, words, rng.randint(60, 300)) for _ in range(200)]
    # Tables without sentences, as extraction from web pages leaves them.
    bad = [" | ".join(rng.choice(words) for _ in range(90)) for _ in range(20)]
    odd = [None, "", " \n\t ", "one", "a b c d e f g h " * 3, "same line\nsame line\n \nsame line ", "x\x1cy\x85z", _prose(rng, words, 60_000)]
    return good, bad, odd


def test_measures_and_verdicts(spark, texts):
    good, bad, odd = texts
    rows = [(i, t, "taken") for i, t in enumerate([*good, *bad, *odd])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality string").repartition(3)
    got = {r.doc_id: r for r in quality.judge_texts(docs).collect()}
    assert [tuple(got[i])[1:6] for i, _, _ in rows] == [_measured(t) for _, t, _ in rows]
    assert all(got[i].quality > 0.5 for i in range(len(good)))
    assert all(got[i].quality < 0.5 for i in range(len(good), len(good) + len(bad)))
    assert [got[len(good) + len(bad) + i].base_failed for i in range(len(odd))] == [True] * 7 + [False]


def test_repeated_rows_null_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "one two"), (None, "one two"), (3, None)], "doc_id int, text string")
    assert sorted(r.n_words for r in quality.judge_texts(docs).collect()) == [0, 2, 2]
    assert quality.judge_texts(docs.limit(0)).count() == 0


def test_learned_weights_follow_the_rules_that_agree():
    rng = np.random.default_rng(1)
    good = rng.random(20_000) < 0.9
    right = np.array([0.99, 0.97, 0.95, 0.8])
    # The last rule votes without looking at the text.
    votes = np.where(rng.random((len(good), 4)) < right, 1, -1)
    votes[~good, :3] = np.where(rng.random((np.sum(~good), 3)) < 0.6, -1, 1)
    rows, counts = np.unique(votes, axis=0, return_counts=True)
    found = quality.weigh_rules(rows, counts / counts.sum())
    assert np.allclose(found.right_on_good, right, atol=0.02)
    assert min(found.right_on_bad[:3]) > 0.4 > found.right_on_bad[3]
