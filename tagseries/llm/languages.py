"""Language identification: multinomial naive Bayes over hashed n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagseries.llm.words import text_runs

# N-grams of one to three UTF-8 bytes, folded to lower case, share this many
# buckets. More languages than MAX_LANGUAGES would need a larger model.
LENGTHS, BUCKETS, MAX_LANGUAGES = (1, 2, 3), 1 << 15, 1000

_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[65:91] += 32
_FOLD[9:14] = 32
_FACTORS = np.array([0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35], np.uint32)


@dataclass
class LanguageModel:
    """``weights[l, b]``: log-probability of bucket ``b`` in language ``l``;
    ``priors``: the languages' log-shares of the training texts."""

    languages: list[str]
    priors: np.ndarray
    weights: np.ndarray


def _grams(data: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """For each length, the bucket of the n-gram that starts at each byte."""
    letters = _FOLD[data]
    for n in LENGTHS:
        code = np.full(max(0, len(letters) - n + 1), n * 0x27D4EB2F, np.uint32)
        for k in range(n):
            code += (letters[k : len(letters) - n + 1 + k] + np.uint32(1)) * _FACTORS[k]
            code ^= code >> np.uint32(15)
        code *= np.uint32(0x2C1B3C6D)
        yield n, code >> np.uint32(32 - 15)


def _ends(offsets: np.ndarray, n: int) -> np.ndarray:
    """Where each text's n-grams end, so that none spans two texts."""
    return np.maximum(offsets[1:] - n + 1, offsets[:-1])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        labels = np.array(batch["lang"].to_pylist(), object)
        for label in set(labels):
            total = totals.setdefault(label, np.zeros(BUCKETS + 1, np.int64))
            own = batch["text"].filter(pa.array(labels == label))
            total[BUCKETS] += len(own)
            for _, _, data, offsets in text_runs(own):
                for n, code in _grams(data):
                    crossing = (offsets[1:-1, None] - np.arange(1, n)[None, :]).ravel()
                    total[:BUCKETS] += np.bincount(code, minlength=BUCKETS)
                    crossing = np.unique(crossing[(crossing >= 0) & (crossing < len(code))])
                    total[:BUCKETS] -= np.bincount(code[crossing], minlength=BUCKETS)
    for label, total in totals.items():
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array([label] * len(held)), pa.array(held), pa.array(total[held])], ["lang", "bucket", "n"])


def fit_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """A model of all ``docs`` that have a text and a language.

    N-grams are counted where the texts are. The driver gets one count for each
    language and bucket, whatever the number of texts.
    """
    rows = docs.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")).where("text is not null and lang is not null")
    counts = rows.mapInArrow(_count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    found = counts.limit(MAX_LANGUAGES * (BUCKETS + 1) + 1).toArrow()
    names = np.array(found["lang"].to_pylist(), object)
    languages = sorted(set(names))
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    table = np.zeros((len(languages), BUCKETS + 1))
    table[np.searchsorted(languages, names) if languages else [], found["bucket"].to_numpy()] = found["n"].to_numpy()
    grams = table[:, :BUCKETS] + 0.5
    return LanguageModel(languages, np.log(table[:, BUCKETS] + 1), np.log(grams / grams.sum(axis=1, keepdims=True)))


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The likeliest language of each text: the id, ``lang_pred`` and
    ``score``, its posterior probability.

    A NULL text, one without any letter, and every text under a model without
    languages is ``und`` with a score of 0. Nothing but the text is used.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in batches:
            names, scores = [], []
            for i, j, data, offsets in text_runs(batch["text"]):
                logs = np.repeat(m.priors[None, :], j - i, axis=0)
                for n, code in _grams(data):
                    for k in range(len(m.languages)):
                        sums = np.concatenate([[0.0], np.cumsum(m.weights[k][code])])
                        reach = lambda at: np.minimum(at, len(code))
                        logs[:, k] += sums[reach(_ends(offsets, n))] - sums[reach(offsets[:-1])]
                letters = np.concatenate([[0], np.cumsum((_FOLD[data] >= 97) & (_FOLD[data] <= 122))])
                plain = letters[offsets[1:]] > letters[offsets[:-1]]
                for k in range(j - i):
                    text = plain[k] or any(c.isalpha() for c in batch["text"][i + k].as_py() or "")
                    if text and m.languages:
                        best = int(logs[k].argmax())
                        names.append(m.languages[best])
                        scores.append(float(1 / np.exp(logs[k] - logs[k][best]).sum()))
                    else:
                        names.append("und")
                        scores.append(0.0)
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["id", "lang_pred", "score"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(predict, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_col)
