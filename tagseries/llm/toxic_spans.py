"""Toxic spans and document scores by a linear-chain conditional random field.

The chain has two tags, clean and toxic. With two tags, all that the forward
and backward passes need of a place is the odds of toxic against clean, so both
run over many documents at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagseries.llm.words import Words, text_runs

# A word's features: itself and its first 5, 7 and 9 bytes, in this many buckets.
PREFIXES, BUCKETS = (5, 7, 9), 1 << 21
# Labelled documents that tell which words are toxic, at most: toxic ones, and
# four times as many clean ones. They are those with the smallest hashes. The
# chain itself is fitted on up to CHAIN_ROWS of either kind among them.
TRAINING_ROWS, CHAIN_ROWS = 2000, 600
# How much likelier (as a logarithm) a feature's texts must be under its own
# share of toxic texts than under the usual one.
EVIDENCE = 12.0
# A chain has at most this many words; a longer text is several chains.
CHAIN_WORDS = 128
TOXIC_AT = 0.7
SCORED_BYTES = 1 << 22

_LETTER = np.arange(256, dtype=np.uint8)
_LETTER[65:91] += 32
_LETTER[[c for c in range(128) if not chr(c).isalpha()]] = 32


@dataclass
class SpanModel:
    """``weights``: log-odds of each feature bucket; ``bias``: of every word;
    ``moves[i, j]``: chance of tag ``j`` after tag ``i`` (1: toxic)."""

    weights: np.ndarray
    bias: float
    moves: np.ndarray


def letters(data: np.ndarray) -> np.ndarray:
    """UTF-8 text with Latin capitals folded and all of ASCII but its letters
    blank, byte for byte, so that words lose their punctuation."""
    folded = _LETTER[data]
    accented = np.flatnonzero((data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[:-1] == 0xC3)) + 1
    folded[accented] += 32
    return folded


def features(words: Words) -> np.ndarray:
    """Feature buckets of each word, one column a feature."""
    columns = [words.hashes, *(words.prefix_hashes(n) for n in PREFIXES)]
    return np.stack([(c >> np.uint64(43)).astype(np.int32) for c in columns], axis=1)


def _padded(offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Texts of similar length in blocks: their numbers, their words' places
    by step (the last one repeats after a text's end) and which are real."""
    lengths = np.diff(offsets)
    order = np.argsort(lengths, kind="stable")
    order = order[lengths[order] > 0]
    i = 0
    while i < len(order):
        j = i + 1
        while j < len(order) and j - i < 4096 and lengths[order[j]] <= 1.25 * lengths[order[i]] + 16:
            j += 1
        some = order[i:j]
        steps = np.arange(lengths[some].max())[:, None]
        yield some, offsets[some] + np.minimum(steps, lengths[some] - 1), steps < lengths[some]
        i = j


def chains(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The offsets of all texts' chains, and which text each chain is of."""
    pieces = np.maximum(-(-np.diff(offsets) // CHAIN_WORDS), 1)
    text = np.repeat(np.arange(len(pieces)), pieces)
    place = np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    return np.append(offsets[text] + place * CHAIN_WORDS, offsets[-1]), text


def tag(emissions: np.ndarray, offsets: np.ndarray, moves: np.ndarray, marginals_above: float = 0.0) -> tuple[np.ndarray, np.ndarray]:
    """The chance that each chain has a toxic word, and each word's own chance.

    Words of chains below ``marginals_above`` are left at 0.
    """
    scores, chances = np.zeros(len(offsets) - 1), np.zeros(len(emissions))
    (cc, ct), (tc, tt) = moves
    for some, places, real in _padded(offsets):
        odds = np.exp(np.clip(emissions[places], -30, 30))
        forward, state, clean = np.empty_like(odds), odds[0] * ct / cc, np.zeros(len(some))
        forward[0] = state
        for k in range(1, len(odds)):
            clean = clean + np.where(real[k], np.log1p(state * tc / cc), 0)
            state = np.where(real[k], odds[k] * (ct + state * tt) / (cc + state * tc), state)
            forward[k] = state
        scores[some] = -np.expm1(-clean - np.log1p(state))
        if not (wanted := scores[some] >= marginals_above).any():
            continue
        odds, forward, real, places = odds[:, wanted], forward[:, wanted], real[:, wanted], places[:, wanted]
        back = np.ones(odds.shape[1])
        for k in range(len(odds) - 1, -1, -1):
            both = forward[k] * back
            chances[places[k][real[k]]] = (both / (1 + both))[real[k]]
            ahead = odds[k] * back
            back = np.where(real[k], (tc + tt * ahead) / (cc + ct * ahead), 1.0)
    return scores, chances


def _smallest_pairs(words: Words) -> np.ndarray:
    """Each text's smallest word pair by two orders, one row an order."""
    starts = np.arange(max(0, len(words.hashes) - 1))
    pairs = words.span_hashes(starts, starts + 2)
    least = np.zeros((2, len(words.offsets) - 1), np.uint64)
    for k, (i, j) in enumerate(zip(words.offsets[:-1], words.offsets[1:])):
        own = pairs[i : max(i + 1, j - 1)]
        if j > i and len(own):
            least[:, k] = own.min(), (own * np.uint64(0x9E3779B97F4A7C15)).min()
    return least


def _distinct_texts(least: np.ndarray) -> np.ndarray:
    """Texts without their near copies, so that no copied text makes its words
    look typical: of those with the same smallest word pair, by either order,
    the first."""
    keep = np.ones(least.shape[1], bool)
    for values in least:
        _, first = np.unique(values, return_index=True)
        keep &= np.isin(np.arange(len(keep)), first)
    return keep


def _telling(offsets: list[np.ndarray], columns: list[np.ndarray], toxic: np.ndarray, use: np.ndarray) -> np.ndarray:
    """The features that hardly any clean text has, in more toxic texts than
    chance explains."""
    counts, first = np.zeros((2, BUCKETS)), 0
    for ends, own in zip(offsets, columns):
        texts = first + np.repeat(np.arange(len(ends) - 1), np.diff(ends))
        pairs = np.unique((texts[:, None] * BUCKETS + own)[use[texts]])
        guilty = toxic[pairs // BUCKETS]
        counts[1] += np.bincount(pairs[guilty] % BUCKETS, minlength=BUCKETS)
        counts[0] += np.bincount(pairs[~guilty] % BUCKETS, minlength=BUCKETS)
        first += len(ends) - 1
    good, bad = counts
    share, usual = bad / np.maximum(bad + good, 1), np.clip(toxic[use].mean(), 1e-9, 1 - 1e-9)
    evidence = bad * np.log(np.maximum(share, 1e-9) / usual) + good * np.log(np.maximum(1 - share, 1e-9) / (1 - usual))
    return (share >= 0.95) & (evidence >= EVIDENCE)


def fit_spans(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", rows: int = TRAINING_ROWS) -> SpanModel:
    """Fits the chain on at most ``rows`` toxic and ``4 * rows`` clean documents.

    Only whole documents are labelled, so words are labelled first (see
    ``_telling``). Without toxic documents, every score is near 0.
    """
    known = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic"))
    drawn = lambda kind, n: known.where(F.col("toxic") == kind).orderBy(F.xxhash64("id"), "id").limit(n)
    some = drawn(1, rows).union(drawn(0, 4 * rows))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
    table = texts.join(F.broadcast(some), "id").select("text", "toxic").distinct().toArrow().combine_chunks()
    model = SpanModel(np.zeros(BUCKETS, np.float32), -12.0, np.array([[0.999, 0.001], [0.9, 0.1]]))
    toxic = table["toxic"].to_numpy() == 1
    if not toxic.any():
        return model
    # The hashes of single bytes take many times a text's own size, so they are
    # let go run by run.
    ends, columns, least = [], [], []
    for _, _, data, offsets in text_runs(table["text"].combine_chunks()):
        words = Words(letters(data), offsets)
        ends.append(words.offsets)
        columns.append(features(words))
        least.append(_smallest_pairs(words))
    telling = _telling(ends, columns, toxic, _distinct_texts(np.concatenate(least, axis=1)))
    lengths = np.concatenate([np.diff(e) for e in ends])
    chain = np.zeros(len(toxic), bool)
    for kind in (toxic, ~toxic):
        chain[np.flatnonzero(kind)[:CHAIN_ROWS]] = True
    used = np.split(chain, np.cumsum([len(e) - 1 for e in ends])[:-1])
    columns = np.concatenate([own[np.repeat(use, np.diff(e))] for own, use, e in zip(columns, used, ends)])
    marked = telling[columns].any(axis=1) & np.repeat(toxic[chain], lengths[chain])
    offsets, _ = chains(np.concatenate([[0], np.cumsum(lengths[chain])]))
    inner = np.ones(len(marked), bool)
    inner[offsets[:-1][offsets[:-1] < len(marked)]] = False
    after, before = marked[inner], marked[np.flatnonzero(inner) - 1]
    pairs = np.array([[np.sum(~before & ~after), np.sum(~before & after)], [np.sum(before & ~after), np.sum(before & after)]]) + 1.0
    model.moves = pairs / pairs.sum(axis=1, keepdims=True)
    weights, bias, square, square_bias = np.where(telling, 6.0, 0.0), -9.0, np.full(BUCKETS, 1.0), 1.0
    for _ in range(25):
        _, chances = tag(weights[columns].sum(axis=1) + bias, offsets, model.moves)
        slope = marked - chances
        step = np.bincount(columns.ravel(), np.repeat(slope, columns.shape[1]), BUCKETS) - 0.002 * weights
        square += step * step
        square_bias += slope.sum() ** 2
        weights += 0.5 * step / np.sqrt(square)
        bias += 0.5 * slope.sum() / np.sqrt(square_bias)
    model.weights, model.bias = weights.astype(np.float32), float(bias)
    return model


def _score(m: SpanModel, texts: pa.Array) -> tuple[np.ndarray, list[list[dict]]]:
    """Each text's score, and the toxic words of those that reach TOXIC_AT."""
    runs = [(offsets, Words(letters(data), offsets)) for _, _, data, offsets in text_runs(texts)]
    offsets = np.cumsum(np.concatenate([[0], *(np.diff(w.offsets) for _, w in runs)])).astype(np.int64)
    emissions = np.concatenate([[], *(m.weights[features(w)].sum(axis=1) + m.bias for _, w in runs)])
    starts = np.concatenate([np.zeros(0, np.int64), *(w.starts - np.repeat(o[:-1], np.diff(w.offsets)) for o, w in runs)])
    lengths = np.concatenate([np.zeros(0, np.int64), *(w.lengths for _, w in runs)])
    pieces, text = chains(offsets)
    found, chances = tag(emissions, pieces, m.moves, 0.3)
    score = np.clip(-np.expm1(np.bincount(text, np.log1p(-np.minimum(found, 1 - 1e-12)), len(texts))), 0, 1)
    spans: list[list[dict]] = [[] for _ in range(len(texts))]
    for k in np.flatnonzero(score >= TOXIC_AT):
        own = np.arange(offsets[k], offsets[k + 1])
        own = own[chances[own] >= 0.5]
        spans[k] = [{"start": int(starts[i]), "end": int(starts[i] + lengths[i]), "chance": float(chances[i])} for i in own]
    return score, spans


def _slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices with about SCORED_BYTES of text, which bounds the
    memory that scoring takes. A longer text is a slice of its own."""
    start = size = 0
    for i, _, data, _ in text_runs(batch[column]):
        if size and size + len(data) > SCORED_BYTES:
            yield batch.slice(start, i - start)
            start, size = i, 0
        size += len(data)
    yield batch.slice(start)


def score_spans(docs: DataFrame, model: SpanModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Scores every text: the id, ``score`` (chance that it has a toxic word),
    ``predicted`` (1 from a score of 0.7) and ``spans``, the toxic words of
    such texts with their first byte, end byte and chance.

    NULL and empty texts score 0. Nothing but the text is used.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("chance", pa.float64())]))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in _slices(whole, "text")):
            score, spans = _score(shared.value, batch["text"])
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(score), pa.array((score >= TOXIC_AT).astype(np.int32)), pa.array(spans, kind)], ["id", "score", "predicted", "spans"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {docs.schema[id_col].dataType.simpleString()}, score double, predicted int, spans array<struct<start:int,end:int,chance:double>>"
    return rows.mapInArrow(scored, schema).withColumnRenamed("id", id_col)


def clean_documents(docs: DataFrame, model: SpanModel, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text scores below the threshold, as they are."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in _slices(whole, text_col)):
            yield batch.filter(pa.array(_score(shared.value, batch[text_col])[0] < TOXIC_AT))

    return docs.mapInArrow(clean, docs.schema)
