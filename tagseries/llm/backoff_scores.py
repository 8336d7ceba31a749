"""Language-model scores from a weighted backoff automaton.

Each word is a state. A word pair seen in training is an arc; for any other
word, a failure arc leads to the state without context, whose arcs are the
single words. A text's score adds up the weights on its way, from one end mark
to the next.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagseries.llm.tables import written
from tagseries.llm.words import Words, mix64, text_runs

# Texts are dealt into shards of about this many bytes. A shard asks for the
# counts of its own words and pairs only, so no task holds the whole model.
SHARD_BYTES = 4 << 20
# The keys of this many shards' worth of text are counted in one task.
SHARDS_PER_RANGE = 4
# Weight of the pairs against the single words, and what each known word gives
# up of its count for unknown ones, which count as one word together.
PAIR_WEIGHT, DISCOUNT = 0.5, 0.5

_END = mix64(np.array([0xE0D], np.uint64))


class _Tokens:
    """A shard's tokens: sorted keys of its words (even) and pairs (odd), and
    where each token's word, pair and state are among them."""

    def __init__(self, texts: pa.Array):
        parts, sizes = [], []
        for _, _, data, offsets in text_runs(texts):
            words = Words(data, offsets, lower=True)
            counts = np.diff(words.offsets)
            parts.append(np.insert(words.hashes, words.offsets[1:], _END[0]))
            sizes.append(counts + 1)
        tokens = np.concatenate([np.zeros(0, np.uint64), *parts])
        self.sizes = np.concatenate([np.zeros(0, np.int64), *sizes])
        before = np.concatenate([_END, tokens])[:-1]
        pairs = mix64(before * np.uint64(0x9E3779B97F4A7C15) + tokens) | np.uint64(1)
        words = tokens & ~np.uint64(1)
        self.keys, places = np.unique(np.concatenate([words, pairs]), return_inverse=True)
        self.word, self.pair = places[: len(tokens)], places[len(tokens) :]
        self.state = np.concatenate([[np.searchsorted(self.keys, _END[0] & ~np.uint64(1))], self.word])[:-1].astype(np.int64)


def _cuts(keys: np.ndarray, ranges: int) -> np.ndarray:
    """Where each of ``ranges`` equal ranges of keys begins and ends."""
    edges = np.array([(i << 64) // ranges for i in range(ranges)], np.uint64)
    return np.append(np.searchsorted(keys, edges), len(keys))


def _packed(keys: np.ndarray) -> bytes:
    """Sorted keys byte by byte, highest first: the high bytes hardly change
    from key to key, so the shuffle's compression removes them."""
    return keys.byteswap().view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(blob: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(blob, np.uint8).reshape(8, -1).T).view(np.uint64).ravel().byteswap()


def _asked(ranges: int):
    def asked(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        tokens = _Tokens(table["text"].combine_chunks())
        train = np.repeat(table["train"].to_numpy(), tokens.sizes)
        counts = np.bincount(np.concatenate([tokens.word[train], tokens.pair[train]]), minlength=len(tokens.keys)).astype(np.uint32)
        cuts = _cuts(tokens.keys, ranges)
        cut = lambda values, to_bytes: pa.array([to_bytes(values[i:j]) for i, j in zip(cuts[:-1], cuts[1:])], pa.binary())
        return pa.table({"shard": pa.array([table["shard"][0].as_py()] * ranges, pa.int64()), "range": pa.array(range(ranges), pa.int32()), "keys": cut(tokens.keys, _packed), "counts": cut(counts, np.ndarray.tobytes)})

    return asked


def _answered(table: pa.Table) -> pa.Table:
    """For each shard, the whole corpus's counts of the keys it asked for."""
    keys = [_unpacked(x) for x in table["keys"].to_pylist()]
    counts = np.concatenate([np.frombuffer(x, np.uint32) for x in table["counts"].to_pylist()])
    distinct, places = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.bincount(places, counts, len(distinct)).astype(np.int64)
    edges = np.cumsum([0, *map(len, keys)])
    single = totals[(distinct & np.uint64(1)) == 0]
    n = len(keys)
    return pa.table({
        "shard": table["shard"], "range": table["range"], "totals": pa.array([totals[places[i:j]].tobytes() for i, j in zip(edges[:-1], edges[1:])], pa.binary()),
        "tokens": pa.array([int(single.sum())] + [0] * (n - 1), pa.int64()), "types": pa.array([int((single > 0).sum())] + [0] * (n - 1), pa.int64()),
    })


def _scored(n: int, types: int):
    def scored(texts: pa.Table, answers: pa.Table) -> pa.Table:
        texts = texts.combine_chunks()
        tokens = _Tokens(texts["text"].combine_chunks())
        order = np.argsort(answers["range"].to_numpy())
        blobs = answers["totals"].to_pylist()
        totals = np.frombuffer(b"".join(blobs[i] for i in order), np.int64)
        word, pair, state = totals[tokens.word], totals[tokens.pair], totals[tokens.state]
        alone = np.where(word > 0, word - DISCOUNT, DISCOUNT * max(types, 1)) / max(n, 1)
        after = np.where(state > 0, PAIR_WEIGHT * pair / np.maximum(state, 1) + (1 - PAIR_WEIGHT) * alone, alone)
        base = np.log10((word + 0.1) / (n + 0.1 * (types + 1)))
        text = np.repeat(np.arange(len(texts)), tokens.sizes)
        add = lambda values: np.bincount(text, values, len(texts))
        return pa.table({
            "id": texts["id"], "train": texts["train"], "n_tokens": pa.array(tokens.sizes), "n_known": pa.array(add(word > 0).astype(np.int64)),
            "train_tokens": pa.array([n] * len(texts), pa.int64()), "base_score": pa.array(add(base)), "score": pa.array(add(np.log10(after))),
        })

    return scored


def score_texts(docs: DataFrame, train: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Scores every text by a model of the texts for which ``train`` holds.

    Returns one row per input row: the id, ``held_out`` (not learned from),
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (single words with 0.1 added to each count) and ``score``
    (the automaton's), both log10 probabilities of the whole text. Words are
    folded to lower case (A-Z); each text ends with an end mark, which is all
    that a NULL or empty text has. Without training texts, every word is
    unknown and has a probability of 1. Other columns are ignored.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.coalesce(train, F.lit(False)).alias("train"))
    size = rows.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1)).first()[0] or 0
    shards = -(-size // SHARD_BYTES) or 1
    ranges = -(-shards // SHARDS_PER_RANGE)
    rows = rows.withColumn("shard", F.pmod(F.xxhash64("id", "text"), F.lit(shards)))
    asked = rows.groupBy("shard").applyInArrow(_asked(ranges), "shard long, range int, keys binary, counts binary")
    answers = asked.groupBy("range").applyInArrow(_answered, "shard long, range int, totals binary, tokens long, types long")
    answers = written(answers, "model-slices")
    n, types = answers.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("types"), F.lit(0))).first()
    out = rows.groupBy("shard").cogroup(answers.select("shard", "range", "totals").groupBy("shard")).applyInArrow(
        _scored(n, types), f"id {kind}, train boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )
    return out.select(F.col("id").alias(id_col), (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
