"""Repeated passages by a compacted De Bruijn graph of word k-mers.

Every window of ``WINDOW`` words is anchored at the k-mer in it with the
smallest hash. Consecutive windows with the same anchor are a path through it,
so a text is a chain of overlapping paths, some ten windows each, and equal
windows always lie on paths through equal anchors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagseries.llm.tables import written
from tagseries.llm.words import Words, signed, word_runs

WINDOW, ANCHOR = 35, 16


def anchored_paths(words: Words, window: int = WINDOW) -> tuple[np.ndarray, ...]:
    """Each path's first window, number of windows, anchor and whole content."""
    k, n = min(ANCHOR, window), len(words.hashes)
    counts = np.diff(words.offsets) - window + 1
    held = counts > 0
    if not held.any():
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.uint64, np.uint64))
    starts = np.arange(n - k + 1)
    anchors = words.span_hashes(starts, starts + k)
    lowest = {1: starts}
    lower = lambda a, b: np.where(anchors[b] < anchors[a], b, a)
    size, wide = 1, window - k + 1
    while 2 * size <= wide:
        lowest[2 * size] = lower(lowest[size][:-size], lowest[size][size:])
        size *= 2
    at, reach = lowest[size], size
    while reach < wide:
        size = max(s for s in lowest if s <= wide - reach)
        more = lowest[size][reach:]
        at, reach = lower(at[: len(more)], more), reach + size
    first = words.offsets[:-1][held]
    own = np.arange(counts[held].sum()) + np.repeat(first - np.cumsum(counts[held]) + counts[held], counts[held])
    at = at[own]
    heads = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
    lengths = np.diff(heads, append=len(at))
    return own[heads], lengths, anchors[at[heads]], words.span_hashes(own[heads], own[heads] + lengths + window - 1)


def _paths(window: int):
    def paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, _, words in word_runs(batch["text"]):
                first, lengths, anchors, content = anchored_paths(words, window)
                text = np.searchsorted(words.offsets, first, side="right") - 1
                rows = pa.array(i + text)
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].take(rows), batch["mark"].take(rows), pa.array((first - words.offsets[text]).astype(np.int32)), pa.array(lengths.astype(np.int32)), pa.array(signed(anchors)), pa.array(signed(content))],
                    ["id", "mark", "start", "n", "anchor", "content"],
                )

    return paths


def _places(spans: pa.Array, row: int) -> np.ndarray:
    """The windows of a row's spans."""
    own = spans[row].values
    if own is None or not len(own):
        return np.zeros(0, np.int64)
    starts, lengths = own.field("start").to_numpy().astype(np.int64), own.field("n").to_numpy().astype(np.int64)
    return np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)


def _windows(window: int):
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, words in word_runs(batch["text"]):
                places = [_places(batch["spans"], r) for r in range(i, j)]
                rows = pa.array(np.repeat(np.arange(i, j), [len(p) for p in places]))
                starts = np.concatenate([p + words.offsets[k] for k, p in enumerate(places)])
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].take(rows), batch["mark"].take(rows), pa.array(np.concatenate(places).astype(np.int32)), pa.array(signed(words.span_hashes(starts, starts + window)))],
                    ["id", "mark", "start", "window"],
                )

    return windows


def _removal(window: int):
    def removal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, removed, texts, digests = [], [], [], []
            for row, text in enumerate(batch["text"].cast(pa.binary()).to_pylist()):
                words = (text or b"").split()
                places = _places(batch["spans"], row)
                gone = 0
                if len(places):
                    edges = np.zeros(len(words) + 1, np.int64)
                    np.add.at(edges, places, 1)
                    np.add.at(edges, places + window, -1)
                    keep = np.flatnonzero(np.cumsum(edges[:-1]) == 0)
                    gone = len(words) - len(keep)
                    total.append(len(words))
                    words = [words[k] for k in keep]
                else:
                    total.append(len(words))
                kept = b" ".join(words)
                removed.append(gone)
                texts.append(kept.decode() if gone else None)
                digests.append(hashlib.sha256(kept).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.string()), pa.array(digests, pa.string())],
                ["id", "n_words", "n_removed", "kept_text", "kept_sha256"],
            )

    return removal


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Removes every word of a passage of ``window`` words that occurs twice.

    Returns one row per input row: the id, ``n_words``, ``n_removed``,
    ``kept_text`` (the kept words joined by a space; NULL where nothing is
    removed) and ``kept_sha256``, of the kept words in any case. Occurrences
    count wherever they start, in the same text or another one, and in the
    input, not in what is left. A NULL text has no words. Repeated rows are
    each other's copies. Other columns are ignored.

    An anchor with one path through it that several places share doesn't branch:
    all of the path is repeated. Where paths branch, their places are read again
    to compare window by window.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("mark"))
    paths = written(rows.mapInArrow(_paths(window), f"id {kind}, mark long, start int, n int, anchor long, content long"), "paths")
    shared = paths.groupBy("anchor").agg(F.count("*").alias("places"), F.min("content").alias("x"), F.max("content").alias("y"))
    shared = shared.where("places > 1").select("anchor", (F.col("x") != F.col("y")).alias("branches"))
    repeated = written(paths.join(shared, "anchor").select("id", "mark", "start", "n", "branches"), "shared-paths")

    spans = lambda found: found.groupBy("id", "mark").agg(F.collect_list(F.struct("start", "n")).alias("spans"))
    located = lambda found: found.withColumnsRenamed({"id": "own_id", "mark": "own_mark"})
    same = F.col("id").eqNullSafe(F.col("own_id")) & (F.col("mark") == F.col("own_mark"))
    branching = located(spans(repeated.where("branches")))
    windows = rows.join(branching, same).select("id", "mark", "text", "spans").mapInArrow(_windows(window), f"id {kind}, mark long, start int, window long")
    windows = written(windows, "branching-windows")
    twice = windows.groupBy("window").agg(F.count("*").alias("places")).where("places > 1").select("window")
    single = windows.join(twice, "window").select("id", "mark", "start", F.lit(1).alias("n"))
    found = written(spans(repeated.where("not branches").select("id", "mark", "start", "n").union(single)), "repeated-spans")
    out = rows.join(located(found), same, "left").select("id", "text", "spans")
    return out.mapInArrow(_removal(window), f"id {kind}, n_words long, n_removed long, kept_text string, kept_sha256 string").withColumnRenamed("id", id_col)
