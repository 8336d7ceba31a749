"""Exact duplicates: equal texts meet in compressed radix tries."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Text bytes that one trie holds before it hands on its largest subtrees.
TRIE_BYTES = 48 << 20


class Node:
    """A trie node. ``edges`` maps a first byte to the edge's bytes and child;
    a terminal also has ``value``: digest, owner and number of rows."""

    __slots__ = ("edges", "value")

    def __init__(self):
        self.edges: dict[int, tuple[bytes, Node]] = {}
        self.value: tuple | None = None


def _shared(a: bytes, b: bytes) -> int:
    """Length of the common prefix, by bisection."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


class OwnerTrie:
    """Full texts with the largest id of their rows and the rows' number."""

    def __init__(self):
        self.root = Node()
        self.held = [0] * 257  # text bytes below each first byte; empty text: 256

    def insert(self, text: bytes, digest: str, owner: int | None, rows: int) -> None:
        node, at = self.root, 0
        while at < len(text):
            edge = node.edges.get(text[at])
            if edge is None:
                child = Node()
                node.edges[text[at]] = (text[at:], child)
                self.held[text[0]] += len(text) - at
                node, at = child, len(text)
                break
            label, child = edge
            if text.startswith(label, at):
                node, at = child, at + len(label)
                continue
            n = _shared(label, text[at : at + len(label)])
            middle = Node()
            middle.edges[label[n]] = (label[n:], child)
            node.edges[text[at]] = (label[:n], middle)
            node, at = middle, at + n
        if node.value:
            _, other, count = node.value
            owner = other if owner is None else owner if other is None else max(owner, other)
            rows += count
        node.value = (digest, owner, rows)

    def drain(self, down_to: int = 0) -> Iterator[tuple]:
        """Takes out the largest subtrees until ``down_to`` bytes are left, and
        gives their texts and values."""
        if not down_to and self.root.value:
            yield b"", *self.root.value
            self.root.value = None
        for first in sorted(self.root.edges, key=lambda b: -self.held[b]):
            if sum(self.held) <= down_to and down_to:
                return
            stack = [(b"", *self.root.edges.pop(first))]
            self.held[first] = 0
            while stack:
                above, label, node = stack.pop()
                text = above + label
                if node.value:
                    yield text, *node.value
                stack += [(text, *edge) for edge in node.edges.values()]


_PARTS = pa.schema([("text", pa.binary()), ("digest", pa.string()), ("owner", pa.int64()), ("rows", pa.int64())])
_GROUPS = pa.schema([("digest", pa.string()), ("owner", pa.int64()), ("rows", pa.int64())])


def _batches(found: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    rows, size = [], 0
    for item in found:
        rows.append(item[-len(schema) :])
        size += 64 + len(item[0])
        if size > 8 << 20:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)
            rows, size = [], 0
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)


def _columns(batch: pa.RecordBatch) -> Iterator[tuple]:
    return zip(*(batch[c].to_pylist() for c in ("text", "digest", "owner", "rows")))


def _combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each distinct text that a partition holds, but for those
    that come again after their subtree was handed on."""

    def found() -> Iterator[tuple]:
        trie = OwnerTrie()
        for batch in batches:
            for row in _columns(batch):
                trie.insert(*row)
            if sum(trie.held) > TRIE_BYTES:
                yield from trie.drain(TRIE_BYTES // 2)
        yield from trie.drain()

    return _batches(found(), _PARTS)


def _finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Groups from rows sorted by length and digest: once the digest moves on,
    the texts so far are complete, and a full trie can be emptied."""

    def found() -> Iterator[tuple]:
        trie, last, length = OwnerTrie(), None, None
        for batch in batches:
            for text, digest, owner, rows in _columns(batch):
                if digest != last and (len(text) != length or sum(trie.held) > TRIE_BYTES):
                    yield from trie.drain()
                trie.insert(text, digest, owner, rows)
                last, length = digest, len(text)
        yield from trie.drain()

    return _batches(found(), _GROUPS)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups rows whose texts are identical, byte for byte.

    Returns one row per input row: the id, ``keep_id`` (the group's largest
    id), ``group_size``, ``kept`` (its id is ``keep_id``) and ``text_sha256``.
    A NULL text counts as empty. A NULL id never stays where the group has
    another; rows that repeat an id are kept or dropped alike. Other columns
    are ignored.

    Each input partition first merges its own copies, so a text is shuffled at
    most once per partition, however many copies it has.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    digest = F.sha2(text, 256).alias("digest")
    rows = docs.select(text.alias("text"), digest, F.col(id_col).cast("long").alias("owner"), F.lit(1).cast("long").alias("rows"))
    parts = rows.mapInArrow(_combine, "text binary, digest string, owner long, rows long")
    parts = parts.withColumn("length", F.octet_length("text")).repartition("length", "digest").sortWithinPartitions("length", "digest")
    groups = parts.select("text", "digest", "owner", "rows").mapInArrow(_finish, "digest string, owner long, rows long")
    found = docs.select(F.col(id_col), digest).join(groups, "digest")
    return found.select(id_col, F.col("owner").alias("keep_id"), F.col("rows").alias("group_size"), F.col(id_col).eqNullSafe(F.col("owner")).alias("kept"), F.col("digest").alias("text_sha256"))
