"""Text quality by weak supervision: rules vote, and their votes are weighed.

Each rule looks at one measure of a text and votes good, bad or not at all. No
text is labelled: how often each rule is right is estimated from how the rules
agree over the whole corpus, by expectation-maximisation. A text is kept if, given
all its votes, it is more likely good than bad.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagseries.llm.tables import written
from tagseries.llm.words import Words, mix64, text_runs

SYMBOLS = b"#*$%&|<>"
WINDOW = 8
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_letters", "n_stops", "n_bare_words"]

_BYTE = np.arange(256)
_IS_SYMBOL = np.isin(_BYTE, list(SYMBOLS))
_IS_STOP = np.isin(_BYTE, list(b".!?"))
# Code points, counted by their first bytes; those beyond ASCII pass for letters.
_IS_FIRST = (_BYTE & 0xC0) != 0x80
_IS_LETTER = (_BYTE >= 0xC0) | np.isin(_BYTE | 0x20, np.arange(97, 123)) & (_BYTE < 128)
_IS_WORD = ~np.isin(_BYTE, [0x20, *range(0x09, 0x0E)])


@dataclass(frozen=True)
class Rule:
    """Votes on ``share`` (SQL over the measures): good from ``good[0]`` to
    ``good[1]``, bad outside of ``fair``, and not at all between them."""

    name: str
    share: str
    good: tuple[float, float]
    fair: tuple[float, float]

    def vote(self) -> Column:
        share = F.expr(self.share)
        return F.when(share.between(*self.good), 1).when(~share.between(*self.fair), -1).otherwise(0)


RULES = (
    Rule("length", "n_words", (50, 100_000), (20, 1_000_000)),
    Rule("word_length", "word_chars / n_words", (3.5, 7), (3, 10)),
    Rule("symbols", "n_symbols / n_words", (0, 0.05), (0, 0.2)),
    Rule("letters", "n_letters / word_chars", (0.9, 1), (0.8, 1)),
    Rule("bare_words", "n_bare_words / n_words", (0, 0.1), (0, 0.2)),
    Rule("repeated_lines", "n_dup_lines / n_lines", (0, 0.1), (0, 0.3)),
    Rule("repeated_words", "n_repeat_words / n_words", (0, 0.1), (0, 0.3)),
    Rule("sentences", "n_stops / n_words", (0.02, 0.25), (0.005, 0.5)),
)


# How often a rule votes rightly on good and on bad texts: first guess, the guess's
# weight as a share of all texts, and bounds.
FIRST, GUESS = (0.9, 0.3), 0.01
LEAST, MOST = (0.5, 0.05), (0.999, 0.7)


def _sums(marks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many of ``marks`` lie in each text."""
    return np.diff(np.concatenate([[0], np.cumsum(marks)])[offsets])


def _repeated_words(words: Words) -> np.ndarray:
    """Per text, its words in runs of WINDOW words found twice or more in it."""
    n = len(words.hashes)
    starts = np.arange(max(0, n - WINDOW + 1))
    text = np.searchsorted(words.offsets, np.arange(n), side="right")
    starts = starts[text[: len(starts)] == text[starts + WINDOW - 1]]
    hashes = words.span_hashes(starts, starts + WINDOW)
    hashes = mix64(hashes + text[starts].astype(np.uint64))
    order = np.argsort(hashes)
    same = np.diff(hashes[order], prepend=0, append=0) == 0 if len(order) else np.zeros(1, bool)
    again = starts[order][same[1:] | same[:-1]]
    steps = np.zeros(n + 1, np.int64)
    steps[again] += 1
    np.subtract.at(steps, again + WINDOW, 1)
    return _sums(np.cumsum(steps[:-1]) > 0, words.offsets)


def _lines(text: bytes) -> tuple[int, int]:
    """Lines that hold a word, and how many of them equal an earlier one."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines), len(lines) - len(set(lines))


def _measures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = []
        for _, _, data, offsets in text_runs(batch["text"]):
            words = Words(data, offsets)
            inside = _IS_WORD[data]
            n_lines, n_dup = np.array([_lines(data[i:j].tobytes()) for i, j in zip(offsets, offsets[1:])]).reshape(-1, 2).T
            chars, letters = _sums(inside & _IS_FIRST[data], offsets), np.concatenate([[0], np.cumsum(_IS_LETTER[data])])
            bare = letters[words.starts + words.lengths] == letters[words.starts]
            counts = np.diff(words.offsets), chars, _sums(_IS_SYMBOL[data], offsets), n_dup, _repeated_words(words)
            parts.append(np.stack([*counts, n_lines, letters[offsets[1:]] - letters[offsets[:-1]], _sums(_IS_STOP[data], offsets), _sums(bare, words.offsets)]))
        found = np.concatenate(parts, axis=1) if parts else np.zeros((len(MEASURES), 0), np.int64)
        yield pa.RecordBatch.from_arrays([batch["id"], *[pa.array(row.astype(np.int64)) for row in found]], ["id", *MEASURES])


def measure_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and the counts in MEASURES for every row; NULL texts have no words."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, " + ", ".join(f"{m} long" for m in MEASURES)
    return rows.mapInArrow(_measures, schema).withColumnRenamed("id", id_col)


@dataclass(frozen=True)
class Weights:
    """The share of good texts, and how often each rule votes rightly on good
    and on bad texts."""

    good: float
    right_on_good: tuple[float, ...]
    right_on_bad: tuple[float, ...]


def weigh_rules(votes: np.ndarray, shares: np.ndarray, rounds: int = 500) -> Weights:
    """Expectation-maximisation over distinct rows of ``votes`` (1 good, -1 bad,
    0 none) that make up ``shares`` of all texts.

    Bad texts seldom have every fault, so a rule may well pass most of them: a good
    vote is weak evidence and a bad one strong. FIRST says how often rules are
    taken to be right at the start, and this guess keeps the weight of a hundredth
    of the texts. LEAST and MOST bound the estimates, so that "good" can't come to
    mean the opposite. Results depend on shares alone, not on the corpus's size.
    """
    good, right = FIRST[0], np.repeat(np.array([FIRST]).T, votes.shape[1], axis=1)
    yes, no = votes == 1, votes == -1
    for _ in range(rounds):
        on_good = np.log(good) + yes @ np.log(right[0]) + no @ np.log(1 - right[0])
        on_bad = np.log(1 - good) + no @ np.log(right[1]) + yes @ np.log(1 - right[1])
        is_good = 1 / (1 + np.exp(on_bad - on_good))
        before = right
        for_good, for_bad = shares * is_good, shares * (1 - is_good)
        right = np.stack([
            (for_good @ yes + GUESS * FIRST[0]) / (for_good @ (yes | no) + GUESS),
            (for_bad @ no + GUESS * FIRST[1]) / (for_bad @ (yes | no) + GUESS),
        ])
        right = np.clip(right.T, LEAST, MOST).T
        good = float((for_good.sum() + GUESS * FIRST[0]) / (shares.sum() + GUESS))
        if np.abs(right - before).max() < 1e-9:
            break
    return Weights(good, tuple(right[0].tolist()), tuple(right[1].tolist()))


def _probability(weights: Weights, rules: tuple[Rule, ...]) -> Column:
    """That a text is good, given its votes."""
    odds = F.lit(float(np.log(weights.good / (1 - weights.good))))
    for rule, on_good, on_bad in zip(rules, weights.right_on_good, weights.right_on_bad):
        yes, no = np.log(on_good / (1 - on_bad)), np.log((1 - on_good) / on_bad)
        odds = odds + F.when(F.col(rule.name) == 1, float(yes)).when(F.col(rule.name) == -1, float(no)).otherwise(0.0)
    return 1 / (1 + F.exp(-odds))


def judge_texts(docs: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``id_col``, the counts in MEASURES,
    ``quality`` (the probability that the text is good) and ``base_failed``,
    true for texts of fewer than 20 words or with over 30% repeated ones.

    Texts that are NULL, empty or blank count as texts of no words and fail; rules
    that would divide by zero don't vote on them. Ids may be NULL or repeated, and
    repeated rows are judged one by one. Other columns of ``docs`` are left out.
    The driver only sees how many texts share each combination of votes, at most
    three to the power of the number of rules.
    """
    shares = {rule.name: rule for rule in rules}
    measured = written(measure_texts(docs, id_col, text_col), "text-measures")
    divisible = (F.col("n_words") > 0) & (F.col("n_lines") > 0)
    voted = measured.select("*", *[F.when(divisible, rule.vote()).otherwise(0).alias(name) for name, rule in shares.items()])
    counts = voted.groupBy(*shares).count().collect()
    votes = np.array([row[:-1] for row in counts], int).reshape(-1, len(rules))
    total = np.array([row["count"] for row in counts], float)
    weights = weigh_rules(votes, total / max(total.sum(), 1))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return voted.select(id_col, *MEASURES, _probability(weights, rules).alias("quality"), failed.alias("base_failed"))
