"""Repaired conversations against all possible repairs. Their turns are made up."""

import random
from functools import lru_cache
from hashlib import sha256

import pytest

from tagseries.llm import conversations

FOLLOWS = {"": "u", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def _faults(turns):
    seen = set()
    for _, role, text in turns:
        text = " " if text is None else text
        end = text.rstrip(" \t\n\v\f\r")[-1:]
        yield "blank" if not end else "duplicate" if (role, text) in seen else None if end in ".!?" else "truncated"
        seen.add((role, text))


def _cheapest(turns):
    """Cost, initials and lines of the best repair, over all repairs."""
    faults = list(_faults(turns))

    @lru_cache(None)
    def best(i, last, inserted):
        ways = [(0, "", ())] if i == len(turns) and last in ("", "a") else []
        role = FOLLOWS[last]
        if inserted < 3:
            cost, edits, lines = best(i, role, inserted + 1)
            ways.append((cost + 5, "I" + edits, (NAMES[role] + ":", *lines)))
        if i < len(turns):
            cost, edits, lines = best(i + 1, last, 0)
            ways.append((cost + 2, "D" + edits, lines))
            own, text, broken = turns[i][1] or " ", turns[i][2], 5 * (faults[i] == "truncated")
            if faults[i] not in ("blank", "duplicate"):
                cost, edits, lines = best(i + 1, role, 0)
                ways.append((cost + 1 + broken, "R" + edits, (f"{NAMES[role]}:{text}", *lines)))
                if own[:1] == role or not last and own[:1] == "s":
                    cost, edits, lines = best(i + 1, own[0], 0)
                    ways.append((cost + broken, "K" + edits, (f"{own}:{text}", *lines)))
        return min(ways, default=(10**9, "", ()))

    return best(0, "", 0)


def _conversations():
    rng = random.Random(2)
    roles, texts = ["user", "assistant", "system", "tool", None], ["Yes.", "No!", "Why?", "and then", "", " \n", None]
    for n in range(120):
        size = rng.randint(1, 12)
        yield n, [(t, rng.choices(roles, [8, 8, 2, 1, 1])[0], rng.choices([f"Turn {t}.", *texts], [12, 1, 1, 1, 2, 1, 1, 1])[0]) for t in range(size)]
    yield None, [(None, "user", "Hello."), (4, "user", "Bye.")]
    yield 500, [(7, "user", "Same.")] * 30
    yield 501, [(t, "user", f"Turn {t}.") for t in range(40)]


@pytest.mark.parametrize("part", [4096, 3])
def test_repairs(spark, monkeypatch, part):
    monkeypatch.setattr(conversations, "PART", part)
    rows = [(c, *turn, 0) for c, turns in _conversations() for turn in turns]
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place long").repartition(3)
    got = {r.conv_id: r for r in conversations.conversation_reports(conversations.repair_turns(table)).collect()}
    for conv_id, turns in _conversations():
        cost, edits, lines = _cheapest(tuple(turns))
        own, faults = got.pop(conv_id), list(_faults(turns))
        assert (own.cost, own.audit) == (cost, edits)
        assert own.repaired_sha256 == sha256("\n".join(lines).encode()).hexdigest()
        assert (own.blank, own.duplicate, own.truncated) == tuple(map(faults.count, ("blank", "duplicate", "truncated")))
        initials = [(role or " ")[0] for _, role, _ in turns]
        assert own.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        assert own.gaps == 0
    assert not got


def test_empty_table_and_missing_turns(spark):
    table = spark.createDataFrame([(1, 2, "user", "Hi."), (1, 9, "assistant", "Hi.")], "conv_id int, turn int, role string, text string")
    assert conversations.conversation_reports(conversations.repair_turns(table)).first().gaps == 6
    assert conversations.conversation_reports(conversations.repair_turns(table.limit(0))).count() == 0
