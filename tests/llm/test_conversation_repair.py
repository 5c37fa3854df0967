"""Repairs against an exhaustive search. All turns are made up for the tests."""

import functools
import hashlib
import random
import re

import pytest

from cuvee.llm.conversation_repair import repair_conversations, repair_report


def classified(rows):
    """Turns in order, with their faults."""
    rows = sorted(((t is not None, t or 0, r or "", x or "") for t, r, x in rows))
    seen, result = set(), []
    for _, _, role, text in rows:
        last = text.strip("\t\n\x0b\x0c\r ")[-1:]
        fault = "blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last not in ".!?" else None
        seen.add((role, text))
        result.append((role, text, fault))
    return result


def cheapest(turns):
    """Lowest (cost, edits) by trying all edits at every turn, with at most two insertions in a row."""
    @functools.cache
    def rest(i, last, inserted):
        options = []
        speaker = "a" if last == "u" else "u"
        if i == len(turns) and last in ("", "a"):
            options.append((0, ""))
        if inserted < 2:
            cost, edits = rest(i, speaker, inserted + 1)
            options.append((cost + 2, "I" + edits))
        if i < len(turns):
            role, _, fault = turns[i]
            add = lambda letter, cost, then: options.append((then[0] + cost, letter + then[1]))
            add("D", 3, rest(i + 1, last, 0))
            if fault in (None, "truncated"):
                cut = fault == "truncated"
                if role[:1] == speaker or (role[:1] == "s" and last == ""):
                    add("K", cut, rest(i + 1, role[:1], 0))
                add("R", 2 + cut, rest(i + 1, speaker, 0))
        return min(options, default=(10 ** 9, ""))

    return rest(0, "", 0)


def expected(rows):
    turns = classified(rows)
    cost, edits = cheapest(tuple(turns))
    result, left = [], iter(turns)
    for letter in edits:
        role, text = ("", "") if letter == "I" else next(left)[:2]
        if letter in "IR":
            role = "assistant" if result and result[-1].startswith("u") else "user"
        if letter != "D":
            result.append(f"{role}:{text}")
    numbers = [t for t, _, _ in rows if t is not None]
    initials = [role[:1] for role, _, _ in turns]
    assert re.fullmatch("(s?(ua)+)?", "".join(line[0] for line in result))
    return (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
            *(sum(f == kind for _, _, f in turns) for kind in ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
            cost, edits, hashlib.sha256("\n".join(result).encode()).hexdigest())


def made_up_conversations(seed):
    rng = random.Random(seed)
    texts = ["Hello there.", "Yes!", "cut off in the", "", " \n", "Why? ", "Done.\x0b", "No", None, "é."]
    roles = ["user", "assistant"] * 5 + ["system", "tool", None, "", "User"]
    return {conv: [(None if rng.random() < 0.05 else rng.randint(0, 14), rng.choice(roles), rng.choice(texts) if rng.random() < 0.5 else f"Text {rng.random()}.")
                   for _ in range(rng.randint(1, 12))] for conv in range(250)} | {900: [(None, "system", "Only this.")]}


@pytest.mark.parametrize("part", [500, 3])
def test_equals_exhaustive_search(spark, part):
    conversations = made_up_conversations(7)
    rows = [(conv, *turn, "x") for conv, turns in conversations.items() for turn in turns]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, part string")
    got = {r["conv_id"]: tuple(r)[1:] for r in repair_report(repair_conversations(turns, part)).collect()}
    assert got == {conv: expected(turns) for conv, turns in conversations.items()}


def test_long_conversation_and_empty_table(spark):
    rows = [(1, i, "user" if i % 2 else "assistant", f"Turn {i}.") for i in range(5000)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    repaired = repair_conversations(turns)
    assert repaired.count() == 10
    report = repair_report(repaired).collect()[0]
    # The first turn is an assistant's and the last a user's: one goes, one gets an answer or goes.
    assert report["cost"] == 4 and report["audit"] == "I" + "K" * 5000 + "I"
    assert repair_report(repair_conversations(turns.limit(0))).count() == 0
