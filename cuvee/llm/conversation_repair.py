"""Repair of broken conversations at the lowest cost.

A sound conversation is empty or has an optional system turn followed by user and assistant in
turn, ending with the assistant. Turns are kept, given another role, deleted or inserted; every
edit has a cost. Blank and repeated turns must go; a cut-off turn that stays costs 1.

The repair is a lightest derivation. Items say how many turns are done and who spoke last; a rule
leads from an item and the next turn to a further item, adds its cost and appends its letter
(``D``elete, ``I``nsert, ``K``eep, ``R``erole). Weights are pairs (cost, letters) in their usual
order. Rules never make a weight smaller and keep the order of two weights of one item, so an
agenda that always takes the lightest item finds each item's final weight the first time it takes
it (Knuth's generalisation of shortest paths), and stops at the goal.

Turns are handled in parts of ``PART`` turn numbers, so a very long conversation is spread over
tasks: the agenda finds the lightest way through a part from every item at its start to every
item at its end, and then, over these ways instead of single edits, the lightest way through the
conversation. Only the letters of a conversation come together in one place, not its texts.

Defined results for odd input: turns without number come first; a null role or text is empty; turns
with equal numbers go by role, then text; repeated rows are repeated turns; other columns are
ignored; an empty table gives an empty result.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from cuvee.llm.bounded import written

PART = 500
NO_PART = -(1 << 62)

START, SYSTEM, USER, ASSISTANT = "-sua"
SPEAKERS = (START, SYSTEM, USER, ASSISTANT)
COMPLETE = (START, ASSISTANT)
GOAL = (-1, "")
ROLES = {USER: "user", ASSISTANT: "assistant"}
LEGAL_PAIRS = ("su", "ua", "au")
KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 2, 3, 2, 1

Item = tuple[int, str]
Weight = tuple[int, str]

WAYS = pa.list_(pa.struct({"first": pa.string(), "last": pa.string(), "cost": pa.int64(), "edits": pa.string()}))
PLAN = pa.struct({"cost": pa.int64(), "parts": pa.list_(pa.struct({"first": pa.string(), "edits": pa.string()}))})
TURNS = pa.list_(pa.struct({"role": pa.string(), "text": pa.string()}))


def lightest(start: Item, rules: Callable[[Item], Iterable[tuple[Item, int, str]]], goals: set[Item]) -> dict[Item, Weight]:
    """Final weights of the items that the rules derive from ``start``, until all ``goals`` have
    theirs."""
    agenda, final, open_goals = [((0, ""), start)], {}, set(goals)
    while agenda:
        (cost, letters), item = heapq.heappop(agenda)
        if item in final:
            continue
        final[item] = (cost, letters)
        open_goals.discard(item)
        if not open_goals:
            break
        for further, added, letter in rules(item):
            if further not in final:
                heapq.heappush(agenda, ((cost + added, letters + letter), further))
    return final


def next_speaker(last: str) -> str:
    return ASSISTANT if last == USER else USER


def edit_rules(turns: str) -> Callable[[Item], Iterable[tuple[Item, int, str]]]:
    """Rules over the turns of a part, two letters each: the role's initial and the fault
    (``x`` must go, ``t`` cut off, ``k`` none)."""
    def rules(item):
        done, last = item
        speaker = next_speaker(last)
        yield (done, speaker), INSERT, "I"
        if 2 * done == len(turns):
            return
        initial, fault = turns[2 * done], turns[2 * done + 1]
        yield (done + 1, last), DELETE, "D"
        if fault != "x":
            penalty = CUT_OFF if fault == "t" else 0
            if initial == speaker or (initial == SYSTEM and last == START):
                yield (done + 1, initial), KEEP + penalty, "K"
            yield (done + 1, speaker), REROLE + penalty, "R"

    return rules


def ways_through(turns: str) -> list[dict]:
    """The lightest edits of a part for every speaker before it and after it."""
    system_stays = any(turns[i] == SYSTEM and turns[i + 1] != "x" for i in range(0, len(turns), 2))
    ways = []
    for first in SPEAKERS:
        ends = {USER, ASSISTANT, first} | ({SYSTEM} if first == START and system_stays else set())
        final = lightest((0, first), edit_rules(turns), {(len(turns) // 2, last) for last in ends})
        for last in sorted(ends):
            cost, edits = final[len(turns) // 2, last]
            ways.append({"first": first, "last": last, "cost": cost, "edits": edits})
    return ways


def lightest_plan(parts: list[list[dict]]) -> dict:
    """Cost of the lightest repair of a conversation and, per part, the speaker before it and
    the edits, from the ways through the parts."""
    def rules(item):
        done, speaker = item
        if done < len(parts):
            yield from (((done + 1, way["last"]), way["cost"], way["edits"]) for way in parts[done] if way["first"] == speaker)
        elif speaker in COMPLETE:
            yield GOAL, 0, ""

    final = lightest((0, START), rules, {GOAL})
    # From the goal back to the start, by the way that each final weight came from.
    plan, (cost, letters), lasts = [], final[GOAL], COMPLETE
    for done in reversed(range(len(parts))):
        way = next(way for way in parts[done] if way["last"] in lasts and (done, way["first"]) in final
                   and final[done, way["first"]] == (cost - way["cost"], letters.removesuffix(way["edits"]))
                   and letters.endswith(way["edits"]))
        plan.append({"first": way["first"], "edits": way["edits"]})
        (cost, letters), lasts = final[done, way["first"]], (way["first"],)
    return {"cost": final[GOAL][0], "parts": plan[::-1]}


def edited(turns: list[dict], first: str, edits: str) -> list[dict]:
    """The turns of a part after its edits."""
    left, result, last = iter(turns), [], first
    for letter in edits:
        turn = {"text": ""} if letter == "I" else next(left)
        if letter == "D":
            continue
        role = turn["role"] if letter == "K" else ROLES[next_speaker(last)]
        result.append({"role": role, "text": turn["text"]})
        last = role[0]
    return result


def per_row(function: Callable, returns: pa.DataType) -> Callable[..., Column]:
    """A column function that applies a Python function of plain values to every row."""
    def batch(*columns: pa.Array) -> pa.Array:
        return pa.array([function(*row) for row in zip(*(c.to_pylist() for c in columns))], returns)

    return F.arrow_udf(batch, from_arrow_type(returns))


def classified_turns(turns: DataFrame) -> DataFrame:
    """Each turn with its first ``fault``: blank, duplicate, truncated or none."""
    text = F.col("text")
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"),
                        *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    copies = Window.partitionBy("conv_id", "role", F.sha2(text.cast("binary"), 256)).orderBy("turn")
    return rows.select("*", F.row_number().over(copies).alias("copy")).select(
        "conv_id", "turn", "role", "text", "copy",
        F.when(~text.rlike(r"[^\x20\x09-\x0D]"), "blank").when(F.col("copy") > 1, "duplicate")
        .when(~text.rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated").otherwise("none").alias("fault"))


def repair_conversations(turns: DataFrame, part: int = PART) -> DataFrame:
    """One row per conversation and part of it (``conv_id``, ``part``): its ``turns`` in order
    (turn, role, text, copy, fault), the ``edits``, the ``repaired`` turns (role, text) and, in a
    conversation's first part, the ``cost`` of all its edits."""
    initial = lambda t: F.when(F.substring(t["role"], 1, 1).isin(*SPEAKERS[1:]), F.substring(t["role"], 1, 1)).otherwise("?")
    fault = lambda t: F.when(t["fault"].isin("blank", "duplicate"), "x").when(t["fault"] == "truncated", "t").otherwise("k")
    number = F.coalesce(F.floor(F.col("turn") / part), F.lit(NO_PART)).cast("long")
    parts = written(classified_turns(turns).groupBy("conv_id", number.alias("part"))
                    .agg(F.array_sort(F.collect_list(F.struct("turn", "role", "text", "copy", "fault"))).alias("turns")), "turns")
    letters = F.array_join(F.transform("turns", lambda t: F.concat(initial(t), fault(t))), "")
    plans = (parts.select("conv_id", "part", per_row(ways_through, WAYS)(letters).alias("ways"))
             .groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("part", "ways"))).alias("parts"))
             .select("conv_id", "parts.part", per_row(lightest_plan, PLAN)("parts.ways").alias("plan"))
             .select("conv_id", "part", "plan.cost", F.posexplode("plan.parts").alias("at", "way"))
             .select(F.col("conv_id").alias("_conv"), F.col("part")[F.col("at")].alias("_part"), "way.first", "way.edits",
                     F.when(F.col("at") == 0, F.col("cost")).otherwise(0).alias("cost")))
    same = F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("part") == F.col("_part"))
    return parts.join(plans, same).select("conv_id", "part", "turns", "edits", "cost",
                                          per_row(edited, TURNS)("turns", "first", "edits").alias("repaired"))


def repair_report(repaired: DataFrame) -> DataFrame:
    """One row per conversation of ``repair_conversations``: missing turn numbers (``gaps``),
    faults by kind, ``illegal`` neighbours, ``cost``, the edits as ``audit`` and the repaired text's hash."""
    faults = ("blank", "duplicate", "truncated")
    roles = F.transform("turns", lambda t: F.substring(t["role"], 1, 1))
    numbers = F.array_distinct(F.filter(F.transform("turns", lambda t: t["turn"]), lambda t: t.isNotNull()))
    count = lambda kind: F.size(F.filter("turns", lambda t: t["fault"] == kind))
    lines = F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"]))
    parts = repaired.select(
        "conv_id", "cost", F.array_min(numbers).alias("least"), F.array_max(numbers).alias("most"),
        F.size(numbers).alias("numbers"),
        *(count(kind).alias(kind) for kind in faults),
        F.struct("part", roles.alias("roles"), "edits", lines.alias("lines")).alias("piece"))
    whole = parts.groupBy("conv_id").agg(
        F.coalesce(F.max("most") - F.min("least") + 1 - F.sum("numbers"), F.lit(0)).alias("gaps"),
        *(F.sum(kind).alias(kind) for kind in faults), F.sum("cost").alias("cost"),
        F.array_sort(F.collect_list("piece")).alias("pieces"))
    spoken = F.flatten("pieces.roles")
    pairs = F.zip_with(F.slice(spoken, F.lit(1), F.size(spoken) - 1), F.slice(spoken, F.lit(2), F.size(spoken)), lambda a, b: F.concat(a, b))
    return whole.select(
        "conv_id", "gaps", *faults, F.size(F.filter(pairs, lambda p: ~p.isin(*LEGAL_PAIRS))).cast("long").alias("illegal"),
        "cost", F.array_join("pieces.edits", "").alias("audit"),
        F.sha2(F.array_join(F.flatten("pieces.lines"), "\n").cast("binary"), 256).alias("repaired_sha256"))
