"""Repairing the structure of conversations at the least cost.

A sound conversation is empty, or an optional system turn and then pairs of a user and
an assistant turn. Turns may be kept (K, cost 0), given the other role (R, 1), deleted
(D, 2) and, empty, inserted (I, 5). Blank and repeated turns must go; a truncated turn
costs 5 more if it stays. Among the cheapest repairs the one whose letters come first
in ASCII order is taken.

A conversation of any length is cut into segments of bounded length. A depth-first
branch-and-bound search finds a segment's cheapest letters between any two states of
the structure; its conversation's segments are then joined from these few results.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiln.llm.common import written

SEGMENT_TURNS = 256
BLANKS = " \t\n\x0b\x0c\r"

# States: nothing yet, after a system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
AFTER = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
REACHABLE = [(a, b) for a in range(4) for b in range(4) if b >= a or (a, b) == (ASSISTANT, USER)]
# What ends a conversation from each state: cost and letters.
ENDINGS = {START: (0, ""), SYSTEM: (10, "II"), USER: (5, "I"), ASSISTANT: (0, "")}


def _due(state: int) -> str:
    return "a" if state == USER else "u"


def _bounds(initials: str, faults: str, goal: int) -> list[tuple[float, float]]:
    """For each suffix, the cost at least due when a user or an assistant turn comes next, system turns left out."""
    far = float("inf")
    user, assistant = (far, 0) if goal == USER else (0, far)
    found = [(user, assistant)]
    for initial, fault in zip(reversed(initials), reversed(faults)):
        to_user, to_assistant = user, assistant
        user, assistant = 2 + to_user, 2 + to_assistant
        if fault in " t":
            more = 5 * (fault == "t")
            user = min(user, more + (initial != "u") + to_assistant)
            assistant = min(assistant, more + (initial != "a") + to_user)
        user, assistant = min(user, 5 + assistant), min(assistant, 5 + user)
        found.append((user, assistant))
    return found[::-1]


@lru_cache(maxsize=1 << 14)
def cheapest(initials: str, faults: str, start: int, goal: int) -> tuple[int, str] | None:
    """The least (cost, letters) that turns these turns into a way from ``start`` to ``goal``.

    ``initials`` holds each turn's role by its first letter, ``faults`` a blank for a
    sound turn, else b(lank), d(uplicate) or t(runcated). Nothing is inserted after the
    last turn: that belongs to the next segment, or to the end. None if there is no way.
    """
    bounds = _bounds(initials, faults, goal)

    def least_cost(at: int, state: int, cost: int) -> float:
        # a system turn can still be kept at the start; deleting it instead would cost 2 more
        return cost + bounds[at][state == USER] - 2 * (state == START)

    best: tuple[float, str] = (float("inf"), "")
    reached: dict[tuple[int, int], tuple[int, str]] = {}
    stack = [(0, start, 0, "")]
    while stack:
        at, state, cost, letters = stack.pop()
        least = least_cost(at, state, cost)
        if least > best[0] or (least == best[0] and letters > best[1]):
            continue  # can't beat the incumbent
        if reached.get((at, state), (cost + 1, "")) <= (cost, letters):
            continue  # an earlier prefix led here as well or better
        reached[at, state] = (cost, letters)
        if at == len(initials):
            if state == goal:
                best = min(best, (cost, letters))
            continue
        initial, fault = initials[at], faults[at]
        due = _due(state)
        steps = [(at + 1, state, cost + 2, letters + "D"), (at, AFTER[state, due], cost + 5, letters + "I")]
        if fault in " t":
            stays = cost + 5 * (fault == "t")
            steps.append((at + 1, AFTER[state, due], stays + 1, letters + "R"))
            if (state, initial) in AFTER:
                steps.append((at + 1, AFTER[state, initial], stays, letters + "K"))
        # no way leads back to the start or to a system turn; the most promising step is searched first
        steps = [s for s in steps if goal >= USER or s[1] <= goal]
        steps.sort(key=lambda s: (least_cost(*s[:3]), s[3]), reverse=True)
        stack += steps
    return None if best[0] == float("inf") else best


def join_segments(segments: list[tuple[str, str]]) -> tuple[int, list[tuple[int, str]]]:
    """(cost, [(state before it, letters) of each segment]) of a whole conversation's cheapest repair.

    The last segment's letters include the turns inserted at the end.
    """
    ahead = {state: cost for state, (cost, _) in ENDINGS.items()}
    costs = [ahead]
    for initials, faults in reversed(segments):
        here: dict[int, int] = {}
        for start, goal in REACHABLE:
            found = cheapest(initials, faults, start, goal)
            if found:
                here[start] = min(here.get(start, found[0] + ahead[goal]), found[0] + ahead[goal])
        ahead = here
        costs.append(ahead)
    costs.reverse()
    state, chosen = START, []
    for n, (initials, faults) in enumerate(segments):
        ways = []
        for goal in (b for a, b in REACHABLE if a == state):
            found = cheapest(initials, faults, state, goal)
            if found and found[0] + costs[n + 1][goal] == costs[n][state]:
                ways.append((found[1], goal))
        letters, goal = min(ways)
        chosen.append((state, letters))
        state = goal
    if chosen:
        chosen[-1] = (chosen[-1][0], chosen[-1][1] + ENDINGS[state][1])
    return costs[0][START], chosen


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the segments of sorted turns, in their order, and each turn's place in its segment."""
    segment, place, last = TaskContext.get().partitionId() << 40, -1, object()
    for batch in batches:
        segments, places = [], []
        for conversation in batch.column(0).to_pylist():
            place += 1
            if conversation != last or place == SEGMENT_TURNS:
                segment, place, last = segment + 1, 0, conversation
            segments.append(segment)
            places.append(place)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(segments, pa.int64()), pa.array(places, pa.int32())], [*batch.schema.names, "segment", "place"])


def ordered_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text, fault, segment, place): the turns in order, each with its first fault.

    A conversation's turns go by ``turn``, NULL first, then by role and text. NULL roles and texts
    count as one blank. A duplicate has the role and text of an earlier turn. Other columns are left out.
    """
    rows = turns.select("conv_id", "turn", *[F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")])
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kind = rows.schema["conv_id"].dataType.simpleString(), rows.schema["turn"].dataType.simpleString()
    placed = (
        rows.repartitionByRange(parts, F.col("conv_id").asc(), F.col("turn").asc(), F.col("role").asc())
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .mapInArrow(_cut, f"conv_id {kind[0]}, turn {kind[1]}, role string, text string, segment long, place int")
    )
    end = F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1))
    fault = F.when(end == "", "b").when(~end.isin(".", "!", "?"), "t").otherwise(" ")
    return written(placed.withColumn("fault", fault).withColumn("digest", F.md5(F.col("text").cast("binary"))), "ordered-turns")


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The cheapest repair of every conversation in ``turns`` (conv_id, turn, role, text).

    Returns two tables. The first has a row for each conversation: conv_id, gaps (turn numbers
    missing between the least and the greatest), blank, duplicate, truncated (turns by their
    first fault), illegal (neighbours whose roles don't follow each other), cost and audit (the
    letters). The second has the repaired turns: conv_id, segment, place, role, text, in the order
    of segment and place. Rows whose conv_id is NULL are one conversation.
    """
    rows = ordered_turns(turns)
    slim = rows.drop("text")
    firsts = slim.where("fault <> 'b'").groupBy("conv_id", "role", "digest").agg(F.min(F.struct("segment", "place")).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    keys = [F.col("r.conv_id").eqNullSafe(F.col("f.conv_id")), F.col("r.role") == F.col("f.role"), F.col("r.digest") == F.col("f.digest")]
    later = F.col("first").isNotNull() & (F.struct("r.segment", "r.place") > F.col("first")) & (F.col("fault") != "b")
    marked = slim.alias("r").join(firsts.alias("f"), keys, "left").select("r.conv_id", "turn", "segment", "place", F.left("r.role", F.lit(1)).alias("initial"), F.when(later, "d").otherwise(F.col("fault")).alias("fault"))

    # a segment has at most SEGMENT_TURNS turns, so this array doesn't grow; a conversation's holds two letters a turn
    packed = F.sort_array(F.collect_list(F.struct("place", F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("o").alias("initial"), "fault")))
    segments = marked.groupBy("conv_id", "segment").agg(packed.alias("turns")).select(
        "conv_id", F.struct("segment", F.array_join("turns.initial", "").alias("initials"), F.array_join("turns.fault", "").alias("faults")).alias("part")
    )
    whole = segments.groupBy("conv_id").agg(F.sort_array(F.collect_list("part")).alias("parts"))
    schema = T.StructType(list(whole.schema.fields)).add("cost", "long").add("repairs", T.DataType.fromDDL(REPAIRS))
    solved = written(whole.mapInArrow(_solve, schema), "repaired-conversations")
    return _report(slim, solved), _repaired(rows, solved)


REPAIRS = "array<struct<segment: bigint, initials: string, state: int, letters: string>>"


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("segment", pa.int64()), ("initials", pa.string()), ("state", pa.int32()), ("letters", pa.string())]))
    for batch in batches:
        costs, repairs = [], []
        for parts in batch.column(1).to_pylist():
            cost, chosen = join_segments([(p["initials"], p["faults"]) for p in parts])
            costs.append(cost)
            repairs.append([{"segment": p["segment"], "initials": p["initials"], "state": s, "letters": x} for p, (s, x) in zip(parts, chosen)])
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(costs, pa.int64()), pa.array(repairs, kind)], ["conv_id", "parts", "cost", "repairs"])


def _report(slim: DataFrame, solved: DataFrame) -> DataFrame:
    numbers = slim.groupBy("conv_id", "turn").agg(F.lit(1)).groupBy("conv_id")
    gaps = numbers.agg(F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).cast("long").alias("gaps")).select(F.col("conv_id").alias("of"), "gaps")
    initials, faults = F.array_join("parts.initials", ""), F.array_join("parts.faults", "")
    # neighbours are legal where su, ua or au starts; these can overlap, so the second letter is only looked at
    legal = F.regexp_count(initials, F.lit("s(?=u)|u(?=a)|a(?=u)"))
    whole = solved.select(
        "conv_id",
        *[F.regexp_count(faults, F.lit(name[0])).cast("long").alias(name) for name in ("blank", "duplicate", "truncated")],
        (F.length(initials) - 1 - legal).cast("long").alias("illegal"),
        "cost",
        F.array_join("repairs.letters", "").alias("audit"),
    )
    return whole.join(gaps, F.col("conv_id").eqNullSafe(F.col("of"))).select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")


def _repaired(rows: DataFrame, solved: DataFrame) -> DataFrame:
    """The turns that a repair keeps, renames and inserts; deleted ones are gone."""

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for conversation, segment, initials, state, letters in zip(*(c.to_pylist() for c in batch.columns)):
                source = 0
                for place, letter in enumerate(letters):
                    due = _due(state)
                    if letter != "D":
                        state = AFTER[state, initials[source] if letter == "K" else due]
                        role = None if letter == "K" else {"u": "user", "a": "assistant"}[due]
                        found.append((conversation, segment, place, None if letter == "I" else source, role))
                    source += letter != "I"
            columns = list(zip(*found)) if found else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [batch.column(0).type, pa.int64(), pa.int32(), pa.int32(), pa.string()])], ["conv_id", "segment", "place", "source", "new_role"])

    kind = solved.schema["conv_id"].dataType.simpleString()
    steps = solved.select("conv_id", F.inline("repairs")).mapInArrow(spell, f"conv_id {kind}, segment long, place int, source int, new_role string")
    texts = rows.select("segment", F.col("place").alias("source"), "role", "text")
    return steps.join(texts, ["segment", "source"], "left").select("conv_id", "segment", "place", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def text_digests(repaired: DataFrame) -> DataFrame:
    """(conv_id, repaired_sha256): digest of each conversation's turns, ``role:text`` joined by line feeds.

    A conversation's turns stream through one task in order; none is held as a whole.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, running = None, None
        for batch in batches:
            done = []
            for conversation, role, text in zip(batch.column(0), batch.column(3), batch.column(4)):
                if running is None or conversation != last:
                    if running is not None:
                        done.append((last.as_py(), running.hexdigest()))
                    last, running = conversation, hashlib.sha256()
                else:
                    running.update(b"\n")
                running.update(role.as_py().encode() + b":")
                running.update(text.as_buffer())
            yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], batch.column(0).type), pa.array([d[1] for d in done], pa.string())], ["conv_id", "repaired_sha256"])
        if running is not None:
            yield pa.RecordBatch.from_arrays([pa.array([last.as_py()], last.type), pa.array([running.hexdigest()], pa.string())], ["conv_id", "repaired_sha256"])

    kind = repaired.schema["conv_id"].dataType.simpleString()
    ordered = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "segment", "place")
    return ordered.mapInArrow(digest, f"conv_id {kind}, repaired_sha256 string")
