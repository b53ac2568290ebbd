"""All turns here are made up for the tests."""

import hashlib
import itertools
import random
import re
from collections import defaultdict

from kiln.llm import conversations

SOUND = re.compile("(s?(ua)+)?")


def brute_force(initials, faults, most=2):
    """The least (cost, letters) over all edits with up to ``most`` insertions."""
    n, found = len(initials), []
    for letters in itertools.product("DKR", repeat=n):
        if any(f in "bd" and x != "D" for x, f in zip(letters, faults)):
            continue
        for inserts in range(most + 1):
            for gaps in itertools.combinations_with_replacement(range(n + 1), inserts):
                steps = "".join("I" * gaps.count(i) + (letters[i] if i < n else "") for i in range(n + 1))
                roles, source, cost = "", 0, 0
                for x in steps:
                    fault = faults[source] if x != "I" else " "
                    cost += {"K": 0, "R": 1, "D": 2, "I": 5}[x] + 5 * (x in "KR" and fault == "t")
                    if x == "K":
                        roles += initials[source]
                    elif x != "D":
                        roles += "?"  # the role that fits
                    source += x != "I"
                fits = any(SOUND.fullmatch("".join(r if c == "?" else c for r, c in zip(p, roles))) for p in ("ua" * n + "uaua", "sua" + "ua" * n + "ua") if all(c != "?" or r != "s" for r, c in zip(p, roles)))
                if fits:
                    found.append((cost, steps))
    return min(found)


def test_search_finds_the_cheapest_and_first_repair():
    rng = random.Random(5)
    for _ in range(150):
        n = rng.randint(0, 5)
        initials = "".join(rng.choice("suuaaao") for _ in range(n))
        faults = "".join(rng.choice("    bdt") for _ in range(n))
        want = brute_force(initials, faults)
        for size in (1, 2, 9):
            cut = [(initials[i : i + size], faults[i : i + size]) for i in range(0, n, size)]
            cost, chosen = conversations.join_segments(cut)
            assert (cost, "".join(x for _, x in chosen)) == want


def test_long_damaged_conversation_is_solved_quickly():
    rng = random.Random(1)
    initials = "s" + "".join(rng.choice("uuuuuaaaaas") for _ in range(20_000))
    faults = "".join(rng.choice("        bdt") for _ in initials)
    cost, chosen = conversations.join_segments([(initials[i : i + 256], faults[i : i + 256]) for i in range(0, len(initials), 256)])
    assert len("".join(x for _, x in chosen).replace("I", "")) == len(initials) and cost > 0


def plain(rows):
    """Report and digest of one conversation by a plain reading of the rules."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    seen, faults = set(), ""
    for _, role, text in rows:
        body = text.strip(conversations.BLANKS)
        faults += "b" if not body else "d" if (role, text) in seen else " " if body[-1] in ".!?" else "t"
        seen.add((role, text))
    initials = "".join(r[1][0] if r[1][:1] in tuple("sua") else "o" for r in rows)
    cost, audit = brute_force(initials, faults)
    turns = {r[0] for r in rows if r[0] is not None}
    out, source = [], 0
    for x in audit:
        due = "assistant" if out and out[-1][0] == "user" else "user"
        if x != "D":
            out.append((due, "") if x == "I" else (rows[source][1] if x == "K" else due, rows[source][2]))
        source += x != "I"
    text = "\n".join(f"{r}:{t}" for r, t in out)
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    return gaps, faults.count("b"), faults.count("d"), faults.count("t"), illegal, cost, audit, hashlib.sha256(text.encode()).hexdigest()


def test_repair_matches_a_plain_reading(spark, monkeypatch):
    monkeypatch.setattr(conversations, "SEGMENT_TURNS", 2)
    rng = random.Random(8)
    texts = ["Hello there.", "hm", "", " \t\n", "Why?", "Ünd dann!", "cut off", None, "x" * 100_000 + "."]
    rows = [
        (rng.randint(0, 70), rng.choice([None, 0, 1, 2, 3, 4, 9]), rng.choice(["user", "assistant", "assistant", "user", "system", "tool", None]), rng.choice(texts), "more")
        for _ in range(190)
    ] + [(None, 1, "user", "No id.", "more")]
    groups = defaultdict(list)
    for conversation, turn, role, text, _ in rows:
        groups[conversation].append((turn, role or " ", " " if text is None else text))
    groups = {k: v for k, v in groups.items() if len(v) <= 4}
    rows = [r for r in rows if r[0] in groups]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, segment string")
    report, repaired = conversations.repair(turns)
    digests = {r.conv_id: r.repaired_sha256 for r in conversations.text_digests(repaired).collect()}
    found = {r.conv_id: (*r[1:], digests.get(r.conv_id, hashlib.sha256().hexdigest())) for r in report.collect()}
    assert found == {k: plain(v) for k, v in groups.items()}


def test_no_turns(spark):
    report, repaired = conversations.repair(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert report.collect() == [] and repaired.collect() == [] and conversations.text_digests(repaired).collect() == []
