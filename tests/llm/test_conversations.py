"""Repair of conversation structure: cheapest edits against exhaustive search, faults on invented turns."""

import hashlib
import heapq
import random
import re

from churnwise.llm.conversations import cheapest_edits, repair_reports, repair_turns

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def searched(turns: str) -> tuple[int, str, str]:
    """Cost, audit and resulting roles by trying all edits, the cheapest and then least audits first."""
    heap = [(0, "", 0, "")]
    while True:
        cost, audit, i, roles = heapq.heappop(heap)
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, roles
        if roles and not re.fullmatch("s?(ua)*u?", roles) or len(roles) > 2 * len(turns) + 3:
            continue
        edits = [("I", 2, 0, r) for r in "ua"]
        if i < len(turns):
            role = turns[i].lower()
            edits.append(("D", 3, 1, ""))
            if role != "-":
                short = turns[i] != role
                edits += [("K", short, 1, role), ("R", 2 + short, 1, "u"), ("R", 2 + short, 1, "a")]
        for letter, price, step, role in edits:
            heapq.heappush(heap, (cost + price, audit + letter, i + step, roles + role))


def resulting(turns: str, audit: str, roles: list) -> str:
    out, given = "", iter(turns)
    for edit, role in zip(audit, roles, strict=True):
        turn = next(given) if edit != "I" else ""
        out += "" if edit == "D" else (role or turn.lower())[0]
    return out


def test_edits_equal_exhaustive_search():
    draw = random.Random(5)
    cases = ["", "s", "ss", "x", "U", "-", "uu", "uuuuu", "aaaa", "sUaua"]
    cases += ["".join(draw.choices("suaxSUAX-", [1, 6, 6, 1, 1, 2, 2, 1, 2], k=draw.randint(1, 6))) for _ in range(300)]
    for turns in cases:
        cost, audit, roles = cheapest_edits(turns)
        assert (cost, audit, resulting(turns, audit, roles)) == searched(turns), turns


def test_very_long_conversation():
    cost, audit, _ = cheapest_edits("u" * 200_001)
    assert cost == 200_002 and len(audit) == 200_002


def reports(spark, rows, named=None):
    conversations = spark.createDataFrame([(n,) for n in named], "conv_id bigint") if named else None
    found = repair_reports(spark.createDataFrame(rows, SCHEMA), conversations).collect()
    assert len({r.conv_id for r in found}) == len(found)
    return {r.conv_id: tuple(r)[1:] for r in found}


def digest(*lines):
    return hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_faults_of_invented_turns(spark):
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi!"),
        (2, 0, "user", "One."), (2, 0, "user", "One."), (2, 3, "assistant", " \t\n"), (2, 5, "assistant", "cut off"),
        (3, None, None, None), (3, None, "tool", "Done."),
        (4, 7, "user", "Why?"), (4, 9, "user", "So?"),
    ]
    assert reports(spark, rows, named=[1, 5, 5]) == {
        1: (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be brief.", "user:Hello?", "assistant:Hi!")),
        2: (3, 1, 1, 1, 2, 7, "KDDK", digest("user:One.", "assistant:cut off")),
        3: (0, 1, 0, 0, 1, 6, "DD", digest("")),
        4: (1, 0, 0, 0, 1, 2, "KR", digest("user:Why?", "assistant:So?")),
        5: (0, 0, 0, 0, 0, 0, "", digest("")),
    }


def test_repaired_turns_keep_their_texts(spark):
    turns = spark.createDataFrame([(1, 0, "assistant", "Hi!", 3), (2, 0, "user", "A" * 300_000 + ".", 4)], SCHEMA + ", edit int")
    found = [tuple(r) for r in repair_turns(turns).orderBy("conv_id").select("conv_id", "edit", "role", "text").collect()]
    assert found == [(1, "I", "user", ""), (1, "K", "assistant", "Hi!"), (2, "K", "user", "A" * 300_000 + "."), (2, "I", "assistant", "")]
    assert repair_reports(turns.limit(0)).count() == 0


def test_one_conversation_may_hold_most_turns(spark):
    rows = [(1, i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(12_000)] + [(c, 0, "user", "Same.") for c in range(2, 40)]
    found = reports(spark, rows)
    assert found[1] == (0, 0, 0, 0, 0, 0, "K" * 12_000, digest(*(f"{r}:{x}" for _, _, r, x in rows[:12_000])))
    assert {v[-2] for c, v in found.items() if c > 1} == {"KI"}
