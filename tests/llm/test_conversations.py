"""Repaired conversations against an exhaustive search over all edits. All turns are made up."""

import hashlib
import itertools
import random
import re

import pytest

from loomkit.llm import conversations as C

SCHEMA = "conv_id long, turn long, role string, text string, step string"
TEXTS = ["", " \t", "Yes.", "Well", "Why? \n", None]
WELL_FORMED = re.compile("(s?(ua)+)?")


def faults(rows):
    found, seen = [], set()
    for _, role, text in rows:
        said = (text or "").strip(" \t\n\x0b\f\r")
        found.append("blank" if not said else "duplicate" if (role, text) in seen
                     else None if said[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return found


def apply(rows, found, edits):
    """Cost and result of edits ("" to "II", then D, K or R, for each row, then
    "" to "II"), or None where they do not lead to a well-formed conversation."""
    cost, turns, rows = 0, [], iter(zip(rows, found))
    for edit in "".join(edits):
        follows = "assistant" if turns and turns[-1][0][:1] == "u" else "user"
        if edit == "I":
            cost += 5
            turns.append((follows, ""))
            continue
        (_, role, text), fault = next(rows)
        if edit == "D":
            cost += 2
        elif fault in ("blank", "duplicate"):
            return None
        else:
            cost += (edit == "R") + 5 * (fault == "truncated")
            turns.append((role or " " if edit == "K" else follows, text))
    return (cost, turns) if WELL_FORMED.fullmatch("".join(r[0] for r, _ in turns)) else None


def cheapest(rows):
    found, best = faults(rows), None
    each = ["".join(e) for e in itertools.product(["", "I", "II"], "DKR")]
    for edits in itertools.product(*[each] * len(rows), ["", "I", "II"]):
        result = apply(rows, found, edits)
        if result and (best is None or (result[0], "".join(edits)) < best[:2]):
            best = (result[0], "".join(edits), result[1])
    return best


@pytest.fixture(scope="module")
def conversations():
    rng = random.Random(5)
    made = {None: [(1, "user", "Hi."), (2, "assistant", "Hi.")], 1: [(None, None, "Who?")]}
    for i in range(2, 60):
        rows = [(rng.choice([None, 0, 1, 2, 5]), rng.choice(["system", "user", "assistant", "tool", None]),
                 rng.choice(TEXTS)) for _ in range(rng.randint(1, 4))]
        made[i] = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "", r[2] or ""))
    return made


def test_edits_are_the_cheapest(spark, conversations):
    rows = [(c, *r, "clash") for c, rs in conversations.items() for r in rs]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, SCHEMA)
    audits = {r.conv_id: r for r in C.audit_conversations(turns).collect()}
    assert audits.keys() == conversations.keys()
    repaired = {}
    for r in sorted(C.repair_conversations(turns).collect(), key=lambda r: r.step):
        if r.edit != "delete":
            repaired.setdefault(r.conv_id, []).append((r.role, r.text))
    for c, rs in conversations.items():
        cost, audit, result = cheapest(rs)
        assert (audits[c].cost, audits[c].audit) == (cost, audit), rs
        assert repaired.get(c, []) == result
        lines = "\n".join(f"{role}:{text}" for role, text in result)
        assert audits[c].repaired_sha256 == hashlib.sha256(lines.encode()).hexdigest()
        numbers = {t for t, _, _ in rs if t is not None}
        assert audits[c].gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        for fault in ("blank", "duplicate", "truncated"):
            assert audits[c][fault] == faults(rs).count(fault)
        initials = [(r or " ")[0] for _, r, _ in rs]
        assert audits[c].illegal == sum(a + b not in ("su", "ua", "au")
                                        for a, b in zip(initials, initials[1:]))


def test_state_is_carried_across_batches(spark):
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    rows = [(7, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.", None) for i in range(1001)]
    rows.append((8, 0, "user", "long " * 400_000 + "end.", None))
    spark.conf.set(size, "10")
    try:
        found = {r.conv_id: r for r in C.audit_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    finally:
        spark.conf.set(size, before)
    # One user turn too many: deleting the first one's answer would cost more.
    assert (found[7].cost, len(found[7].audit), found[7].illegal) == (2, 1001, 0)
    assert (found[8].cost, found[8].audit) == (2, "D")


def test_no_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert C.audit_conversations(none).count() == C.repair_conversations(none).count() == 0
