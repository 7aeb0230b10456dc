import hashlib
import itertools
import random
import re
from collections import defaultdict

import pytest

from tickflow.llm.conversations import align, block_audits, join_blocks, repair_report, repaired_order

SCHEMA = "conv_id long, turn long, role string, text string"
SOUND = re.compile("(s?(ua)+)?")


def cheapest(turns: str):
    """Brute force: try every audit with up to three insertions between turns."""
    best = None
    for edits in itertools.product("KRD", repeat=len(turns)):
        for inserts in itertools.product(range(4), repeat=len(turns) + 1):
            cost, state, audit, sound = 0, "", "", True
            for i in range(len(turns) + 1):
                for _ in range(inserts[i]):
                    state, cost, audit = state + ("a" if state[-1:] == "u" else "u"), cost + 3, audit + "I"
                if i == len(turns):
                    break
                turn, edit = turns[i], edits[i]
                audit += edit
                if edit == "D":
                    cost += 4
                    continue
                sound &= turn != "d"
                cost += 3 * turn.isupper() + 3 * (edit == "R")
                state += turn.lower() if edit == "K" else "a" if state[-1:] == "u" else "u"
            if sound and SOUND.fullmatch(state) and (best is None or (cost, audit) < best):
                best = cost, audit
    return best


@pytest.mark.parametrize("size", [1, 2, 3])
def test_audits_equal_brute_force(size):
    for turns in itertools.product("suaxdUAS" if size < 3 else "suadU", repeat=size):
        turns = "".join(turns)
        assert join_blocks([block_audits(turns, True, True)]) == cheapest(turns), turns


def test_blocks_give_the_audit_of_the_whole():
    rng = random.Random(3)
    for _ in range(150):
        turns = "".join(rng.choice("suauauaUAdx") for _ in range(rng.randint(4, 14)))
        whole = join_blocks([block_audits(turns, True, True)])
        cuts = [turns[i : i + 3] for i in range(0, len(turns), 3)]
        assert join_blocks([block_audits(t, i == 0, i == len(cuts) - 1) for i, t in enumerate(cuts)]) == whole, turns


def test_limits_do_not_change_an_alignment():
    rng = random.Random(4)
    for _ in range(200):
        turns = "".join(rng.choice("suauaUAd") for _ in range(rng.randint(1, 9)))
        target = "ua" * rng.randint(0, 4)
        free = align(turns, target, True, 10_000)
        assert align(turns, target, True, free[0]) == free and align(turns, target, True, free[0] - 1) is None


def described(rows):
    """The report of one conversation in plain Python, its audit taken as given."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1], hashlib.sha256(r[2].encode()).hexdigest()))
    seen, codes, counts = set(), "", defaultdict(int)
    for _, role, text in rows:
        bare = text.rstrip(" \t\n\v\f\r")
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else None
        seen.add((role, text))
        counts[fault] += 1
        code = role[:1] if role[:1] in ("s", "u", "a") else "x"
        codes += "d" if fault in ("blank", "duplicate") else code.upper() if fault else code
    numbers = [r[0] for r in rows if r[0] is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    cost, audit = join_blocks([block_audits(codes, True, True)])
    lines = [f"{role or rows[p - 1][1]}:{rows[p - 1][2] if p else ''}" for p, role in repaired_order(codes, audit)]
    digest = hashlib.sha256("\n".join(lines).encode()).hexdigest()
    return gaps, counts["blank"], counts["duplicate"], counts["truncated"], illegal, cost, audit, digest


def test_reports_of_made_up_conversations(spark):
    rng = random.Random(5)
    talks = {0: [(None, "", "")], 1: [(3, "tool", "Ünd?"), (3, "user", " \n")]}
    for conv in range(2, 40):
        talks[conv] = [
            (rng.choice([t, t, t, None, t + 1]), rng.choice(["user", "assistant", "system", "User"]), rng.choice(["Hi.", "Why?\n", "so", " ", "It is!"]))
            for t in range(rng.randint(1, 8))
        ]
    rows = [(c, *t) for c, talk in talks.items() for t in talk]
    turns = spark.createDataFrame(rows, SCHEMA)
    ids = spark.range(42).withColumnRenamed("id", "conv_id")
    for block in (64, 2):
        got = {r[0]: tuple(r[1:]) for r in repair_report(turns, ids, block=block).collect()}
        assert {c: got[c] for c in talks} == {c: described(t) for c, t in talks.items()}
        assert got[41] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())


def test_empty_tables_and_a_long_conversation(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert repair_report(none, none).count() == 0
    long = [(1, t, "assistant" if t % 2 else "user", f"Turn {t}.") for t in range(1000) if t % 50]
    row = repair_report(spark.createDataFrame(long, SCHEMA), spark.createDataFrame(long, SCHEMA)).first()
    assert row["gaps"] == 19 and row["cost"] == 20 * 3 and row["illegal"] == 19
