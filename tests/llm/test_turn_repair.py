"""Conversation repair against a search over all edits. All turns are made up for the tests."""

import hashlib
import itertools
import random
import re

from pyspark.sql import functions as F

from fundlake.llm import turn_repair
from fundlake.llm.turn_repair import Path, Repair, precedes

ROLES = {"s": "system", "u": "user", "a": "assistant"}
VALID = re.compile(r"(s?(ua)+)?")


def every_repair(turns):
    """Cost, edits and repaired turns of every valid way to edit ``(role, text, fault)`` rows."""
    options = [[("I", 2, r, "") for r in ("user", "assistant")]]
    per_turn = []
    for role, text, fault in turns:
        ways = [("D", 3, None, None)]
        if fault in (None, "truncated"):
            late = fault is not None
            ways += [("K", late, role, text), *[("R", 2 + late, r, text) for r in ("user", "assistant") if r != role]]
        per_turn.append(ways)
    inserts = [(), *[(i,) for i in options[0]], *itertools.product(options[0], repeat=2)]
    gaps = itertools.product(inserts, repeat=len(turns) + 1)
    for gap in gaps:
        for ways in itertools.product(*per_turn):
            edits = [*gap[0], *[e for way, more in zip(ways, gap[1:]) for e in (way, *more)]]
            kept = [(role, text) for _, _, role, text in edits if role is not None]
            if VALID.fullmatch("".join(role[0] for role, _ in kept)):
                yield sum(e[1] for e in edits), "".join(e[0] for e in edits), kept


def test_cheapest_edits_equal_a_full_search():
    draw = random.Random(3)
    for _ in range(25):
        turns = [(ROLES[draw.choice("suua")], str(i), draw.choice((None, None, "truncated", "blank"))) for i in range(draw.randrange(4))]
        repair = Repair()
        paths = [p for i, (role, text, fault) in enumerate(turns) for p in repair.add((i, role, text, fault))] + repair.finish()
        found = "".join(p.edit for p in paths), [(p.role, p.turn[2] if p.turn else "") for p in paths if p.edit != "D"]
        assert found == min(every_repair(turns), key=lambda r: r[:2])[1:]


def test_order_of_paths_survives_hash_collisions():
    draw = random.Random(5)
    paths = [Path(None, "", None, None)]
    for _ in range(300):
        paths.append(Path(draw.choice(paths[-40:]), draw.choice("DIKR"), None, None))

    def text(path):
        return text(path.before[0]) + path.edit if path.before else ""

    for collide in (False, True):
        if collide:
            for path in paths:
                path.hash = 0
        for a, b in (draw.sample(paths, 2) for _ in range(500)):
            assert precedes(a, b) == (text(a) < text(b))


def test_long_conversations_settle_as_they_are_read():
    repair, out, most = Repair(), [], 0
    for i in range(20_000):
        out += repair.add((i, "user" if i % 7 else "assistant", "x.", None))
        most = max(most, repair.best["a"][1].length - repair.root.length)
    out += repair.finish()
    assert most < 2000 and sum(p.edit != "I" for p in out) == 20_000
    assert VALID.fullmatch("".join(p.role[0] for p in out if p.role))


def test_audits_of_odd_rows(spark):
    rows = [
        (1, 0, "user", "Hi.", 9), (1, 3, "user", "Hi.", 9), (1, 3, "assistant", "cut off", 9), (1, None, "system", "Be kind.", 9),
        (2, 1, None, "What?", 9), (3, 1, "user", None, 9), (4, 5, "assistant", " \t", 9), (None, 1, "user", "Lost.", 9),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, step int")
    ids = spark.createDataFrame([(i,) for i in (1, 2, 3, 4, 5)], "conv_id long")
    found = {r.conv_id: tuple(r)[1:] for r in turn_repair.with_empty(turn_repair.audits(turn_repair.edits(turns)), ids).collect()}
    digest = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert found[1] == (2, 0, 1, 1, 0, 4, "KKKD", digest("system:Be kind.", "user:Hi.", "assistant:cut off"))
    assert found[2] == (0, 0, 0, 0, 0, 3, "D", digest())
    assert found[3] == found[4] == (0, 1, 0, 0, 0, 3, "D", digest())
    assert found[5] == (0, 0, 0, 0, 0, 0, "", digest())
    assert turn_repair.edits(turns.limit(0)).count() == 0
    kept = turn_repair.edits(turns).where("conv_id = 1 AND edit <> 'D'").orderBy("step").select(F.concat("role", F.lit(":"), "text")).collect()
    assert [r[0] for r in kept] == ["system:Be kind.", "user:Hi.", "assistant:cut off"]
