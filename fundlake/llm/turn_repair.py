"""Repairs conversations so that their turns alternate, with the fewest edits.

A repaired conversation has at most one system turn, at the start, and then pairs of a
user and an assistant turn. ``edits`` writes what it does to every turn, and ``audits``
sums that up. Both read a conversation's turns in order, one after the other.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# What an edit costs; a truncated turn that stays costs one more.
COSTS = {"K": 0, "R": 2, "D": 3, "I": 2}
ROLES = {"s": "system", "u": "user", "a": "assistant"}
# The role initials that may follow each one; "" is an empty conversation.
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
# A path this much dearer than the cheapest one can never win: any path can take over
# another's further edits for less.
HOPELESS = 8
MODULUS = (1 << 61) - 1
EDITS = "conv_id {}, step long, edit string, turn long, fault string, old_role string, role string, text string"
AUDITS = "conv_id {}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


class Path:
    """The last edit of a path, linked to the edits before it, which other paths share.

    ``before[k]`` is the edit 2**k places earlier and ``hash`` covers the whole path.
    """

    __slots__ = ("edit", "length", "hash", "before", "turn", "role")

    def __init__(self, parent: Path | None, edit: str, turn: tuple | None, role: str | None):
        self.edit, self.turn, self.role = edit, turn, role
        self.before: list[Path] = []
        self.length, self.hash = 0, 0
        if parent is not None:
            self.length = parent.length + 1
            self.hash = (parent.hash * 1_000_003 + ord(edit)) % MODULUS
            at, k = parent, 0
            while at is not None:
                self.before.append(at)
                at = at.before[k] if k < len(at.before) else None
                k += 1

    def up_to(self, length: int) -> Path:
        """The path's first ``length`` edits."""
        at = self
        while at.length > length:
            at = at.before[(at.length - length).bit_length() - 1]
        return at


def precedes(a: Path, b: Path) -> bool:
    """Whether the edits of ``a`` come before those of ``b`` in the alphabet; a prefix comes first.

    Equal hashes skip the common start. What they skip is then compared edit by edit, up
    to the part that both paths share, so that a collision of hashes decides nothing.
    """
    length = min(a.length, b.length)
    x, y = a.up_to(length), b.up_to(length)
    differ = None
    if x.hash != y.hash:
        for k in range(len(x.before) - 1, -1, -1):
            if k < min(len(x.before), len(y.before)) and x.before[k].hash != y.before[k].hash:
                x, y = x.before[k], y.before[k]
        differ = (x.edit, y.edit)
        x, y = x.before[0], y.before[0]
    while x is not y:
        if x.edit != y.edit:
            differ = (x.edit, y.edit)
        x, y = x.before[0], y.before[0]
    return differ[0] < differ[1] if differ else a.length < b.length


class Repair:
    """The cheapest paths through the turns so far, one for each role that the last turn may have."""

    def __init__(self) -> None:
        self.root = Path(None, "", None, None)
        self.best = self._with_inserts({"": (0, self.root)})
        self.check_at = 256

    @staticmethod
    def _offer(best: dict, state: str, cost: int, parent: Path, edit: str, turn: tuple | None, role: str | None) -> None:
        known = best.get(state)
        if known is None or cost <= known[0]:
            path = Path(parent, edit, turn, role)
            if known is None or cost < known[0] or precedes(path, known[1]):
                best[state] = (cost, path)

    def _with_inserts(self, best: dict) -> dict:
        for state, after in (("", "u"), ("s", "u"), ("a", "u"), ("u", "a")):
            if state in best:
                cost, path = best[state]
                self._offer(best, after, cost + COSTS["I"], path, "I", None, ROLES[after])
        limit = min(cost for cost, _ in best.values()) + HOPELESS
        return {state: found for state, found in best.items() if found[0] <= limit}

    def add(self, turn: tuple) -> Iterator[Path]:
        """Takes the next turn, ``(turn, role, text, fault)``; gives edits that are settled by now."""
        _, role, _, fault = turn
        best: dict = {}
        for state, (cost, path) in self.best.items():
            self._offer(best, state, cost + COSTS["D"], path, "D", turn, None)
            if fault not in ("blank", "duplicate"):
                for initial in NEXT[state]:
                    stays = cost + (fault == "truncated")
                    if role[:1] == initial:
                        self._offer(best, initial, stays, path, "K", turn, role)
                    elif initial != "s":
                        self._offer(best, initial, stays + COSTS["R"], path, "R", turn, ROLES[initial])
        self.best = self._with_inserts(best)
        ends = [path for _, path in self.best.values()]
        if min(path.length for path in ends) - self.root.length >= self.check_at:
            ends = [path.up_to(min(p.length for p in ends)) for path in ends]
            while any(path is not ends[0] for path in ends):
                ends = [path.before[0] for path in ends]
            yield from self._settle(ends[0])
            self.check_at = max(256, 2 * (max(path.length for _, path in self.best.values()) - self.root.length))

    def _settle(self, end: Path) -> list[Path]:
        """The edits up to ``end``, which all paths share, released from memory."""
        settled = []
        at = end
        while at is not self.root:
            settled.append(at)
            at = at.before[0]
        for path in settled:
            path.before = []
        self.root = end
        return settled[::-1]

    def finish(self) -> list[Path]:
        """The remaining edits of the cheapest whole path; of equal costs, the first in the alphabet."""
        ends = [self.best[state] for state in ("", "a") if state in self.best]
        cost = min(cost for cost, _ in ends)
        first, *others = [path for c, path in ends if c == cost]
        return self._settle(others[0] if others and precedes(others[0], first) else first)


def edits(turns: DataFrame) -> DataFrame:
    """One row for each edit: keep (K), give another role (R), delete (D) or insert (I) a turn.

    ``turns`` has ``conv_id, turn, role, text``; other columns, and turns without a
    ``conv_id``, are ignored. Turns count in
    the order of ``turn``, nulls first, and equal ones by role and text. A null role or text
    counts as a space. A turn's first fault is ``blank`` (no word), ``duplicate`` (role and
    text seen earlier) or ``truncated`` (the last character other than white space is not
    one of ``.!?``). Blank and duplicate turns go. The edits cost the least that gives a
    valid conversation, and of equal ones the first in the alphabet are taken. Deleted
    turns have a null ``role`` and ``text``, inserted ones a null ``turn``.

    One task reads a conversation from start to end. It holds the turns on which edits are
    still open, mostly a few, and 16 bytes for each different turn.
    """
    space = F.lit(" ")
    text, ends = F.coalesce("text", space), r"[^\x20\x09-\x0D][\x20\x09-\x0D]*\z"
    last = F.substring(F.regexp_extract(text, ends, 0), 1, 1)
    ready = turns.where("conv_id IS NOT NULL").select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", space).alias("role"), text.alias("text"), last.alias("last"))
    ordered = ready.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    schema = EDITS.format(turns.schema["conv_id"].dataType.simpleString())
    names = [field.split()[0] for field in EDITS.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, repair, seen, step, rows = None, None, set(), 0, []

        def write(paths: Iterator[Path]) -> None:
            nonlocal step
            for path in paths:
                turn, old_role, text, fault = path.turn or (None, None, "", None)
                rows.append((conversation, step, path.edit, turn, fault, old_role, path.role, None if path.edit == "D" else text))
                step += 1

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows), types)], names)

        for batch in batches:
            ids = batch.column("conv_id")
            types = [ids.type, pa.int64(), pa.string(), pa.int64(), *[pa.string()] * 4]
            for conv_id, turn, role, text, last in zip(*[batch.column(i).to_pylist() for i in range(5)]):
                if repair is None or conv_id != conversation:
                    if repair is not None:
                        write(repair.finish())
                    conversation, repair, seen, step = conv_id, Repair(), set(), 0
                key = hashlib.blake2b(f"{role}\0{text}".encode("utf-8", "surrogatepass"), digest_size=16).digest()
                fault = "blank" if not last else "duplicate" if key in seen else "truncated" if last not in ".!?" else None
                seen.add(key)
                write(repair.add((turn, role, text, fault)))
                if len(rows) >= 2000:
                    yield batch_of(rows)
                    rows = []
        if repair is not None:
            write(repair.finish())
        if rows:
            yield batch_of(rows)

    return ordered.mapInArrow(run, schema)


def audits(edited: DataFrame) -> DataFrame:
    """One row for each conversation of ``edits``: faults, cost, the edits as a string, and a digest.

    ``gaps`` counts the turn numbers missing between the first and the last one, and
    ``illegal`` the neighbouring turns whose roles may not follow each other. The digest is
    that of the repaired ``role:text`` lines. It reads the rows as ``edits`` gives them,
    each conversation's together and in order, and holds one letter for each edit.
    """
    schema = AUDITS.format(edited.schema["conv_id"].dataType.simpleString())
    names = [field.split()[0] for field in AUDITS.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, state, kind = [], None, None

        def close() -> None:
            turns = state["turns"]
            gaps = turns[1] - turns[0] + 1 - turns[2] if turns else 0
            faults = state["faults"]
            rows.append((state["id"], gaps, faults["blank"], faults["duplicate"], faults["truncated"], state["illegal"], state["cost"], "".join(state["audit"]), state["digest"].hexdigest()))

        for batch in batches:
            kind = batch.column("conv_id").type
            for conv_id, step, edit, turn, fault, old_role, role, text in zip(*[c.to_pylist() for c in batch.columns]):
                if step == 0:
                    if state:
                        close()
                    state = {"id": conv_id, "turns": None, "faults": dict.fromkeys(("blank", "duplicate", "truncated"), 0), "illegal": 0, "cost": 0, "audit": [], "digest": hashlib.sha256(), "last": None, "lines": 0}
                state["audit"].append(edit)
                state["cost"] += COSTS[edit] + (fault == "truncated" and edit != "D")
                if edit != "I":
                    if turn is not None:
                        first, last, different = state["turns"] or (turn, None, 0)
                        state["turns"] = (first, turn, different + (turn != last))
                    if fault:
                        state["faults"][fault] += 1
                    pair = None if state["last"] is None else state["last"] + old_role[:1]
                    state["illegal"] += pair is not None and pair not in ("su", "ua", "au")
                    state["last"] = old_role[:1]
                if edit != "D":
                    state["digest"].update(("\n" * (state["lines"] > 0) + f"{role}:{text}").encode("utf-8", "surrogatepass"))
                    state["lines"] += 1
        if state:
            close()
        if rows:
            types = [kind, *[pa.int64()] * 6, pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return edited.mapInArrow(run, schema)


def with_empty(audited: DataFrame, conversations: DataFrame) -> DataFrame:
    """Adds a row for each ``conv_id`` of ``conversations`` that has no turns: no faults, no edits."""
    zeros = {name: 0 for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")}
    known = conversations.where("conv_id IS NOT NULL").select("conv_id").distinct().join(audited, "conv_id", "left")
    return known.na.fill(zeros | {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()})
