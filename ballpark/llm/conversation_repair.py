"""Cheapest repair of conversations, with an audit of every edit.

A repaired conversation has an optional system turn and then pairs of a user and an
assistant turn. Keeping a turn costs nothing, giving it another role 1, deleting it 2 and
inserting an empty one 5; a turn that breaks off costs 5 more unless it is deleted. Blank
and repeated turns must go. Of equally cheap repairs, that with the first audit in ASCII
order is taken, the audit being the initials of its edits.

A conversation is read turn by turn. For each role that may stand last, the cheapest edits
so far are kept as a chain of nodes, which share what they have in common. Two chains of
equal cost are compared at their longest common prefix, found through ancestors at powers
of two and rolling hashes; equal hashes are checked letter by letter. Edits that all chains
share leave memory early, so that long conversations stream through their task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
KEEP, REROLE, DELETE, INSERT, BROKEN_OFF = 0, 1, 2, 5, 5
#: Initials after which a user turn may follow; "" stands for the start.
BEFORE_USER = ("", "s", "a")
MODULUS, BASE = (1 << 61) - 1, 1_000_003
UNDECIDED = 4096

EDITS = ("conv_id long, step long, edit string, turn long, role string, text string, fault string, "
         "misplaced boolean")
AUDITS = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
          "audit string, repaired_sha256 string")


class Edit:
    """The last of a chain of edits: its letter, new role and row (None if inserted)."""

    __slots__ = ("depth", "hash", "letter", "role", "row", "up")

    def __init__(self, before: Edit | None, letter: str = "", role: str = "", row: tuple | None = None):
        self.letter, self.role, self.row = letter, role, row
        if before is None:
            self.depth, self.hash, self.up = 0, 0, ()
            return
        self.depth = before.depth + 1
        self.hash = (before.hash * BASE + ord(letter)) % MODULUS
        up = [before]
        while len(up[-1].up) >= len(up):
            up.append(up[-1].up[len(up) - 1])
        self.up = tuple(up)

    def ancestor(self, depth: int) -> Edit:
        node = self
        while node.depth > depth:
            node = node.up[(node.depth - depth).bit_length() - 1]
        return node


def unshared(one: Edit, two: Edit) -> tuple[str, str]:
    """The letters of two chains of equal length after the last node that they share."""
    a, b = [], []
    while one is not two:
        a.append(one.letter)
        b.append(two.letter)
        one, two = one.up[0], two.up[0]
    return "".join(reversed(a)), "".join(reversed(b))


def precedes(one: Edit, two: Edit) -> bool:
    """Whether the audit of ``one`` comes before that of ``two`` in ASCII order."""
    length = min(one.depth, two.depth)
    a, b = one.ancestor(length), two.ancestor(length)
    if a.hash != b.hash:
        for k in reversed(range(len(a.up))):
            if k < len(a.up) and a.up[k].hash != b.up[k].hash:
                a, b = a.up[k], b.up[k]
        first = a.letter < b.letter
        a, b = a.up[0], b.up[0]
    else:
        first = one.depth < two.depth
    same, other = unshared(a, b)
    return first if same == other else same < other


def _offer(best: dict, state: str, cost: int, before: Edit, letter: str, role: str, row: tuple | None) -> bool:
    """Take this chain for ``state`` if it is cheaper, or as cheap with an earlier audit."""
    held = best.get(state)
    if held and held[0] < cost:
        return False
    edit = Edit(before, letter, role, row)
    if held and held[0] == cost and not precedes(edit, held[1]):
        return False
    best[state] = cost, edit
    return True


def _with_inserts(best: dict) -> dict:
    """``best`` with what inserted turns reach."""
    changed = True
    while changed:
        changed = False
        for state, (cost, edit) in list(best.items()):
            if state == "u":
                changed |= _offer(best, "a", cost + INSERT, edit, "I", "assistant", None)
            else:
                changed |= _offer(best, "u", cost + INSERT, edit, "I", "user", None)
    return best


def _after(best: dict, row: tuple) -> dict:
    """The cheapest chains once ``row`` (turn, role, text, fault, misplaced) is dealt with."""
    new, initial, fault = {}, row[1][:1], row[3]
    for state, (cost, edit) in best.items():
        _offer(new, state, cost + DELETE, edit, "D", row[1], row)
        if fault in ("blank", "duplicate"):
            continue
        more = cost + (BROKEN_OFF if fault else 0)
        if initial == "s" and state == "":
            _offer(new, "s", more + KEEP, edit, "K", row[1], row)
        expected, role = ("a", "assistant") if state == "u" else ("u", "user")
        if initial == expected:
            _offer(new, expected, more + KEEP, edit, "K", row[1], row)
        else:
            _offer(new, expected, more + REROLE, edit, "R", role, row)
    return _with_inserts(new)


def _chain(edit: Edit, above: int = 0) -> list[Edit]:
    out = []
    while edit.depth > above:
        out.append(edit)
        edit = edit.up[0]
    return out[::-1]


def _decided(best: dict) -> tuple[list[Edit], dict]:
    """The edits that all chains share, and the chains without them."""
    chains = {state: _chain(edit) for state, (_, edit) in best.items()}
    shared = 0
    for edits in zip(*chains.values()):
        if any(edit is not edits[0] for edit in edits):
            break
        shared += 1
    if not shared:
        return [], best
    common, root, new = next(iter(chains.values()))[:shared], Edit(None), {}
    rest = {}
    for state, edits in chains.items():
        at = root
        for edit in edits[shared:]:
            if edit not in new:
                new[edit] = Edit(at, edit.letter, edit.role, edit.row)
            at = new[edit]
        rest[state] = best[state][0], at
    return common, rest


def repairs(rows: Iterator[tuple]) -> Iterator[tuple]:
    """The edits of conversations whose rows (conv_id, turn, role, text) come in order."""
    def out(edits: list[Edit]) -> Iterator[tuple]:
        nonlocal step
        for edit in edits:
            step += 1
            turn, _, text, fault, misplaced = edit.row or (None, "", "", None, False)
            yield now, step, edit.letter, turn, edit.role, text, fault, misplaced

    def last() -> list[Edit]:
        (cost, edit), *others = [best[state] for state in ("", "a") if state in best]
        for other_cost, other in others:
            if other_cost < cost or other_cost == cost and precedes(other, edit):
                edit = other
        return _chain(edit)

    now, best, step = None, None, 0
    for conv_id, turn, role, text in rows:
        if best is None or conv_id != now:
            if best is not None:
                yield from out(last())
            now, step, best = conv_id, 0, _with_inserts({"": (0, Edit(None))})
            seen, before, undecided, limit = set(), None, 0, UNDECIDED
        key = hashlib.blake2b(f"{len(role)}:{role}{text}".encode("utf-8", "surrogatepass"), digest_size=16).digest()
        ending = text.rstrip(WHITE_SPACE)[-1:]
        fault = ("blank" if not ending else "duplicate" if key in seen else
                 None if ending in ".!?" else "truncated")
        seen.add(key)
        misplaced = before is not None and before + role[:1] not in ("su", "ua", "au")
        before = role[:1]
        best = _after(best, (turn, role, text, fault, misplaced))
        undecided += 1
        if undecided >= limit:
            done, best = _decided(best)
            yield from out(done)
            undecided = max(edit.depth for _, edit in best.values())
            limit = max(UNDECIDED, 2 * undecided)
    if best is not None:
        yield from out(last())


def audits(edits: Iterator[tuple]) -> Iterator[tuple]:
    """One row for each conversation from its edits, which come in order."""
    def row() -> tuple:
        gaps = last - first + 1 - turns if turns else 0
        return (now, gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, cost,
                "".join(letters), digest.hexdigest())

    now, letters = None, None
    for conv_id, _, edit, turn, role, text, fault, misplaced in edits:
        if letters is None or conv_id != now:
            if letters is not None:
                yield row()
            now, letters, digest, kept = conv_id, [], hashlib.sha256(), 0
            first, last, turns, illegal, cost = None, None, 0, 0, 0
            faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        letters.append(edit)
        cost += {"K": KEEP, "R": REROLE, "D": DELETE, "I": INSERT}[edit]
        illegal += misplaced
        if fault:
            faults[fault] += 1
            cost += BROKEN_OFF if fault == "truncated" and edit != "D" else 0
        if turn is not None and turn != last:
            first, last, turns = turn if first is None else first, turn, turns + 1
        if edit != "D":
            digest.update(f"{chr(10) if kept else ''}{role}:{text}".encode("utf-8", "surrogatepass"))
            kept += 1
    if letters is not None:
        yield row()


def _over_batches(fold, schema: str, names: list[str]):
    """``fold`` (rows to rows) as a function of Arrow batches."""
    kinds = {"long": pa.int64(), "string": pa.string(), "boolean": pa.bool_()}
    fields = [(name, kinds[kind]) for name, kind in (field.split() for field in schema.split(", "))]

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows, strict=True) if rows else [()] * len(fields)
        return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, (_, kind) in
                                           zip(columns, fields, strict=True)], [name for name, _ in fields])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for some in batches
                for row in zip(*(some.column(name).to_pylist() for name in names), strict=True))
        held = []
        for row in fold(rows):
            held.append(row)
            if len(held) == 4096:
                yield batch(held)
                held = []
        yield batch(held)

    return apply


def repaired(turns: DataFrame) -> DataFrame:
    """The edits that repair each conversation of ``turns`` (conv_id, turn, role, text), in order:
    conv_id, step from 1, edit (K keeps, R gives another role, D deletes, I inserts), turn, the role
    it ends with, text, its fault (blank, duplicate, truncated or none) and whether its role can't
    follow the one before.

    Turns are taken by number, null first, then by role and text. A null role or text counts as one
    space, rows without a conv_id form one conversation, and other columns are ignored. The rows of
    a conversation stay together and in order, as the audit needs them."""
    cells = [F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
             F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text")]
    ordered = turns.select(*cells).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(_over_batches(repairs, EDITS, ["conv_id", "turn", "role", "text"]), EDITS)


def audited(turns: DataFrame) -> DataFrame:
    """One row for each conversation: conv_id, gaps (numbers missing between its first and last
    turn), the rows of each fault, illegal (turns whose role can't follow the one before), the cost
    and audit of the cheapest repair, and the SHA-256 of the repaired turns as lines of role:text."""
    names = [field.split()[0] for field in EDITS.split(", ")]
    return repaired(turns).mapInArrow(_over_batches(audits, AUDITS, names), AUDITS)
