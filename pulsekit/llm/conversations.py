"""Repair of conversations: the cheapest edits that turn damaged turns into a well-formed exchange.

A conversation is well formed if it is empty, or if user and assistant alternate from a user to an
assistant, after at most one system turn. The possible edits span a lattice of turns passed and role
last seen. Two Dijkstra searches, one from each end, meet in it.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterable, Iterator
from heapq import heappop, heappush
from itertools import chain

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsekit.session import materialize

BLANKS = " \t\n\v\f\r"
ENDINGS = (".", "!", "?")
REROLE, DELETE, INSERT, UNFINISHED = 1, 2, 5, 5
# Role last seen: 0 none, 1 system, 2 user, 3 assistant. NEXT: who may speak then; DUE: who an edit lets speak.
NEXT = {0: {"s": 1, "u": 2}, 1: {"u": 2}, 2: {"a": 3}, 3: {"u": 2}}
DUE = {0: "user", 1: "user", 2: "assistant", 3: "user"}
ENDS = (0, 3)
# What the search knows of a turn: its role's initial (a capital if the text is cut off), or that it must go.
GONE, OTHER = "x", "o"
PIECE = 256
REPORT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _edits(code: str) -> list[tuple[int, str, int, int]]:
    """Ways to pass one turn: role before, edit, cost and role after."""
    out = [(state, "D", DELETE, state) for state in NEXT]
    if code != GONE:
        extra = UNFINISHED if code.isupper() else 0
        out += [(state, "K", extra, after[code.lower()]) for state, after in NEXT.items() if code.lower() in after]
        out += [(state, "R", REROLE + extra, NEXT[state][role[0]]) for state, role in DUE.items()]
    return out


def _by_end(edits: list[tuple[int, str, int, int]]) -> tuple[dict, dict]:
    """The edits that leave each state, and those that lead to it."""
    leaving, leading = {s: [] for s in NEXT}, {s: [] for s in NEXT}
    for before, edit, cost, after in edits:
        leaving[before].append((edit, cost, after))
        leading[after].append((edit, cost, before))
    return leaving, leading


PASSING = {code: _by_end(_edits(code)) for code in "suaoSUAOx"}
INSERTING = _by_end([(state, "I", INSERT, NEXT[state][role[0]]) for state, role in DUE.items()])


@functools.lru_cache(maxsize=1 << 16)
def cheapest_edits(codes: str, start: int, end: int) -> tuple[int, str] | None:
    """Cost and letters of the cheapest edits from one state to another; on ties the least string.

    Both searches settle a node with its cheapest and least string, since nodes of equal cost are taken
    in the order of the turns passed. They go on until no crossing of the best cost can be missing.
    """
    length = len(codes)
    settled: tuple[dict, dict] = ({}, {})
    heaps = [(0, 0, "", start)], [(0, 0, "", end)]

    def moves(side: int, place: int, state: int) -> Iterator[tuple[int, str, int, int]]:
        for edit, cost, other in INSERTING[side][state]:
            yield place, edit, cost, other
        if side == 0 and place < length:
            for edit, cost, other in PASSING[codes[place]][0][state]:
                yield place + 1, edit, cost, other
        if side == 1 and place:
            for edit, cost, other in PASSING[codes[place - 1]][1][state]:
                yield place - 1, edit, cost, other

    best = float("inf")
    while all(heaps) and heaps[0][0][0] + heaps[1][0][0] <= best:
        side = int(len(settled[1]) < len(settled[0]))
        cost, passed, letters, state = heappop(heaps[side])
        place = length - passed if side else passed
        if (place, state) in settled[side]:
            continue
        settled[side][place, state] = cost, letters
        for there, edit, price, other in moves(side, place, state):
            if (there, other) in settled[1 - side]:
                best = min(best, cost + price + settled[1 - side][there, other][0])
            if (there, other) not in settled[side]:
                heappush(heaps[side], (cost + price, passed + (there != place), edit + letters if side else letters + edit, other))

    crossings = (
        (cost + price + settled[1][there, other][0], letters + edit + settled[1][there, other][1])
        for (place, state), (cost, letters) in settled[0].items()
        for there, edit, price, other in moves(0, place, state)
        if (there, other) in settled[1]
    )
    return min(crossings, default=None)


class _Repair:
    """One conversation, read turn by turn. It keeps a digest and a letter per turn, never the texts.

    Turns are solved in pieces. Of all ways to reach a state, only the best can be part of the answer.
    """

    def __init__(self) -> None:
        self.ways: dict[int, tuple[int, str]] = {0: (0, "")}
        self.codes, self.seen, self.last = [], set(), None
        self.turns: tuple[int, int, int] | None = None
        self.previous_turn = None
        self.counts = dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0)

    def add(self, turn: int | None, role: str, text: str) -> None:
        if turn is not None and turn != self.previous_turn:
            low, _, different = self.turns or (turn, turn, 0)
            self.turns, self.previous_turn = (low, turn, different + 1), turn
        if self.last is not None and self.last + role[:1] not in ("su", "ua", "au"):
            self.counts["illegal"] += 1
        self.last = role[:1]

        said = text.rstrip(BLANKS)
        digest = xxhash.xxh3_128_digest(f"{len(role)}:{role}{text}".encode())
        fault = "blank" if not said else "duplicate" if digest in self.seen else "truncated" if not said.endswith(ENDINGS) else None
        self.seen.add(digest)
        if fault:
            self.counts[fault] += 1
        code = self.last if self.last and self.last in "sua" else OTHER
        self.codes.append(GONE if fault in ("blank", "duplicate") else code.upper() if fault else code)
        if len(self.codes) == PIECE:
            self._solve()

    def _solve(self) -> None:
        codes, self.codes = "".join(self.codes), []
        ways: dict[int, tuple[int, str]] = {}
        for start, (cost, letters) in self.ways.items():
            for end in NEXT:
                if found := cheapest_edits(codes, start, end):
                    way = cost + found[0], letters + found[1]
                    ways[end] = min(way, ways.get(end, way))
        self.ways = ways

    def report(self) -> tuple:
        if self.codes:
            self._solve()
        low, high, different = self.turns or (0, 0, 1)
        return high - low + 1 - different, *self.counts.values(), *min(self.ways[end] for end in ENDS if end in self.ways)


def _ordered(turns: DataFrame, audits: DataFrame | None = None) -> DataFrame:
    """The turns of each conversation one after the other, led by its audit if there are any."""
    filled = [F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")]
    rows = turns.where("conv_id is not null").select("conv_id", F.lit(1).alias("kind"), "turn", *filled)
    if audits is not None:
        rows = rows.union(audits.select("conv_id", F.lit(0), F.lit(None), F.lit(""), "audit"))
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "kind", "turn", "role", "text")


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def plan_repairs(turns: DataFrame) -> DataFrame:
    """Faults and cheapest edits of every conversation in ``turns`` (``conv_id, turn, role, text``).

    A turn's first fault counts: ``blank`` (white space only), ``duplicate`` (role and text occurred
    before) or ``truncated`` (the last visible character is none of ``.!?``). ``gaps`` counts missing turn
    numbers, ``illegal`` neighbours that may not follow each other. Keeping a turn costs 0, a new role 1,
    deleting 2 and an empty new turn 5; blank and duplicate turns must go, and a truncated one that stays
    costs 5 more. ``audit`` has the initials of the edits (Keep, Rerole, Delete, Insert) in order; of
    equally cheap ones the least string wins.

    Turns are taken by number, those without one first; equal numbers go by role and text. Null roles and
    texts are read as one space. Turns without ``conv_id`` are left out, other columns are ignored, and an
    empty table gives an empty result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in REPORT.split(", ")]
        conversation, repair, out = None, None, []

        def flush() -> pa.RecordBatch:
            columns = [pa.array(values, pa.int64()) for values in list(zip(*out))[:-1]]
            return pa.RecordBatch.from_arrays([*columns, pa.array([row[-1] for row in out])], names)

        for conv_id, _, turn, role, text in _rows(batches):
            if conv_id != conversation or repair is None:
                if repair:
                    out.append((conversation, *repair.report()))
                if len(out) == 1000:
                    yield flush()
                    out = []
                conversation, repair = conv_id, _Repair()
            repair.add(turn, role, text)
        if repair:
            out.append((conversation, *repair.report()))
            yield flush()

    return _ordered(turns).mapInArrow(run, REPORT)


def apply_repairs(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired turns ``conv_id, place, role, text``, by the ``audit`` of each conversation's plan.

    ``place`` counts from 0. The turns of a conversation come out together and in order, and stream
    through: no conversation is held in memory.
    """

    def repaired(rows: Iterator[tuple]) -> Iterator[tuple]:
        conversation, edits, state, place = None, iter(""), 0, 0
        for conv_id, kind, _, role, text in chain(rows, [(None, 0, None, "", "")]):
            for edit in edits:  # up to the edit of this turn or, before a new conversation, to the end
                if edit == "D":
                    break
                speaker = role if edit == "K" else DUE[state]
                yield conversation, place, speaker, "" if edit == "I" else text
                state, place = NEXT[state][speaker[0]], place + 1
                if edit != "I":
                    break
            if kind == 0:
                conversation, edits, state, place = conv_id, iter(text), 0, 0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, size = [], 0
        for row in repaired(_rows(batches)):
            out.append(row)
            size += len(row[3]) + 100
            if size > 1 << 22:
                yield _turn_batch(out)
                out, size = [], 0
        if out:
            yield _turn_batch(out)

    return _ordered(turns, plans).mapInArrow(run, "conv_id long, place long, role string, text string")


def _turn_batch(rows: list[tuple]) -> pa.RecordBatch:
    types = pa.int64(), pa.int64(), pa.string(), pa.string()
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["conv_id", "place", "role", "text"])


def _digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines, taken as ``apply_repairs`` puts them out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, digests, digest = [], [], None
        for conv_id, place, role, text in _rows(batches):
            if place == 0:
                if digest:
                    digests.append(digest.hexdigest())
                ids.append(conv_id)
                digest = hashlib.sha256()
            digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array([*digests, digest.hexdigest()])], ["conv_id", "repaired_sha256"])

    return repaired.mapInArrow(run, "conv_id long, repaired_sha256 string")


def repair_digests(turns: DataFrame) -> DataFrame:
    """The plan of every conversation, with ``repaired_sha256`` of its repaired ``role:text`` lines."""
    plans = materialize(plan_repairs(turns))
    digests = _digests(apply_repairs(turns, plans))
    nothing = F.sha2(F.lit("").cast("binary"), 256)
    return plans.join(digests, "conv_id", "left").withColumn("repaired_sha256", F.coalesce("repaired_sha256", nothing))
