import hashlib
import itertools
import random
import re

import pytest

from pulsekit.llm import conversations
from pulsekit.llm.conversations import apply_repairs, cheapest_edits, plan_repairs, repair_digests

SCHEMA = "conv_id long, turn long, role string, text string"


def every_repair(turns, inserts=2):
    """All edits of a short conversation by trying them: the cheapest, and of these the least string."""
    best = None
    options = []
    seen = set()
    for role, text in turns:
        bad = not text.strip(" \t\n\v\f\r") or (role, text) in seen
        seen.add((role, text))
        cut = 0 if bad or text.rstrip(" \t\n\v\f\r")[-1] in ".!?" else 5
        options.append([("D", 2, None)] if bad else [("D", 2, None), ("K", cut, (role, text)), ("R", 1 + cut, ("user", text)), ("R", 1 + cut, ("assistant", text))])
    new = [("I", 5, ("user", "")), ("I", 5, ("assistant", ""))]
    gaps = [list(itertools.chain.from_iterable(itertools.product(new, repeat=n) for n in range(inserts + 1)))] * (len(turns) + 1)
    for chosen in itertools.product(*options):
        for added in itertools.product(*gaps):
            steps = [*added[0], *itertools.chain.from_iterable((c, *a) for c, a in zip(chosen, added[1:]))]
            cost = sum(s[1] for s in steps)
            if best and cost > best[0]:
                continue
            out = [s[2] for s in steps if s[2]]
            if re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "-" for r, _ in out)):
                best = min(best or (cost, "~"), (cost, "".join(s[0] for s in steps), out))
    return best


def made_up_turns(rng, length):
    """Made-up turns with repeats, blanks, unfinished sentences and unknown roles."""
    roles = ("user", "assistant", "system", "tool", " ")
    texts = ("Hi.", "Well", "Why?", " \n", "", "No! ", "a.b")
    return [(rng.choices(roles, (5, 5, 2, 1, 1))[0], rng.choice(texts)) for _ in range(length)]


@pytest.mark.parametrize("piece", [256, 2])
def test_repairs_are_the_cheapest_of_all(spark, monkeypatch, piece):
    rng = random.Random(piece)
    given = {i: made_up_turns(rng, rng.randint(1, 4)) for i in range(60)}
    rows = [(i, n, *turn) for i, turns in given.items() for n, turn in enumerate(turns)]
    rng.shuffle(rows)
    monkeypatch.setattr(conversations, "PIECE", piece)
    table = spark.createDataFrame(rows, SCHEMA)
    plans = plan_repairs(table)
    repaired = {}
    for r in sorted(apply_repairs(table, plans).collect()):
        repaired.setdefault(r.conv_id, []).append((r.role, r.text))
    digests = {r.conv_id: r.repaired_sha256 for r in repair_digests(table).collect()}
    for plan in plans.collect():
        cost, audit, out = every_repair(given[plan.conv_id], inserts=1)
        assert (plan.cost, plan.audit, repaired.get(plan.conv_id, [])) == (cost, audit, out)
        assert digests[plan.conv_id] == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()


def test_searches_from_both_ends_equal_one_pass():
    """Long codes, against the cheapest and least way to each state turn by turn."""
    rng = random.Random(4)

    def settle(ways):
        for _ in range(4):
            for state, (cost, letters) in list(ways.items()):
                for edit, price, after in conversations.INSERTING[0][state]:
                    ways[after] = min(ways.get(after, (10**9, "")), (cost + price, letters + edit))
        return ways

    for _ in range(200):
        codes = "".join(rng.choices("suaoSUAx", (1, 4, 4, 1, 1, 1, 1, 1), k=rng.randint(1, 40)))
        start = rng.randrange(4)
        ways = settle({start: (0, "")})
        for code in codes:
            after = {}
            for state, (cost, letters) in ways.items():
                for edit, price, to in conversations.PASSING[code][0][state]:
                    after[to] = min(after.get(to, (10**9, "")), (cost + price, letters + edit))
            ways = settle(after)
        assert {end: found for end in range(4) if (found := cheapest_edits(codes, start, end))} == ways


def test_odd_rows(spark):
    rows = [(1, None, None, None), (1, 5, "user", "Hi."), (1, 5, "user", "Hi."), (1, 9, "assistant", "Yes."), (None, 1, "user", "x"), (2, None, "assistant", "word " * 200_000)]
    table = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'x' as audit", "1 as kind")
    plans = {r.conv_id: tuple(r)[1:] for r in plan_repairs(table).collect()}
    assert plans == {1: (3, 1, 1, 0, 2, 4, "DKDK"), 2: (0, 0, 0, 1, 0, 2, "D")}
    assert repair_digests(table.limit(0)).count() == 0
