import random
import re

import pytest

from pulsekit.llm.components import connected_components
from pulsekit.llm.near_duplicates import near_duplicates

COLUMNS = ["doc_id", "n_shingles", "component_id", "kept"]


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))} if words else set()


def smallest_reachable(nodes, links):
    top = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(top[a], top[b])
            changed |= top[a] != low or top[b] != low
            top[a] = top[b] = low
    return top


def brute_force(rows, width):
    sets = {doc_id: shingles(text, width) for doc_id, text in rows}
    links = [
        (a, b) for a in sets for b in sets
        if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    ]
    top = smallest_reachable(sets, links)
    return sorted((d, len(s), top[d], top[d] == d) for d, s in sets.items())


def texts_with_copies(seed):
    """Made-up texts: originals, copies with a growing number of changed words, and chains of copies."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    out = []
    for _ in range(25):
        text = rng.choices(words, k=rng.randint(3, 80))
        out.append(" ".join(text))
        for _ in range(rng.choice((0, 1, 6))):
            text = list(text)
            for _ in range(rng.randint(0, 3)):
                text[rng.randrange(len(text))] = rng.choice(words)
            out.append("\t ".join(text).upper() if rng.random() < 0.3 else " ".join(text))
    out += [None, "", " \n\t", "one", "ONE", "Éa b", "éa b", "one two", "a\x0bb", "a b", "a b", "z " * 20_000, "z " * 30_000]
    rng.shuffle(out)
    return list(enumerate(out))


@pytest.mark.parametrize("width", [2, 5])
def test_groups_equal_those_of_all_pairs(spark, width):
    rows = texts_with_copies(width)
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), width=width)
    assert got.columns == COLUMNS
    assert sorted(map(tuple, got.collect())) == brute_force(rows, width)


def test_odd_rows(spark):
    rows = [(1, "a b c d e f", "x"), (1, "a b c d e f", "x"), (2, "a b c d e f", None), (None, "a b c d e f", "y"), (None, None, None), (3, "p q r s t", "y"), (3, None, "z")]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, component_id string")).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, [
        (1, 2, 1, True), (1, 2, 1, True), (2, 2, 1, False), (None, 2, None, True), (None, 0, None, True), (3, 1, 3, True), (3, 0, 3, True)
    ]))
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_texts_that_share_an_id_are_linked_by_each(spark):
    """Made-up texts: two ids have two texts each, and every text has a near copy elsewhere."""
    words = lambda start, change=None: " ".join("changed" if i == change else f"w{start + i}" for i in range(60))
    rows = [(5, words(0)), (5, words(100)), (2, words(0, 30)), (9, words(100, 20)), (7, words(200)), (7, words(300)), (8, words(300, 59))]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), width=2).collect()
    assert sorted((r.doc_id, r.component_id) for r in got) == [(2, 2), (5, 2), (5, 5), (7, 7), (7, 7), (8, 7), (9, 5)]


def test_large_groups_of_loose_copies(spark):
    """Copies of one text around the threshold: some link with the first, some only with each other."""
    rng = random.Random(8)
    base = [f"w{i}" for i in range(120)]
    rows = []
    for doc_id in range(150):
        text = list(base)
        for at in rng.sample(range(120), rng.randint(2, 16)):
            text[at] = f"x{rng.randrange(40)}"
        rows.append((doc_id, " ".join(text)))
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), width=2)
    assert sorted(map(tuple, got.collect())) == brute_force(rows, 2)


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(1)
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(500, i) for i in range(501, 700)]
    links = chain + star + [(900, 900), (901, 902), (902, 901), (901, 902)]
    rng.shuffle(links)
    nodes = {n for a, b in links if a != b for n in (a, b)}
    got = connected_components(spark.createDataFrame([*links, (None, 5), (6, None)], "a long, b long")).collect()
    assert {r.node: r.component for r in got} == smallest_reachable(nodes, [(a, b) for a, b in links if a != b])
    assert len(got) == len(nodes)
