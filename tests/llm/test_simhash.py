import random

import pytest
import xxhash

from pulsekit.llm import simhash
from pulsekit.llm.simhash import hex_digits, similar_documents
from tests.llm.test_near_duplicates import smallest_reachable, texts_with_copies


def fingerprint(text):
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(run, 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups(prints):
    """The smallest reachable id by comparing all pairs."""
    near = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 2]
    return smallest_reachable(prints, near)


def test_groups_equal_those_of_all_pairs(spark):
    rows = texts_with_copies(3)
    prints = {doc_id: fingerprint(text) for doc_id, text in rows}
    expected = sorted((d, f"{prints[d]:016x}", top) for d, top in groups(prints).items())
    found = similar_documents(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, found.select("doc_id", hex_digits("fingerprint"), "component_id").collect())) == expected


@pytest.mark.parametrize("few", [0, 2, 16])
def test_links_of_crowded_fingerprints(spark, monkeypatch, few):
    """Large groups are split instead of compared; the links must connect the same fingerprints."""
    monkeypatch.setattr(simhash, "FEW", few)
    rng = random.Random(few)
    prints = set()
    for _ in range(4):
        centre = rng.getrandbits(64)
        loose = rng.sample(range(64), 12)
        prints |= {centre ^ sum(1 << bit for bit in rng.sample(loose, rng.randint(0, 5))) for _ in range(60)}
    signed = [p - (p >> 63 << 64) for p in prints]
    links = [tuple(row) for row in simhash._links(spark.createDataFrame([(p,) for p in signed], "fingerprint long")).collect()]
    assert all(((a ^ b) & 2**64 - 1).bit_count() <= 2 for a, b in links)
    near = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) & 2**64 - 1).bit_count() <= 2]
    assert smallest_reachable(signed, links) == smallest_reachable(signed, near)


def test_a_fingerprint_makes_few_rows_however_crowded(spark):
    """Bits that vary in a large group must not multiply its rows."""
    near = [1 << a | 1 << b for a in range(30) for b in range(a)]
    neighbours = simhash._neighbours(spark.createDataFrame([(p,) for p in near], "fingerprint long"))
    assert neighbours.count() == 65 * len(near)
    assert neighbours.groupBy("neighbour").count().agg({"count": "max"}).first()[0] <= 65


def test_odd_rows(spark):
    rows = [(5, None, "x"), (3, "", "x"), (3, "", "y"), (None, "a b c", "x"), (None, None, None), (7, "a b c", "z"), (7, "p q r s t", "z"), (9, "A\tb\nC", "z")]
    found = similar_documents(spark.createDataFrame(rows, "doc_id long, text string, component_id string"))
    got = sorted(map(str, map(tuple, found.select("doc_id", hex_digits("fingerprint"), "component_id").collect())))
    tops = {None: 3, "": 3, "a b c": 7, "p q r s t": 7, "A\tb\nC": 7}
    assert got == sorted(str((d, f"{fingerprint(t):016x}", None if d is None else tops[t])) for d, t, _ in rows)
    assert similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_a_text_longer_than_a_block(spark, monkeypatch):
    text = " ".join(f"w{i % 1013}" for i in range(150_000))
    assert similar_documents(spark.createDataFrame([(1, text)], "doc_id long, text string")).first().fingerprint & 2**64 - 1 == fingerprint(text)
