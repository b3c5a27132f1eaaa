import math
import random

import numpy as np
import pytest

from pulsekit.llm.vector_codes import Slices, compress_vectors, decode_vectors, vector_codes_job

SCHEMA = "vec_id long, embedding array<float>, label int"


def nearest(entries, point):
    return min((sum((a - b) ** 2 for a, b in zip(entry, point)), number) for number, entry in enumerate(entries))


def plain_codes(rows, parts, entries, rounds):
    """The definition, one vector and one entry at a time."""
    points = [(i, [math.floor(4096 * x) for x in v]) for i, v in rows]
    width = len(points[0][1]) // parts
    cut = lambda v, part: v[part * width : (part + 1) * width]
    codes, errors, books = [[] for _ in rows], [0] * len(rows), []
    for part in range(parts):
        book = [cut(v, part) for _, v in sorted(points)[:entries]]
        for _ in range(rounds):
            held = [[] for _ in book]
            for _, v in points:
                held[nearest(book, cut(v, part))[1]].append(cut(v, part))
            book = [[sum(c) // len(c) for c in zip(*h)] if h else old for h, old in zip(held, book)]
        for at, (_, v) in enumerate(points):
            distance, number = nearest(book, cut(v, part))
            codes[at].append(number)
            errors[at] += distance
        books.append(book)
    return {i: (code, error) for (i, _), code, error in zip(rows, codes, errors)}, books


def test_nearest_entry_equals_a_full_search():
    rng = np.random.default_rng(1)
    for width, spread in ((1, 4), (3, 6), (8, 5000)):
        entries, points = rng.integers(-spread, spread, (64, width)), rng.integers(-spread, spread, (500, width))
        entries[10] = entries[3]
        found, distances = Slices(entries).nearest(points)
        every = ((points[:, None] - entries) ** 2).sum(axis=2)
        assert (found == every.argmin(axis=1)).all() and (distances == every.min(axis=1)).all()


@pytest.mark.parametrize("count", [3, 300])
def test_codes_follow_the_definition(spark, count):
    rng = random.Random(count)
    rows = [(i, [float(np.float32(rng.gauss(i % 5, 0.3))) for _ in range(12)]) for i in rng.sample(range(1000), count)]
    codes, books = compress_vectors(spark.createDataFrame([(*r, 1) for r in rows], SCHEMA).repartition(5), parts=4, entries=16, rounds=3)
    expected, expected_books = plain_codes(rows, 4, 16, 3)
    assert {r.vec_id: (r.code, r.error) for r in codes.collect()} == expected
    assert books.tolist() == expected_books
    decoded = {r.vec_id: r.embedding for r in decode_vectors(codes, books).collect()}
    for i, v in rows:
        assert sum((math.floor(4096 * x) - 4096 * y) ** 2 for x, y in zip(v, decoded[i])) == expected[i][1]


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [0.5, -0.5], 1), (1, [0.5, -0.5], 1), (None, [0.25, 0.0], None), (2, None, 1), (3, [nan, 1.0], 1), (4, [None, 1.0], 1), (5, [inf, 0.0], 1), (6, [], 1), (7, [1.0], 1)]
    table = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'x' as code")
    codes, books = compress_vectors(table, parts=2)
    assert codes.columns == ["vec_id", "embedding", "label", "code", "error"]
    assert sorted((str(r.vec_id), r.error) for r in codes.collect()) == [("1", 0), ("1", 0), ("None", 0)]
    assert compress_vectors(table.limit(0))[0].count() == 0


def test_label_errors_add_up(spark, sf_small):
    rows = vector_codes_job(spark, sf_small).toPandas()
    assert rows.columns.tolist() == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    assert rows.label_error.drop_duplicates().sum() == rows.error.sum()
    assert rows.code.str.fullmatch("(0[0-9a-f]){8}").all() and rows.codebooks_sha256.nunique() == 1
