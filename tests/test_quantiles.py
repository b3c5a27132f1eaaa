"""Distributed exact quantiles against Spark's single-buffer ``percentile`` on awkward inputs."""

import random

import pytest
from pyspark.sql import functions as F

from pulsekit.operators.quantiles import exact_median, exact_quantiles, ranked_values

PROBS = [0.0, 0.25, 0.5, 0.75, 0.9, 1.0]


def _rows():
    rng = random.Random(7)
    rows = []
    # a hot group: many rows, heavy ties and a long tail
    for _ in range(20000):
        rows.append(("hot", float(rng.choice([1, 1, 1, 2, 3])) if rng.random() < 0.5 else rng.lognormvariate(3, 2)))
    rows += [("one", 5.0), ("two", -1.0), ("two", 3.0), ("nulls", None), ("nulls", None), ("mixed", None), ("mixed", 2.5)]
    rows += [("same", 4.0)] * 9
    rows += [(None, 8.0), (None, 1.0), (None, None)]
    rows += [("neg", float(v)) for v in range(-50, 51)]
    return rows


def _expected(df, probs, by):
    return {
        tuple(r[c] for c in by): r.q
        for r in df.groupBy(*by).agg(F.percentile("v", probs).alias("q")).collect()
    }


def _close(a, b):
    if a is None or b is None:
        return a is b
    return len(a) == len(b) and all(abs(x - y) <= 1e-9 * max(1.0, abs(y)) for x, y in zip(a, b))


@pytest.mark.parametrize("few_groups", [False, True])
def test_grouped_quantiles_equal_percentile(spark, few_groups):
    df = spark.createDataFrame(_rows(), "g string, v double")
    want = _expected(df, PROBS, ["g"])
    got = {
        (r.g,): r.quantiles
        for r in exact_quantiles(df, "v", PROBS, ["g"], accuracy=200, few_groups=few_groups).collect()
    }
    assert set(got) == {k for k, v in want.items() if v is not None}
    for key, q in got.items():
        assert _close(q, want[key]), (key, q, want[key])


def test_poor_sketch_falls_back_to_exact(spark):
    # accuracy 1 and no margin: brackets miss their ranks and must be resolved over the whole group
    df = spark.createDataFrame(_rows(), "g string, v double")
    want = _expected(df, PROBS, ["g"])
    got = {(r.g,): r.quantiles for r in exact_quantiles(df, "v", PROBS, ["g"], accuracy=1, margin=0.0, few_groups=True).collect()}
    for key, q in got.items():
        assert _close(q, want[key]), (key, q, want[key])


def test_grand_median_and_integer_input(spark):
    df = spark.createDataFrame([(i % 7, None if i % 11 == 0 else i * 3) for i in range(1000)], "k int, v int")
    want = df.select(F.median("v")).collect()[0][0]
    got = exact_median(df, "v").collect()
    assert len(got) == 1 and abs(got[0].median - want) < 1e-9
    empty = df.where("v < 0")
    assert exact_median(empty, "v").collect() == []


def test_ranked_values_of_texts(spark):
    names = ["", "a", "a", "host-name-with-a-long-start-1", "host-name-with-a-long-start-2", "é"]
    df = spark.createDataFrame([(n,) for n in names * 3] + [(None,)], "name string")
    row = ranked_values(df.repartition(5), "name", [0.0, 0.5, 1.0]).first()
    ordered = sorted(names * 3)
    assert (row.n, row.lower, row.upper) == (18, [ordered[0], ordered[8], ordered[17]], [ordered[0], ordered[9], ordered[17]])
    assert ranked_values(df.limit(0), "name", [0.5]).count() == 0
