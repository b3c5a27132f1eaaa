import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from pulsekit.operators.cleaning import impute_ratio
from pulsekit.operators.profiling import describe, histogram


def test_ratio_imputation(spark):
    df = spark.createDataFrame([Row(col=10.0, base=20.0), Row(col=None, base=60.0)], "col double, base double")
    filled = sorted(r.col for r in impute_ratio(df, "col", "base").collect())
    assert filled == [10.0, 15.0]


def test_quartiles_interpolate(spark):
    df = spark.createDataFrame([Row(x=float(v)) for v in (1, 2, 3, 10)])
    r = describe(df, ["x"]).collect()[0]
    assert (r.q25, r.q50, r.q75) == (1.75, 2.5, 4.75)


def test_histogram_edges(spark):
    df = spark.createDataFrame([Row(x=float(v)) for v in (0, 5, 10, 11)])
    rows = histogram(df, "x", 2, 0, 10).orderBy("bin").collect()
    assert [r["count"] for r in rows] == [1, 2]
