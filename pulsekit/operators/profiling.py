"""Profiling aggregates: descriptive statistics, null and duplicate profiles, histograms, box plots.

Every profile is one aggregate over the table (all columns at once), reshaped to a long table of
one row per column afterwards; no profile scans the data once per column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsekit.functions.expressions import ratio
from pulsekit.operators.quantiles import exact_quantiles, join_groups

QUARTILES = [0.25, 0.5, 0.75]


def describe(df: DataFrame, cols: list[str], exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """n, mean, std, min, interpolated quartiles and max of each column over its non-null values.

    Exact quartiles come from ``exact_quantiles`` over all columns at once (the table melted to
    (column, value) rows), which splits a column's values across tasks; ``exact=False`` uses
    ``percentile_approx`` inside the one aggregate.
    """
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        q = F.lit(None).cast("array<double>") if exact else F.percentile_approx(x, QUARTILES, accuracy)
        aggs.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.count(x).alias("n"),
                F.avg(x).alias("mean"),
                F.stddev_samp(x).alias("std"),
                F.min(x).alias("min"),
                q.alias("q"),
                F.max(x).alias("max"),
            ).alias(c)
        )
    wide = df.agg(*aggs)
    long = wide.select(F.explode(F.array(*[F.col(c) for c in cols])).alias("d"))
    if exact:
        melted = df.select(
            F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in cols])).alias("m")
        ).select("m.*")
        quart = exact_quantiles(melted, "v", QUARTILES, ["column_name"], name="q", few_groups=True)
        long = long.join(quart, F.col("d.column_name") == quart["column_name"], "left").select(
            F.col("d").withField("q", quart["q"]).alias("d")
        )
    return long.select(
        "d.column_name",
        "d.n",
        "d.mean",
        "d.std",
        "d.min",
        F.col("d.q")[0].alias("q25"),
        F.col("d.q")[1].alias("q50"),
        F.col("d.q")[2].alias("q75"),
        "d.max",
    )


def missing_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: type name, non-null count, null count and null percentage (1 decimal)."""
    fields = df.schema.fields
    wide = df.agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(f.name).isNull()).alias(f"_n{i}") for i, f in enumerate(fields)]
    )
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(f.name).alias("column_name"),
                    F.lit(f.dataType.simpleString()).alias("data_type"),
                    F.col(f"_n{i}").alias("nulls"),
                )
                for i, f in enumerate(fields)
            ]
        )
    ).alias("r")
    return wide.select("_rows", rows).select(
        F.lit(table_name).alias("table_name"),
        "r.column_name",
        "r.data_type",
        (F.col("_rows") - F.col("r.nulls")).alias("non_null"),
        F.col("r.nulls").alias("nulls"),
        ratio("r.nulls", "_rows", 1, 100.0).alias("null_pct"),
    )


def duplicate_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, rows repeating an earlier row (nulls equal to nulls), and their percentage (2 decimals).

    ``groupBy`` on every column treats nulls as equal and is partially aggregated, so an often
    repeated row costs one row per partition before the shuffle.
    """
    counts = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return counts.agg(F.sum("_n").alias("rows"), F.sum(F.col("_n") - 1).alias("duplicate_rows")).select(
        F.lit(table_name).alias("table_name"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.col("duplicate_rows"), F.lit(0)).cast("long").alias("duplicate_rows"),
        ratio("duplicate_rows", "rows", 2, 100.0).alias("dup_pct"),
    )


def value_counts(df: DataFrame, col: str, name: str = "count") -> DataFrame:
    """Frequency of each non-null value (order is left to the reader: sort by the count)."""
    return df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(name))


def histogram(df: DataFrame, col: str, bins: int, lo=None, hi=None) -> DataFrame:
    """Equal-width bin counts over [lo, hi] (default: the column's min and max), empty bins included.

    Bin i covers [lo + i w, lo + (i + 1) w) and the last bin also holds ``hi``. Bounds come from a
    scalar subquery (one value each); the zero-filled bin list is generated from ``bins``.
    """
    x = F.col(col).cast("double")
    stats = df.agg(F.min(x).alias("lo"), F.max(x).alias("hi"))
    lo_c = F.lit(float(lo)) if lo is not None else stats.select("lo").scalar()
    hi_c = F.lit(float(hi)) if hi is not None else stats.select("hi").scalar()
    width = (hi_c - lo_c) / bins
    idx = F.least(F.floor((x - lo_c) / width).cast("int"), F.lit(bins - 1))
    idx = F.when(width == 0, F.lit(0)).otherwise(idx)
    counted = (
        df.where(x.isNotNull() & (x >= lo_c) & (x <= hi_c))
        .groupBy(idx.alias("bin"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    spark = df.sparkSession
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return grid.join(counted, "bin", "left").select(
        "bin",
        (lo_c + F.col("bin") * width).alias("bin_start"),
        (lo_c + (F.col("bin") + 1) * width).alias("bin_end"),
        F.coalesce(F.col("n"), F.lit(0)).alias("count"),
    )


def box_stats(df: DataFrame, key: str, value: str) -> DataFrame:
    """Per key: n, interpolated quartiles, whiskers at the furthest values within 1.5 IQR, outliers.

    Rows are first reduced to (key, value, count) — a partial aggregate, so a key with many rows but
    few distinct values stays small. Quartiles come from ``exact_quantiles`` (a key's values are
    split across tasks); whiskers and outliers come from one more aggregate after joining the per-key
    fences back. A value lies outside the whiskers exactly when it lies outside the fences.
    """
    x = F.col(value).cast("double")
    counts = df.where(x.isNotNull()).groupBy(key, x.alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    sizes = counts.groupBy(key).agg(F.sum("_c").alias("n"))
    quart = join_groups(sizes, exact_quantiles(df, value, QUARTILES, [key], name="_q"), [key]).select(
        key, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3")
    )
    fences = quart.select(
        key,
        "n",
        "q1",
        "median",
        "q3",
        (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("_lo"),
        (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("_hi"),
    )
    inside = (F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi"))
    return (
        counts.join(fences, key)
        .groupBy(key, "n", "q1", "median", "q3")
        .agg(
            F.min(F.when(inside, F.col("_v"))).alias("whisker_low"),
            F.max(F.when(inside, F.col("_v"))).alias("whisker_high"),
            F.coalesce(F.sum(F.when(~inside, F.col("_c"))), F.lit(0)).cast("long").alias("outliers"),
        )
        .select(key, F.col("n").cast("long").alias("n"), "q1", "median", "q3", "whisker_low", "whisker_high", "outliers")
    )
