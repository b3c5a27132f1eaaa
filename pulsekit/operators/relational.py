"""Relational building blocks beyond a single Spark call: joins with fills, existence flags,
set overlap, time-range filters, outlier trims, top-k, pivots and category collapsing.

Joins are equi-joins whose strategy is left to the optimizer: adaptive execution broadcasts a side
whose measured size is small and splits skewed partitions of a sort-merge join.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pulsekit.functions.expressions import instant


def outer_join(a: DataFrame, b: DataFrame, on: list[str], fill: dict[str, object] | None = None) -> DataFrame:
    """Full outer join with one merged key; listed measures absent on one side get their fill value."""
    joined = a.join(b, on, "full")
    if not fill:
        return joined
    return joined.select(
        *[F.coalesce(F.col(c), F.lit(fill[c])).alias(c) if c in fill else F.col(c) for c in joined.columns]
    )


def mark_exists(a: DataFrame, b: DataFrame, on: list[str] | str, flag: str) -> DataFrame:
    """``a`` with a boolean ``flag``: whether its key occurs in ``b`` (``b`` is reduced to distinct keys first)."""
    keys = [on] if isinstance(on, str) else list(on)
    present = b.select(*keys).distinct().withColumn(flag, F.lit(True))
    return a.join(present, keys, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def overlap(a: DataFrame, b: DataFrame, key: str) -> DataFrame:
    """One row with the number of distinct ``key`` values present in both tables."""
    return a.select(key).intersect(b.select(key)).agg(F.count(F.lit(1)).alias("shared"))


def filter_period(df: DataFrame, ts: str, start, end) -> DataFrame:
    """Rows with ``start <= ts < end`` on the raw timestamp (so the bound reaches the Parquet scan)."""
    return df.where((F.col(ts) >= F.lit(instant(start))) & (F.col(ts) < F.lit(instant(end))))


def not_equal_keep_null(c: str | Column, value) -> Column:
    """``c != value`` where a missing ``c`` counts as different (pandas semantics), not as unknown."""
    x = F.col(c) if isinstance(c, str) else c
    return ~x.eqNullSafe(F.lit(value))


def trim_outliers(df: DataFrame, bounds: dict[str, tuple], excluded: dict[str, Iterable] | None = None) -> DataFrame:
    """Keep rows within per-column bounds and drop listed bad values, in one conjunctive filter.

    ``bounds`` maps a column to ``(low, high, closed)``; either bound may be None and ``closed`` is
    a pair of booleans for the low and high side. A null value fails its bound, as a filter would.
    """
    cond = F.lit(True)
    for c, (low, high, closed) in bounds.items():
        x = F.col(c)
        if low is not None:
            cond = cond & (x >= low if closed[0] else x > low)
        if high is not None:
            cond = cond & (x <= high if closed[1] else x < high)
    for c, values in (excluded or {}).items():
        cond = cond & ~F.col(c).isin(list(values))
    return df.where(F.coalesce(cond, F.lit(False)))


def top_k(df: DataFrame, order: list[Column], k: int, by: list[str] | None = None) -> DataFrame:
    """The first ``k`` rows in ``order`` overall, or per group of ``by`` (with a ``rank`` column).

    Per group, Spark limits each window partition to ``k`` rows while sorting it.
    """
    if not by:
        return df.orderBy(*order).limit(k)
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def pivot_table(
    df: DataFrame, index: list[str], column: str, values: list, agg: Column, fill=None
) -> DataFrame:
    """Long to wide with the pivot values given up front (no extra pass to discover them)."""
    wide = df.groupBy(*index).pivot(column, values).agg(agg)
    if fill is not None:
        wide = wide.na.fill(fill, [str(v) for v in values])
    return wide


def collapse_categories(c: str | Column, rules: dict[str, str], exact: dict[str, str] | None = None) -> Column:
    """Exact replacements first, then any value containing a rule's fragment becomes its label."""
    x = F.col(c) if isinstance(c, str) else c
    out = None
    for src, dst in (exact or {}).items():
        out = F.when(x == src, F.lit(dst)) if out is None else out.when(x == src, F.lit(dst))
    for frag, label in rules.items():
        out = F.when(x.contains(frag), F.lit(label)) if out is None else out.when(x.contains(frag), F.lit(label))
    return x if out is None else out.otherwise(x)


def conditional_counts(df: DataFrame, keys: list[str], conds: dict[str, Column], distinct_of: str | None = None) -> DataFrame:
    """Per group, rows (or distinct ``distinct_of`` values) meeting each named condition."""
    if distinct_of is None:
        aggs = [F.count_if(cond).alias(name) for name, cond in conds.items()]
    else:
        aggs = [F.count_distinct(F.when(cond, F.col(distinct_of))).alias(name) for name, cond in conds.items()]
    return df.groupBy(*keys).agg(*aggs)


def distinct_count(df: DataFrame, keys: list[str], col: str, approx: bool = False, lg_config_k: int = 12) -> DataFrame:
    """Distinct ``col`` values per group; ``approx`` uses a mergeable HyperLogLog sketch instead."""
    value = F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_config_k)) if approx else F.count_distinct(col)
    return df.groupBy(*keys).agg(value.alias(f"{col}_distinct"))


def collect_distinct(df: DataFrame, keys: list[str], col: str, alias: str | None = None) -> DataFrame:
    """Sorted distinct values of ``col`` per group (the group's values must fit in one row)."""
    return df.groupBy(*keys).agg(F.sort_array(F.collect_set(col)).alias(alias or f"{col}_values"))
