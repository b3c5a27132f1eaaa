"""Exact quantiles that stay distributed when one group holds a large share of the rows.

Spark's ``percentile`` (and ``median``) keep every distinct value of a group in one aggregation
buffer, so a group holding a third of a large table is finished by one task. ``exact_quantiles``
returns the same values (linear interpolation between the two neighbouring ranks) in one of two ways.

With groups, ``ranked_values`` counts the rows per group and value, which moves the raw rows once and
already combined. The counts are range-partitioned by group and value; the partitions' totals tell
which partition of a group holds a wanted rank, and only there running counts are taken.

Without groups, or with a few that the caller vouches for, the column itself is not shuffled:

1. bracket each target rank with a ``percentile_approx`` sketch per group (bounded memory,
   partial aggregation), widened by ``margin`` times its documented rank error;
2. count exactly, per group, the rows below and up to each bracket (partial aggregation again:
   a few numbers per group leave each task);
3. only rows inside a bracket (about ``2 * margin / accuracy`` of the group) are shuffled,
   counted per distinct value and sorted, and the two neighbouring ranks are read from running
   counts that start at the exact count below the bracket.

Step 2 checks each bracket against the exact counts. A target whose bracket misses its ranks (a
sketch outside its error bound) is resolved over its whole group instead, so the answer never
depends on the sketch; the sketch only decides how much is sorted. The per-group tables joined to
the rows have one row per group and are broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pulsekit.session import materialize

_GROUP = "_q_group"


def join_groups(
    left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner", broadcast: bool = False
) -> DataFrame:
    """Equi-join on group keys where null keys match each other, as ``groupBy`` groups them.

    ``broadcast`` is for a right side of known small size (one row per group of a bounded set).
    """
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    if broadcast:
        renamed = F.broadcast(renamed)
    cond = None
    for k in keys:
        eq = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = eq if cond is None else cond & eq
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def ranked_values(df: DataFrame, value: str, probs: Sequence[float], by: Sequence[str] = ()) -> DataFrame:
    """One row per group of ``by`` with the values around the exact ranks ``p * (n - 1)`` of ``value``.

    ``lower`` and ``upper`` hold, for each of ``probs``, the values at the rank's floor and ceiling, and
    ``n`` the group's number of values. ``value`` may have any type that sorts, text included. Nulls are
    ignored; a group without values has no row.
    """
    keys = [f"_k{i}" for i in range(len(by) or 1)]
    groups = [F.col(c).alias(k) for c, k in zip(by, keys)] or [F.lit(0).alias(keys[0])]
    rows = df.where(F.col(value).isNotNull()).select(*groups, F.col(value).alias("_v"))
    counts = rows.groupBy(*keys, "_v").agg(F.count("*").alias("_c"))
    # Stored, because the partition numbers must be the same for both readers below.
    placed = materialize(counts.repartitionByRange(*keys, "_v").withColumn("_part", F.spark_partition_id()))

    group = Window.partitionBy(*keys)
    sizes = placed.groupBy(*keys, "_part").agg(F.sum("_c").alias("_size"))
    parts = sizes.withColumn("_n", F.sum("_size").over(group)).withColumn("_end", F.sum("_size").over(group.orderBy("_part")))
    spots = [(F.floor(p * (F.col("_n") - 1)), F.ceil(p * (F.col("_n") - 1))) for p in map(float, probs)]

    def holds(rank, end, size):
        return (rank < F.col(end)) & (rank >= F.col(end) - F.col(size))

    wanted = parts.where(F.exists(F.array(*[rank for pair in spots for rank in pair]), lambda rank: holds(rank, "_end", "_size")))
    before = wanted.withColumn("_before", F.col("_end") - F.col("_size")).select(*keys, "_part", "_n", "_before")
    running = Window.partitionBy(*keys, "_part").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = join_groups(placed, before, [*keys, "_part"]).withColumn("_cum", F.col("_before") + F.sum("_c").over(running))
    at = [[F.max(F.when(holds(rank, "_cum", "_c"), F.col("_v"))) for rank in side] for side in zip(*spots)]
    out = ranked.groupBy(*keys).agg(F.first("_n").alias("n"), *[F.array(*side).alias(name) for side, name in zip(at, ("lower", "upper"))])
    return out.select(*[F.col(k).alias(c) for k, c in zip(keys, by)], "n", "lower", "upper")


def exact_quantiles(
    df: DataFrame,
    value: str,
    probs: Sequence[float],
    by: Sequence[str] = (),
    accuracy: int = 10000,
    margin: float = 2.0,
    name: str = "quantiles",
    few_groups: bool = False,
) -> DataFrame:
    """One row per group of ``by`` with ``name``: the exact quantiles of ``value`` at ``probs``.

    Nulls are ignored; a group without values has no row (join back with ``left`` to get null, as
    ``percentile`` gives). Values are compared as doubles and interpolated as ``percentile`` does:
    at position ``p * (n - 1)`` between the values of its floor and ceiling ranks.

    ``few_groups`` states that the number of groups is small by construction (one per column of a
    melted table, say): the per-group tables are then broadcast to the rows, as they are without
    grouping. ``accuracy`` and ``margin`` set the sketch of these two cases.
    """
    probs = [float(p) for p in probs]
    if not probs or any(p < 0.0 or p > 1.0 for p in probs):
        raise ValueError("probs must be a non-empty list of values in [0, 1]")
    keys = list(by)
    if keys and not few_groups:
        position = lambda i: F.lit(probs[i]) * (F.col("n") - 1)
        between = [
            F.when(F.col("lower")[i] == F.col("upper")[i], F.col("lower")[i]).otherwise(
                (F.ceil(position(i)) - position(i)) * F.col("lower")[i] + (position(i) - F.floor(position(i))) * F.col("upper")[i]
            )
            for i in range(len(probs))
        ]
        numbers = df.select(*keys, F.col(value).cast("double").alias("_v"))
        return ranked_values(numbers, "_v", probs, keys).select(*keys, F.array(*between).alias(name))
    grand = not keys
    if grand:
        keys = [_GROUP]
        df = df.withColumn(_GROUP, F.lit(0))
    k = len(probs)
    eps = margin / accuracy

    rows = df.select(*keys, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())

    edges = [max(0.0, p - eps) for p in probs] + [min(1.0, p + eps) for p in probs]
    sketch = rows.groupBy(*keys).agg(F.percentile_approx("_v", edges, accuracy).alias("_s"))

    def lo_edge(i):
        return F.col("_s")[i]

    def hi_edge(i):
        return F.col("_s")[k + i]

    counts = (
        join_groups(rows, sketch, keys, broadcast=True)
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("_n"),
            *[F.count_if(F.col("_v") < lo_edge(i)).alias(f"_below{i}") for i in range(k)],
            *[F.count_if(F.col("_v") <= hi_edge(i)).alias(f"_upto{i}") for i in range(k)],
        )
    )
    totals = join_groups(counts, sketch, keys, broadcast=True)

    def pos(i):
        return F.lit(probs[i]) * (F.col("_n") - 1)

    def bracket_holds(i):
        return (F.col(f"_below{i}") <= F.floor(pos(i))) & (F.col(f"_upto{i}") > F.ceil(pos(i)))

    inf = float("inf")
    spec = totals.select(
        *keys,
        F.array(*[pos(i).cast("double") for i in range(k)]).alias("_pos"),
        F.array(*[F.when(bracket_holds(i), lo_edge(i)).otherwise(F.lit(-inf)) for i in range(k)]).alias("_a"),
        F.array(*[F.when(bracket_holds(i), hi_edge(i)).otherwise(F.lit(inf)) for i in range(k)]).alias("_b"),
        F.array(*[F.when(bracket_holds(i), F.col(f"_below{i}")).otherwise(F.lit(0)) for i in range(k)]).alias("_base"),
    )

    inside = (
        join_groups(rows, spec, keys, broadcast=True)
        .select(
            *keys,
            "_v",
            "_pos",
            "_base",
            F.explode(
                F.filter(
                    F.sequence(F.lit(0), F.lit(k - 1)),
                    lambda i: (F.col("_a")[i] <= F.col("_v")) & (F.col("_v") <= F.col("_b")[i]),
                )
            ).alias("_i"),
        )
        .select(*keys, "_i", "_v", F.col("_pos")[F.col("_i")].alias("_p"), F.col("_base")[F.col("_i")].alias("_b0"))
        .groupBy(*keys, "_i", "_v")
        .agg(F.count(F.lit(1)).alias("_c"), F.first("_p").alias("_p"), F.first("_b0").alias("_b0"))
    )
    running = Window.partitionBy(*keys, "_i").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = inside.select(
        *keys,
        "_i",
        "_v",
        "_p",
        (F.col("_b0") + F.sum("_c").over(running)).alias("_cum"),
    )
    lower = F.floor("_p")
    upper = F.ceil("_p")
    picked = ranked.groupBy(*keys, "_i").agg(
        F.first("_p").alias("_p"),
        F.min(F.when(F.col("_cum") > lower, F.col("_v"))).alias("_vlo"),
        F.min(F.when(F.col("_cum") > upper, F.col("_v"))).alias("_vhi"),
    )
    q = (
        F.when((lower == upper) | (F.col("_vlo") == F.col("_vhi")), F.col("_vlo"))
        .otherwise((upper - F.col("_p")) * F.col("_vlo") + (F.col("_p") - lower) * F.col("_vhi"))
    )
    if k == 1:
        # one target: ``picked`` already has one row per group
        out = picked.select(*keys, F.array(q).alias(name))
    else:
        out = picked.groupBy(*keys).agg(
            F.array_sort(F.collect_list(F.struct(F.col("_i"), q.alias("_q")))).alias("_qs")
        ).select(*keys, F.transform("_qs", lambda s: s["_q"]).alias(name))
    return out.drop(_GROUP) if grand else out


def exact_median(df: DataFrame, value: str, by: Sequence[str] = (), name: str = "median", **kw) -> DataFrame:
    """One row per group of ``by`` with the exact median of ``value`` as ``name`` (see ``exact_quantiles``)."""
    keys = list(by)
    return exact_quantiles(df, value, [0.5], keys, name="_m", **kw).select(*keys, F.col("_m")[0].alias(name))
