"""Ordered funnels over event logs.

A user reaches step 1 of a funnel by doing its event, and step i + 1 by reaching step i and doing
step i + 1's event for the first time strictly later than their first time at step i. First times
are taken over the whole log, across sessions.

The plan is two aggregates: per user, the first time of every event that appears in any funnel
(one ``groupBy(user)`` with ``min(when(...))`` — partially aggregated before the shuffle, so a
heavy user costs one row per partition); then per group, one ``count_if`` per (funnel, step).
Any number of funnels and steps are answered by that single pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pulsekit.functions.expressions import ratio


def first_times(events: DataFrame, user: str, name: str, ts: str, names: list[str], extra_keys: list[str] = ()) -> DataFrame:
    """One row per user (and ``extra_keys``) with the first time of each event in ``names``."""
    return (
        events.where(F.col(name).isin(names))
        .groupBy(user, *extra_keys)
        .agg(*[F.min(F.when(F.col(name) == n, F.col(ts))).alias(f"_first_{i}") for i, n in enumerate(names)])
    )


def _reached(steps: list[str], index: dict[str, int]) -> list[Column]:
    flags: list[Column] = []
    for i, s in enumerate(steps):
        t = F.col(f"_first_{index[s]}")
        if i == 0:
            flags.append(t.isNotNull())
        else:
            prev = F.col(f"_first_{index[steps[i - 1]]}")
            flags.append(flags[-1] & t.isNotNull() & (t > prev))
    return flags


def funnel_counts(
    per_user: DataFrame, funnels: dict[str, list[str]], names: list[str], group: str | None = None
) -> DataFrame:
    """(group?, funnel, step, event_name, users) from a ``first_times`` table."""
    index = {n: i for i, n in enumerate(names)}
    cells = []
    for label, steps in funnels.items():
        for i, (s, flag) in enumerate(zip(steps, _reached(steps, index)), start=1):
            cells.append((label, i, s, F.count_if(F.coalesce(flag, F.lit(False)))))
    keys = [group] if group else []
    wide = per_user.groupBy(*keys).agg(*[c.alias(f"_c{j}") for j, (_, _, _, c) in enumerate(cells)])
    long = wide.select(
        *keys,
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(label).alias("funnel"),
                        F.lit(step).alias("step"),
                        F.lit(s).alias("event_name"),
                        F.col(f"_c{j}").alias("users"),
                    )
                    for j, (label, step, s, _) in enumerate(cells)
                ]
            )
        ).alias("r"),
    )
    return long.select(*keys, "r.*")


def with_funnel_shares(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Add pct_of_first and pct_of_previous (100 at step 1), rounded to 1 decimal half to even.

    The window runs over the funnel table, one row per (group, funnel, step), not over events.
    """
    w = Window.partitionBy(*keys).orderBy("step")
    first = F.first("users").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    prev = F.lag("users").over(w)
    return counts.select(
        *counts.columns,
        F.when(F.col("step") == 1, F.lit(100.0)).otherwise(ratio("users", first, 1, 100.0)).alias("pct_of_first"),
        F.when(F.col("step") == 1, F.lit(100.0)).otherwise(ratio("users", prev, 1, 100.0)).alias("pct_of_previous"),
    )


def funnel(
    events: DataFrame,
    funnels: dict[str, list[str]],
    user: str = "user_id",
    name: str = "event_name",
    ts: str = "event_time",
) -> DataFrame:
    """Users reaching each step of each funnel, with shares of the first and previous step."""
    names = sorted({s for steps in funnels.values() for s in steps})
    per_user = first_times(events, user, name, ts, names)
    return with_funnel_shares(funnel_counts(per_user, funnels, names), ["funnel"])
