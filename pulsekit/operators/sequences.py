"""Ordered-sequence operators that stay parallel when one key holds a large share of the rows.

A plain ``Window.partitionBy(user).orderBy(ts)`` sends all of a user's events to one task. For an
automated account with a third of the log, that task is the whole job. These operators cut each
key's timeline into time chunks instead, so the windows run per (key, chunk):

1. within a chunk: local row numbers, the previous / next value, local running sums;
2. per chunk: a one-row summary (row count, first and last value, local sums) — a partial
   aggregate on the same partitioning as step 1, so it adds no shuffle of the raw rows;
3. over the summaries of a key (one row per chunk, small even for the hot key): offsets from
   earlier chunks and the values that cross a chunk boundary;
4. join the summaries back on (key, chunk) and combine.

The result equals the single-window computation; only the work is spread over chunks.

Chunk widths adapt to the data: keys whose busiest base chunk (an hour by default) holds more than
``target_rows`` rows get a proportionally finer grain, down to a microsecond, so a chunk of any key
holds about ``target_rows`` rows or fewer. Finding them is one partial aggregate over (key, time)
columns; the list of such keys is at most (rows / target_rows) long.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

DEFAULT_CHUNK_SECONDS = 3600
DEFAULT_TARGET_ROWS = 1_000_000


def with_chunks(df: DataFrame, keys: list[str], ts: str, chunk_seconds: int, target_rows: int | None) -> DataFrame:
    """Add ``_chunk``: the row's time chunk, with a finer grain for keys whose chunks are too full.

    Rows are dealt out by key and chunk. Left to itself, Spark keeps the partitioning by key of the join
    before and computes the windows of all of a key's chunks in one task.
    """
    base_us = chunk_seconds * 1_000_000
    t = F.unix_micros(F.col(ts))
    if target_rows is None:
        return df.withColumn("_chunk", F.floor(t / base_us)).repartition(*keys, "_chunk")
    peaks = (
        df.groupBy(*keys, F.floor(t / base_us).alias("_base"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > target_rows)
        .groupBy(*keys)
        .agg(F.max("_n").alias("_peak"))
    )
    grains = peaks.select(*keys, F.greatest(F.lit(1), F.floor(F.lit(base_us * target_rows) / F.col("_peak"))).alias("_grain"))
    out = df.join(grains, keys, "left")
    return out.withColumn("_chunk", F.floor(t / F.coalesce(F.col("_grain"), F.lit(base_us)))).drop("_grain").repartition(*keys, "_chunk")


def sessionize(
    df: DataFrame,
    key: str,
    ts: str,
    gap_seconds: int = 1800,
    session_col: str = "session_no",
    chunk_seconds: int = DEFAULT_CHUNK_SECONDS,
    target_rows: int | None = DEFAULT_TARGET_ROWS,
) -> DataFrame:
    """Number each key's sessions from 1 in time order.

    A session starts at the key's first row and at every row whose gap to the previous row is
    strictly greater than ``gap_seconds``; a gap of exactly the timeout stays in the session.
    Rows with equal times are interchangeable, so ties need no further ordering.
    """
    gap_us = gap_seconds * 1_000_000
    x = with_chunks(df, [key], ts, chunk_seconds, target_rows).withColumn("_t", F.unix_micros(F.col(ts)))
    local = Window.partitionBy(key, "_chunk").orderBy("_t")
    x = x.withColumn("_prev", F.lag("_t").over(local))
    x = x.withColumn(
        "_start", F.when(F.col("_prev").isNotNull() & (F.col("_t") - F.col("_prev") > gap_us), 1).otherwise(0)
    ).withColumn("_cum", F.sum("_start").over(local.rowsBetween(Window.unboundedPreceding, 0)))

    chunks = x.groupBy(key, "_chunk").agg(
        F.min("_t").alias("_first_t"), F.max("_t").alias("_last_t"), F.sum("_start").alias("_inner_starts")
    )
    across = Window.partitionBy(key).orderBy("_chunk")
    prev_last = F.lag("_last_t").over(across)
    chunks = chunks.withColumn(
        "_first_start", F.when(prev_last.isNull() | (F.col("_first_t") - prev_last > gap_us), 1).otherwise(0)
    )
    chunks = chunks.withColumn(
        "_offset",
        F.coalesce(
            F.sum(F.col("_inner_starts") + F.col("_first_start")).over(
                across.rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).select(key, "_chunk", "_offset", "_first_start")

    out = x.join(chunks, [key, "_chunk"])
    return out.withColumn(
        session_col, (F.col("_offset") + F.col("_first_start") + F.col("_cum")).cast("int")
    ).drop("_t", "_chunk", "_prev", "_start", "_cum", "_offset", "_first_start")


def ordered_steps(
    df: DataFrame,
    keys: list[str],
    ts: str,
    tiebreak: str,
    value: str,
    step_col: str = "step",
    next_col: str = "next_value",
    chunk_seconds: int = DEFAULT_CHUNK_SECONDS,
    target_rows: int | None = DEFAULT_TARGET_ROWS,
) -> DataFrame:
    """1-based position of each row within ``keys`` ordered by (``ts``, ``tiebreak``), and the next
    row's ``value`` (null for the last row of the group)."""
    order = [F.col(ts), F.col(tiebreak)]
    x = with_chunks(df, keys, ts, chunk_seconds, target_rows)
    local = Window.partitionBy(*keys, "_chunk").orderBy(*order)
    x = x.withColumn("_rn", F.row_number().over(local)).withColumn("_next_local", F.lead(value).over(local))

    chunks = x.groupBy(*keys, "_chunk").agg(
        F.count(F.lit(1)).alias("_cnt"),
        F.min_by(F.col(value), F.struct(*order)).alias("_first_value"),
    )
    across = Window.partitionBy(*keys).orderBy("_chunk")
    chunks = chunks.select(
        *keys,
        "_chunk",
        "_cnt",
        F.coalesce(F.sum("_cnt").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
        F.lead("_first_value").over(across).alias("_next_first"),
    )
    out = x.join(chunks, [*keys, "_chunk"])
    return out.select(
        *[c for c in df.columns],
        (F.col("_rn") + F.col("_offset")).cast("int").alias(step_col),
        F.when(F.col("_rn") == F.col("_cnt"), F.col("_next_first")).otherwise(F.col("_next_local")).alias(next_col),
    )


def as_of(
    events: DataFrame,
    states: DataFrame,
    key: str,
    ts: str,
    chunk_seconds: int = DEFAULT_CHUNK_SECONDS,
    target_rows: int | None = DEFAULT_TARGET_ROWS,
    extend_first: bool = True,
) -> DataFrame:
    """Give every event the columns of its key's latest state at or before the event's time.

    Both sides have ``key`` and ``ts``; the other columns of ``states`` are added to ``events`` and must not
    occur there. Events before the first state of their key take that one, and events of keys without any
    state are left out; without ``extend_first`` both stay, with nulls. States and events are sorted together per chunk, so neither a busy key nor one
    with very many states is joined row by row.
    """
    added = [c for c in states.columns if c not in (key, ts)]
    both = events.unionByName(states.where(F.col(ts).isNotNull()).select(key, ts, F.struct(*added).alias("_state")), allowMissingColumns=True)
    x = with_chunks(both, [key], ts, chunk_seconds, target_rows)
    is_event = F.col("_state").isNull()
    local = Window.partitionBy(key, "_chunk").orderBy(ts, is_event).rowsBetween(Window.unboundedPreceding, 0)
    x = x.withColumn("_local", F.last("_state", ignorenulls=True).over(local))

    at = F.when(~is_event, F.col(ts))
    chunks = x.groupBy(key, "_chunk").agg(F.min_by("_state", at).alias("_first"), F.max_by("_state", at).alias("_last"))
    across = Window.partitionBy(key).orderBy("_chunk")
    before = F.last("_last", ignorenulls=True).over(across.rowsBetween(Window.unboundedPreceding, -1))
    first = F.first("_first", ignorenulls=True).over(across.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    chunks = chunks.select(key, "_chunk", (F.coalesce(before, first) if extend_first else before).alias("_carried"))
    found = F.coalesce("_local", "_carried").alias("_state")
    out = x.where(is_event).drop("_state").join(chunks, [key, "_chunk"], "left").select(*events.columns, found)
    return (out.where("_state is not null") if extend_first else out).select(*events.columns, "_state.*")
