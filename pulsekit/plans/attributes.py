"""Attributes of feed users over time, and activity counted under the attributes that held at that moment.

A user's gender, age and OS are repeated on every feed row and change now and then. Joining activity to
every tuple seen lately counts such a user several times. Here the rows become periods of validity, and
an as-of join gives each action exactly one of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsekit.operators.sequences import DEFAULT_CHUNK_SECONDS, DEFAULT_TARGET_ROWS, as_of, ordered_steps
from pulsekit.plans.feed import DAILY_SLICES_SCHEMA, SLICE_DIMENSIONS, SLICE_MEASURES
from pulsekit.session import materialize, output_dir
from pulsekit.sources.sinks import read_partitions, replace_partitions
from pulsekit.sources.tables import read_table


def user_attribute_history(
    feed: DataFrame, chunk_seconds: int = DEFAULT_CHUNK_SECONDS, target_rows: int | None = DEFAULT_TARGET_ROWS
) -> DataFrame:
    """Periods in which a user's gender, age and OS stayed the same, by the times of the feed rows.

    ``valid_to`` is where the user's next period begins, null for the current one. If rows of the same
    moment differ, the largest tuple counts. A tuple that returns after another one starts a new period.
    Times are compared within time chunks and across their edges, so a busy user is spread over tasks.
    """
    steps = lambda rows, value, into: ordered_steps(rows, ["user_id"], "time", "time", value, next_col=into, chunk_seconds=chunk_seconds, target_rows=target_rows)
    held = F.struct(*SLICE_DIMENSIONS)
    moments = feed.groupBy("user_id", "time").agg(F.max(held).alias("held")).withColumn("row", F.struct("time", "held"))
    following = steps(moments, "row", "next")
    first = F.when(F.col("step") == 1, F.col("row"))
    changed = F.when(~F.col("next.held").eqNullSafe(F.col("held")), F.col("next"))
    starts = following.select("user_id", F.explode(F.array_compact(F.array(first, changed))).alias("row")).select("user_id", "row.*")
    return steps(starts, "time", "valid_to").select("user_id", "held.*", F.col("time").alias("valid_from"), "valid_to")


def daily_slices_as_of(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Daily activity by gender, by age and by OS, every action under its user's attributes at that time.

    A message counts for its sender as sent and for its receiver as received. Activity before a user's
    first feed row counts under the first attributes, and users without feed rows count nowhere.
    """
    row = lambda user, kind: [F.col(user).alias("user_id"), "time", kind.alias("kind"), F.col("user_id").alias("sender"), "receiver_id"]
    nobody = F.lit(None).cast("long")
    actions = feed.select("user_id", "time", F.col("action").alias("kind"), nobody.alias("sender"), nobody.alias("receiver_id"))
    actions = actions.union(messages.select(*row("user_id", F.lit("sent")))).union(messages.select(*row("receiver_id", F.lit("received"))))
    periods = materialize(user_attribute_history(feed)).select("user_id", F.col("valid_from").alias("time"), *SLICE_DIMENSIONS)

    by = [F.to_date("time").alias("event_date"), "kind", "sender", "receiver_id"]
    counted = as_of(actions, periods, "user_id", "time").groupBy(*by, *SLICE_DIMENSIONS).agg(F.count("*").alias("n"))
    slices = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("dimension_value")) for d in SLICE_DIMENSIONS])
    pairs = (
        counted.select("event_date", "kind", "sender", "receiver_id", "n", F.inline(slices))
        .where("dimension_value is not null")
        .groupBy("event_date", "dimension", "dimension_value", "kind", "sender", "receiver_id")
        .agg(F.sum("n").alias("n"))
    )
    total = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("n"))), F.lit(0))
    measures = [total("view"), total("like"), total("received"), total("sent"), F.count_if(F.col("kind") == "received"), F.count_if(F.col("kind") == "sent")]
    named = [measure.alias(name) for measure, name in zip(measures, SLICE_MEASURES)]
    return pairs.groupBy("event_date", "dimension", "dimension_value").agg(*named)


def user_attribute_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_attribute_history(read_table(spark, tables_dir, "feed_actions"))


def daily_slices_as_of_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute all days of the tables, replace their partitions and return them as stored."""
    slices = materialize(daily_slices_as_of(read_table(spark, tables_dir, "feed_actions"), read_table(spark, tables_dir, "message_actions")))
    path = output_dir(spark, "daily_slices_as_of")
    replace_partitions(slices.repartition("event_date"), path, ["event_date"])
    days = slices.select("event_date").distinct()
    return read_partitions(spark, path, DAILY_SLICES_SCHEMA).join(days, "event_date", "left_semi")


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------------------------

USER_ATTRIBUTE_HISTORY_SQL = """
WITH moments AS (
  SELECT user_id, "time", gender, age, os FROM feed_actions
  QUALIFY row_number() OVER (PARTITION BY user_id, "time" ORDER BY gender DESC, age DESC, os DESC) = 1
), marked AS (
  SELECT *, lag(concat_ws('|', gender, age, os)) OVER (PARTITION BY user_id ORDER BY "time") AS before FROM moments
)
SELECT user_id, gender, age, os, "time" AS valid_from, lead("time") OVER (PARTITION BY user_id ORDER BY "time") AS valid_to
FROM marked WHERE before IS DISTINCT FROM concat_ws('|', gender, age, os)
"""

DAILY_SLICES_AS_OF_SQL = f"""
WITH periods AS (
  SELECT user_id, gender, age, os,
         CASE WHEN valid_from = min(valid_from) OVER (PARTITION BY user_id) THEN TIMESTAMPTZ '1900-01-01 00:00:00+00' ELSE valid_from END AS valid_from
  FROM ({USER_ATTRIBUTE_HISTORY_SQL})
), actions AS (
  SELECT user_id, "time", action AS kind, NULL AS pair FROM feed_actions
  UNION ALL SELECT user_id, "time", 'sent', concat(user_id, '-', receiver_id) FROM message_actions
  UNION ALL SELECT receiver_id, "time", 'received', concat(user_id, '-', receiver_id) FROM message_actions
), placed AS (
  SELECT a.*, CAST(a."time" AS DATE) AS event_date, gender, age, os
  FROM actions a ASOF JOIN periods p ON a.user_id = p.user_id AND a."time" >= p.valid_from
), slices AS (
  SELECT *, 'gender' AS dimension, CAST(gender AS VARCHAR) AS dimension_value FROM placed
  UNION ALL SELECT *, 'age', CAST(age AS VARCHAR) FROM placed
  UNION ALL SELECT *, 'os', os FROM placed
)
SELECT event_date, dimension, dimension_value,
       count(*) FILTER (WHERE kind = 'view') AS views, count(*) FILTER (WHERE kind = 'like') AS likes,
       count(*) FILTER (WHERE kind = 'received') AS messages_received, count(*) FILTER (WHERE kind = 'sent') AS messages_sent,
       count(DISTINCT pair) FILTER (WHERE kind = 'received') AS users_received, count(DISTINCT pair) FILTER (WHERE kind = 'sent') AS users_sent
FROM slices GROUP BY 1, 2, 3
"""
