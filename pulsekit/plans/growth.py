"""Weekly growth of the feed's audience, kept up to date from stored weeks instead of the whole feed.

Each week is stored once as bitmaps of user ids, 32,768 ids to a row: who was active, and who has ever been.
A new week needs its own feed rows and the week before. Retained, new and returning users follow from sizes
of unions of neighbouring weeks, so no list of users is joined or compared.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pulsekit.functions.expressions import instant, week_start
from pulsekit.session import output_dir
from pulsekit.sources.sinks import read_partitions, replace_partitions
from pulsekit.sources.tables import read_table

STORED = "bucket long, active binary, known binary, week date"
WEEK = dt.timedelta(days=7)


def stored_weeks(spark: SparkSession, path: str) -> DataFrame:
    return read_partitions(spark, path, spark.createDataFrame([], STORED).schema)


def store_week(feed: DataFrame, week: dt.date, path: str) -> None:
    """Store the users of the week that begins on ``week``; a rerun replaces it. The week before must be stored."""
    inside = (F.col("time") >= F.lit(instant(week))) & (F.col("time") < F.lit(instant(week + WEEK)))
    active = feed.where(inside).groupBy(F.bitmap_bucket_number("user_id").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("user_id")).alias("active"))
    before = stored_weeks(feed.sparkSession, path).where(F.col("week") == F.lit(week - WEEK)).select("bucket", F.lit(None).cast("binary"), "known")
    users = active.select("bucket", "active", F.col("active").alias("known")).union(before).groupBy("bucket")
    rows = users.agg(F.max("active").alias("active"), F.bitmap_or_agg("known").alias("known"))
    replace_partitions(rows.withColumn("week", F.lit(week)), path, ["week"])


def update_weeks(feed: DataFrame, path: str) -> None:
    """Store the weeks that are new since the last run, and the last stored one again, as it may have grown."""
    last = stored_weeks(feed.sparkSession, path).agg(F.max("week")).first()[0]
    fresh = feed if last is None else feed.where(F.col("time") >= F.lit(instant(last)))
    week, end = fresh.agg(F.min(week_start("time")), F.max(week_start("time"))).first()
    week = last or week
    while week and end and week <= end:
        store_week(fresh, week, path)
        week += WEEK


def weekly_user_growth(stored: DataFrame) -> DataFrame:
    """Active users of each stored week: retained from the week before, first-time or returned, and those gone."""
    size = lambda bitmap: F.coalesce(F.sum(F.bitmap_count(bitmap)), F.lit(0))
    weeks = stored.groupBy("week").agg(size("active").alias("active"), size("known").alias("known"))
    users = stored.where("active is not null")
    both = users.select("week", "bucket", "active").union(users.select(F.date_add("week", 7), "bucket", "active"))
    either = both.groupBy("week", "bucket").agg(F.bitmap_or_agg("active").alias("active")).groupBy("week").agg(size("active").alias("either"))
    order = Window.orderBy("week")  # one row per week
    before = lambda column: F.coalesce(F.lag(column).over(order), F.lit(0))
    sized = weeks.join(either, "week", "left").na.fill(0).select("*", before("active").alias("previous"), (F.col("known") - before("known")).alias("first_time"))
    retained = F.col("active") + F.col("previous") - F.col("either")
    return sized.select(
        "week", "active", retained.alias("retained"), "first_time",
        (F.col("active") - retained - F.col("first_time")).alias("returned"), (retained - F.col("previous")).alias("gone"),
    )


def weekly_user_growth_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bring the stored weeks of these tables up to date and report all of them."""
    path = output_dir(spark, "weekly_users", hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12])
    update_weeks(read_table(spark, tables_dir, "feed_actions"), path)
    return weekly_user_growth(stored_weeks(spark, path))


WEEKLY_USER_GROWTH_SQL = """
WITH active AS (SELECT DISTINCT user_id, CAST(date_trunc('week', "time") AS DATE) AS week FROM feed_actions),
marked AS (SELECT *, lag(week) OVER (PARTITION BY user_id ORDER BY week) AS before FROM active),
weeks AS (SELECT CAST(unnest(generate_series(min(week), max(week), INTERVAL 7 DAY)) AS DATE) AS week FROM active)
SELECT w.week, count(m.user_id) AS active, count(*) FILTER (WHERE before = w.week - 7) AS retained,
       count(*) FILTER (WHERE m.user_id IS NOT NULL AND before IS NULL) AS first_time, count(*) FILTER (WHERE before < w.week - 7) AS returned,
       count(*) FILTER (WHERE before = w.week - 7) - (SELECT count(*) FROM active a WHERE a.week = w.week - 7) AS gone
FROM weeks w LEFT JOIN marked m ON m.week = w.week GROUP BY w.week
"""
