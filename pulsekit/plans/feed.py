"""Social-feed activity: the daily per-user ETL, daily KPIs, the KPI digest and weekly user flow.

Inputs are the raw ``feed_actions`` (one row per view or like) and ``message_actions`` (one row per
message, ``user_id`` the sender) tables. Every plan aggregates before it joins: per-user or per-day
summaries are built with partial (map-side) aggregation, so the single automated account that holds
a tenth of the feed collapses to one row per partition before any shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructField, StructType
from pyspark.sql.window import Window

from pulsekit.functions.expressions import instant, ratio, week_start
from pulsekit.session import output_dir
from pulsekit.sources.sinks import read_partitions, replace_partitions
from pulsekit.sources.tables import read_table

SLICE_DIMENSIONS = ["gender", "age", "os"]
SLICE_MEASURES = ["views", "likes", "messages_received", "messages_sent", "users_received", "users_sent"]

DAILY_SLICES_SCHEMA = StructType(
    [
        StructField("event_date", DateType()),
        StructField("dimension", StringType()),
        StructField("dimension_value", StringType()),
        *[StructField(m, LongType()) for m in SLICE_MEASURES],
    ]
)


def _date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def _day_range(ts: str, first_day: dt.date, last_day: dt.date):
    """Half-open raw-time range covering whole UTC days; pushes down to the Parquet scan."""
    return (F.col(ts) >= F.lit(instant(first_day))) & (F.col(ts) < F.lit(instant(last_day + dt.timedelta(days=1))))


# ---------------------------------------------------------------------------------------------
# Per-user activity of a day (or of every day of a range)
# ---------------------------------------------------------------------------------------------


def user_feed_activity(feed: DataFrame, first_day, last_day=None) -> DataFrame:
    """Likes and views per (day, user) over whole UTC days; one row per user active that day."""
    first_day = _date(first_day)
    last_day = _date(last_day) if last_day else first_day
    return (
        feed.where(_day_range("time", first_day, last_day))
        .groupBy(F.to_date("time").alias("event_date"), "user_id")
        .agg(
            F.count_if(F.col("action") == "like").alias("likes"),
            F.count_if(F.col("action") == "view").alias("views"),
        )
    )


def user_message_activity(messages: DataFrame, first_day, last_day=None) -> DataFrame:
    """Messages sent and received per (day, user), with distinct counterparts each way.

    Each message becomes a 'sent' row for its sender and a 'received' row for its receiver (one
    scan, an ``explode`` of two structs). Counting goes in two steps: rows per (day, user, side,
    peer), then per (day, user). The first step spreads a heavily messaged account over its many
    peers; the second only sees one row per peer.
    """
    first_day = _date(first_day)
    last_day = _date(last_day) if last_day else first_day
    sides = F.explode(
        F.array(
            F.struct(F.col("user_id").alias("user"), F.col("receiver_id").alias("peer"), F.lit(True).alias("sent")),
            F.struct(F.col("receiver_id").alias("user"), F.col("user_id").alias("peer"), F.lit(False).alias("sent")),
        )
    ).alias("e")
    per_peer = (
        messages.where(_day_range("time", first_day, last_day))
        .select(F.to_date("time").alias("event_date"), sides)
        .groupBy("event_date", F.col("e.user").alias("user_id"), F.col("e.sent").alias("sent"), F.col("e.peer").alias("peer"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_peer.groupBy("event_date", "user_id").agg(
        F.coalesce(F.sum(F.when(F.col("sent"), F.col("n"))), F.lit(0)).alias("messages_sent"),
        F.count_if(F.col("sent")).alias("users_sent"),
        F.coalesce(F.sum(F.when(~F.col("sent"), F.col("n"))), F.lit(0)).alias("messages_received"),
        F.count_if(~F.col("sent")).alias("users_received"),
    )


def user_attributes(feed: DataFrame, as_of, days: int = 8) -> DataFrame:
    """Distinct (user_id, gender, age, os) over the ``days`` UTC dates before ``as_of``."""
    as_of = _date(as_of)
    return (
        feed.where(_day_range("time", as_of - dt.timedelta(days=days), as_of - dt.timedelta(days=1)))
        .select("user_id", "gender", "age", "os")
        .distinct()
    )


def _attributes_by_day(feed: DataFrame, first_day: dt.date, last_day: dt.date, days: int = 8) -> DataFrame:
    """For each report day in the range, the attribute tuples seen in its ``days``-day look-back.

    Tuples are made distinct per feed date first, then each dated tuple is copied to the ``days``
    report days whose look-back covers it, and made distinct again.
    """
    per_date = (
        feed.where(_day_range("time", first_day - dt.timedelta(days=days - 1), last_day))
        .select(F.to_date("time").alias("seen"), "user_id", "gender", "age", "os")
        .distinct()
    )
    covered = per_date.select(
        F.explode(F.sequence(F.col("seen"), F.date_add("seen", days - 1))).alias("event_date"),
        "user_id",
        "gender",
        "age",
        "os",
    )
    return covered.where(
        (F.col("event_date") >= F.lit(first_day)) & (F.col("event_date") <= F.lit(last_day))
    ).distinct()


def merge_activity(feed_activity: DataFrame, message_activity: DataFrame) -> DataFrame:
    """Full outer join of feed and message activity on (day, user), absent measures as 0."""
    merged = feed_activity.join(message_activity, ["event_date", "user_id"], "full")
    return merged.select(
        "event_date",
        "user_id",
        *[F.coalesce(F.col(m), F.lit(0)).cast("long").alias(m) for m in ["likes", "views"]],
        *[
            F.coalesce(F.col(m), F.lit(0)).cast("long").alias(m)
            for m in ["messages_sent", "users_sent", "messages_received", "users_received"]
        ],
    )


def user_activity_merge(feed: DataFrame, messages: DataFrame, day) -> DataFrame:
    """Per-user activity of ``day`` with each attribute tuple of the look-back attached (left join)."""
    day = _date(day)
    activity = merge_activity(user_feed_activity(feed, day), user_message_activity(messages, day))
    attrs = user_attributes(feed, day + dt.timedelta(days=1))
    return activity.drop("event_date").join(attrs, "user_id", "left").select(
        "user_id", "gender", "age", "os", "likes", "views",
        "messages_sent", "users_sent", "messages_received", "users_received",
    )


def daily_slices(feed: DataFrame, messages: DataFrame, first_day, last_day=None, lookback_days: int = 8) -> DataFrame:
    """Activity of every day in [first_day, last_day] summed by gender, by age and by OS.

    One plan for any number of days: activity and attribute tuples are keyed by (day, user), joined
    once, and summed with a single ``GROUPING SETS`` aggregate over (day, gender), (day, age) and
    (day, os). A user with two tuples contributes twice; one with no tuple contributes nothing.
    """
    first_day = _date(first_day)
    last_day = _date(last_day) if last_day else first_day
    activity = merge_activity(
        user_feed_activity(feed, first_day, last_day), user_message_activity(messages, first_day, last_day)
    )
    attrs = _attributes_by_day(feed, first_day, last_day, lookback_days)
    joined = activity.join(attrs, ["event_date", "user_id"], "inner")
    grouped = joined.groupingSets(
        [["event_date", d] for d in SLICE_DIMENSIONS], "event_date", *SLICE_DIMENSIONS
    ).agg(
        F.grouping_id().alias("_gid"),
        *[F.sum(m).cast("long").alias(m) for m in SLICE_MEASURES],
    )
    n = len(SLICE_DIMENSIONS)
    dimension = F.lit(None).cast("string")
    value = F.lit(None).cast("string")
    for i, d in enumerate(SLICE_DIMENSIONS):
        gid = sum(1 << (n - 1 - j) for j in range(n) if j != i)
        dimension = F.when(F.col("_gid") == gid, F.lit(d)).otherwise(dimension)
        value = F.when(F.col("_gid") == gid, F.col(d).cast("string")).otherwise(value)
    return (
        grouped.select("event_date", dimension.alias("dimension"), value.alias("dimension_value"), *SLICE_MEASURES)
        .where(F.col("dimension_value").isNotNull())
    )


def daily_slices_path(spark: SparkSession) -> str:
    return output_dir(spark, "daily_user_slices")


def load_daily_slices(slices: DataFrame, path: str, first_day, last_day=None) -> None:
    """Write slices as ``event_date`` partitions; a rerun replaces each day of the range as a whole, empty ones too.

    A day's slices are a few hundred rows at most (one per dimension value), so rows are first
    gathered by day: one file per partition instead of one per task and day.
    """
    rows = slices.select(*DAILY_SLICES_SCHEMA.fieldNames()).repartition("event_date")
    first_day, last_day = _date(first_day), _date(last_day or first_day)
    replace_partitions(rows, path, ["event_date"], [first_day + dt.timedelta(days=i) for i in range((last_day - first_day).days + 1)])


# ---------------------------------------------------------------------------------------------
# Daily KPIs, digest and weekly flow
# ---------------------------------------------------------------------------------------------


def daily_kpis(feed: DataFrame, messages: DataFrame, as_of, days: int = 8) -> DataFrame:
    """Per UTC day of the ``days`` before ``as_of``: DAU, views, likes, CTR, organic/ad users, messages.

    Distinct users are counted in two steps (per (day, user) flags, then counts per day) instead of
    three separate distinct aggregates, which would triple the rows shuffled.
    """
    as_of = _date(as_of)
    first, last = as_of - dt.timedelta(days=days), as_of - dt.timedelta(days=1)
    per_user = (
        feed.where(_day_range("time", first, last))
        .groupBy(F.to_date("time").alias("day"), "user_id")
        .agg(
            F.count_if(F.col("action") == "view").alias("views"),
            F.count_if(F.col("action") == "like").alias("likes"),
            F.bool_or(F.col("source") == "organic").alias("organic"),
            F.bool_or(F.col("source") == "ads").alias("ads"),
        )
    )
    per_day = per_user.groupBy("day").agg(
        F.count(F.lit(1)).alias("dau"),
        F.sum("views").cast("long").alias("views"),
        F.sum("likes").cast("long").alias("likes"),
        F.count_if(F.col("organic")).alias("organic_users"),
        F.count_if(F.col("ads")).alias("ads_users"),
    )
    msgs = (
        messages.where(_day_range("time", first, last))
        .groupBy(F.to_date("time").alias("day"))
        .agg(F.count(F.lit(1)).alias("messages"))
    )
    return per_day.join(msgs, "day", "left").select(
        "day",
        "dau",
        "views",
        "likes",
        ratio("likes", "views", 2).alias("ctr"),
        "organic_users",
        "ads_users",
        F.coalesce(F.col("messages"), F.lit(0)).alias("messages"),
    )


def kpi_digest(kpis: DataFrame, report_date) -> DataFrame:
    """One outbox row with the report text for ``report_date``; no row if the day has no KPIs."""
    report_date = _date(report_date)
    message = F.format_string(
        "KPI report for %s\nDAU: %d\nViews: %d\nLikes: %d\nCTR: %.2f\nMessages: %d",
        F.date_format("day", "yyyy-MM-dd"),
        F.col("dau"),
        F.col("views"),
        F.col("likes"),
        F.coalesce(F.col("ctr"), F.lit(float("nan"))),
        F.col("messages"),
    )
    return kpis.where(F.col("day") == F.lit(report_date)).select(
        F.col("day").alias("report_date"), "dau", "views", "likes", "ctr", "messages", message.alias("message")
    )


def _user_weeks(feed: DataFrame) -> DataFrame:
    return feed.select("user_id", week_start("time").alias("week")).distinct()


def _user_statuses(feed: DataFrame, as_of) -> DataFrame:
    """``user_id, this_week, status`` for every week in which a user is new, retained or gone.

    Users are reduced to distinct (user, week) first, so the window that looks at a user's previous
    and next active week sees at most one row per week, whatever the user's event volume.
    """
    as_of = _date(as_of)
    dropped_week = week_start(F.lit(as_of)) + F.expr("INTERVAL 7 DAYS")
    w = Window.partitionBy("user_id").orderBy("week")
    weeks = _user_weeks(feed).select(
        "user_id", "week", F.lag("week").over(w).alias("prev"), F.lead("week").over(w).alias("next")
    )
    after = F.date_add("week", 7)
    return weeks.select(
        "user_id",
        F.explode(
            F.array_compact(
                F.array(
                    F.struct(
                        F.col("week").alias("this_week"),
                        F.when(F.col("prev") == F.date_sub("week", 7), F.lit("retained"))
                        .otherwise(F.lit("new"))
                        .alias("status"),
                    ),
                    F.when(
                        (F.col("next").isNull() | (F.col("next") != after)) & (after != dropped_week),
                        F.struct(after.alias("this_week"), F.lit("gone").alias("status")),
                    ),
                )
            )
        ).alias("s"),
    ).select("user_id", "s.this_week", "s.status")


def _flow(statuses: DataFrame, users) -> DataFrame:
    counted = statuses.groupBy("this_week", "status").agg(users.cast("long").alias("n"))
    return counted.select(
        "this_week",
        F.date_sub("this_week", 7).alias("previous_week"),
        "status",
        F.when(F.col("status") == "gone", -F.col("n")).otherwise(F.col("n")).alias("num_users"),
    )


def weekly_user_flow(feed: DataFrame, as_of) -> DataFrame:
    """New, retained and gone users per Monday-week over the whole feed."""
    return _flow(_user_statuses(feed, as_of), F.count(F.lit(1)))


def weekly_user_flow_approx(feed: DataFrame, as_of, lg_config_k: int = 14) -> DataFrame:
    """Weekly flow with HyperLogLog estimates of the users of each status, within about 1 %.

    Each status has its own sketch. Differences of whole-week sketches would be cheaper, but their error
    is that of the whole week, which is far too much for a small group.
    """
    return _flow(_user_statuses(feed, as_of), F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_config_k)))


def weekly_flow_matrix(flow: DataFrame) -> DataFrame:
    """One row per week with retained, new and gone side by side; absent statuses are 0."""
    return (
        flow.groupBy("this_week")
        .pivot("status", ["retained", "new", "gone"])
        .agg(F.first("num_users"))
        .na.fill(0, ["retained", "new", "gone"])
        .select("this_week", *[F.col(c).cast("long").alias(c) for c in ["retained", "new", "gone"]])
    )


# ---------------------------------------------------------------------------------------------
# Jobs over the raw tables
# ---------------------------------------------------------------------------------------------

REPORT_AS_OF = "2024-03-01"
REPORT_DAY = "2024-02-29"


def _feed(spark, tables_dir):
    return read_table(spark, tables_dir, "feed_actions")


def _messages(spark, tables_dir):
    return read_table(spark, tables_dir, "message_actions")


def user_feed_activity_job(spark: SparkSession, tables_dir: str, day: str = REPORT_DAY) -> DataFrame:
    return user_feed_activity(_feed(spark, tables_dir), day).select("user_id", "likes", "views")


def user_message_activity_job(spark: SparkSession, tables_dir: str, day: str = REPORT_DAY) -> DataFrame:
    return user_message_activity(_messages(spark, tables_dir), day).select(
        "user_id", "messages_sent", "users_sent", "messages_received", "users_received"
    )


def user_attributes_job(spark: SparkSession, tables_dir: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    return user_attributes(_feed(spark, tables_dir), as_of)


def user_activity_merge_job(spark: SparkSession, tables_dir: str, day: str = REPORT_DAY) -> DataFrame:
    return user_activity_merge(_feed(spark, tables_dir), _messages(spark, tables_dir), day)


def daily_user_slices_etl_job(spark: SparkSession, tables_dir: str, day: str = REPORT_DAY) -> DataFrame:
    """The daily ETL: compute one day's slices, replace that day's partition, return it as stored."""
    slices = daily_slices(_feed(spark, tables_dir), _messages(spark, tables_dir), day)
    path = daily_slices_path(spark)
    load_daily_slices(slices, path, day)
    return read_partitions(spark, path, DAILY_SLICES_SCHEMA).where(F.col("event_date") == F.lit(_date(day)))


def daily_slices_backfill_job(
    spark: SparkSession, tables_dir: str, first_day: str = "2024-02-01", last_day: str = REPORT_DAY
) -> DataFrame:
    """Rebuild every day of a range in one plan; each day's partition is replaced as a whole."""
    slices = daily_slices(_feed(spark, tables_dir), _messages(spark, tables_dir), first_day, last_day)
    path = output_dir(spark, "daily_user_slices_backfill")
    load_daily_slices(slices, path, first_day, last_day)
    return read_partitions(spark, path, DAILY_SLICES_SCHEMA).where(
        F.col("event_date").between(F.lit(_date(first_day)), F.lit(_date(last_day)))
    )


def daily_kpis_job(spark: SparkSession, tables_dir: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    return daily_kpis(_feed(spark, tables_dir), _messages(spark, tables_dir), as_of)


KPI_DIGEST_SCHEMA = StructType(
    [
        StructField("report_date", DateType()),
        StructField("dau", LongType()),
        StructField("views", LongType()),
        StructField("likes", LongType()),
        StructField("ctr", DoubleType()),
        StructField("messages", LongType()),
        StructField("message", StringType()),
    ]
)


def kpi_digest_job(spark: SparkSession, tables_dir: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Write yesterday's digest to the outbox (one partition per report date) and return it."""
    report_date = _date(as_of) - dt.timedelta(days=1)
    kpis = daily_kpis(_feed(spark, tables_dir), _messages(spark, tables_dir), as_of, days=1)
    digest = kpi_digest(kpis, report_date)
    path = output_dir(spark, "kpi_outbox")
    replace_partitions(digest, path, ["report_date"], [report_date])
    return read_partitions(spark, path, KPI_DIGEST_SCHEMA).where(F.col("report_date") == F.lit(report_date))


def weekly_user_flow_job(spark: SparkSession, tables_dir: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    return weekly_user_flow(_feed(spark, tables_dir), as_of)


def weekly_flow_matrix_job(spark: SparkSession, tables_dir: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    return weekly_flow_matrix(weekly_user_flow(_feed(spark, tables_dir), as_of))


def weekly_user_flow_approx_job(spark: SparkSession, tables_dir: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    return weekly_user_flow_approx(_feed(spark, tables_dir), as_of)


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the jobs above return
# ---------------------------------------------------------------------------------------------

USER_FEED_ACTIVITY_SQL = """
SELECT user_id,
       count(*) FILTER (WHERE action = 'like') AS likes,
       count(*) FILTER (WHERE action = 'view') AS views
FROM feed_actions
WHERE CAST(timezone('UTC', "time") AS DATE) = DATE '2024-02-29'
GROUP BY user_id
"""

USER_MESSAGE_ACTIVITY_SQL = """
WITH m AS (
  SELECT user_id, receiver_id FROM message_actions
  WHERE CAST(timezone('UTC', "time") AS DATE) = DATE '2024-02-29'
), sent AS (
  SELECT user_id, count(*) AS messages_sent, count(DISTINCT receiver_id) AS users_sent FROM m GROUP BY user_id
), recv AS (
  SELECT receiver_id AS user_id, count(*) AS messages_received, count(DISTINCT user_id) AS users_received
  FROM m GROUP BY receiver_id
)
SELECT coalesce(s.user_id, r.user_id) AS user_id,
       coalesce(messages_sent, 0) AS messages_sent, coalesce(users_sent, 0) AS users_sent,
       coalesce(messages_received, 0) AS messages_received, coalesce(users_received, 0) AS users_received
FROM sent s FULL OUTER JOIN recv r ON s.user_id = r.user_id
"""

USER_ATTRIBUTES_SQL = """
SELECT DISTINCT user_id, gender, age, os FROM feed_actions
WHERE CAST(timezone('UTC', "time") AS DATE) BETWEEN DATE '2024-02-22' AND DATE '2024-02-29'
"""

USER_ACTIVITY_MERGE_SQL = f"""
WITH fa AS ({USER_FEED_ACTIVITY_SQL}), ma AS ({USER_MESSAGE_ACTIVITY_SQL}), atr AS ({USER_ATTRIBUTES_SQL}),
act AS (
  SELECT coalesce(fa.user_id, ma.user_id) AS user_id,
         coalesce(likes, 0) AS likes, coalesce(views, 0) AS views,
         coalesce(messages_sent, 0) AS messages_sent, coalesce(users_sent, 0) AS users_sent,
         coalesce(messages_received, 0) AS messages_received, coalesce(users_received, 0) AS users_received
  FROM fa FULL OUTER JOIN ma ON fa.user_id = ma.user_id
)
SELECT act.user_id, atr.gender, atr.age, atr.os, likes, views, messages_sent, users_sent,
       messages_received, users_received
FROM act LEFT JOIN atr ON act.user_id = atr.user_id
"""

DAILY_USER_SLICES_SQL = f"""
WITH m AS ({USER_ACTIVITY_MERGE_SQL}), j AS (SELECT * FROM m WHERE os IS NOT NULL OR gender IS NOT NULL OR age IS NOT NULL),
s AS (
  SELECT 'gender' AS dimension, CAST(gender AS VARCHAR) AS dimension_value, * FROM j
  UNION ALL SELECT 'age', CAST(age AS VARCHAR), * FROM j
  UNION ALL SELECT 'os', os, * FROM j
)
SELECT DATE '2024-02-29' AS event_date, dimension, dimension_value,
       CAST(sum(views) AS BIGINT) AS views, CAST(sum(likes) AS BIGINT) AS likes,
       CAST(sum(messages_received) AS BIGINT) AS messages_received, CAST(sum(messages_sent) AS BIGINT) AS messages_sent,
       CAST(sum(users_received) AS BIGINT) AS users_received, CAST(sum(users_sent) AS BIGINT) AS users_sent
FROM s WHERE dimension_value IS NOT NULL
GROUP BY dimension, dimension_value
"""

DAILY_KPIS_SQL = """
WITH f AS (
  SELECT CAST(timezone('UTC', "time") AS DATE) AS day, user_id, action, source FROM feed_actions
  WHERE CAST(timezone('UTC', "time") AS DATE) BETWEEN DATE '2024-02-22' AND DATE '2024-02-29'
), k AS (
  SELECT day, count(DISTINCT user_id) AS dau,
         count(*) FILTER (WHERE action = 'view') AS views,
         count(*) FILTER (WHERE action = 'like') AS likes,
         count(DISTINCT user_id) FILTER (WHERE source = 'organic') AS organic_users,
         count(DISTINCT user_id) FILTER (WHERE source = 'ads') AS ads_users
  FROM f GROUP BY day
), m AS (
  SELECT CAST(timezone('UTC', "time") AS DATE) AS day, count(*) AS messages FROM message_actions GROUP BY 1
)
SELECT k.day, dau, views, likes,
       CASE WHEN views = 0 THEN NULL ELSE round_even(likes * 100.0 / views, 0) / 100 END AS ctr,
       organic_users, ads_users, coalesce(m.messages, 0) AS messages
FROM k LEFT JOIN m ON k.day = m.day
"""

WEEKLY_USER_FLOW_SQL = """
WITH uw AS (
  SELECT DISTINCT user_id, date_trunc('week', CAST(timezone('UTC', "time") AS DATE)) AS week FROM feed_actions
), s AS (
  SELECT a.week AS this_week, a.user_id,
         CASE WHEN EXISTS (SELECT 1 FROM uw b WHERE b.user_id = a.user_id AND b.week = a.week - INTERVAL 7 DAY)
              THEN 'retained' ELSE 'new' END AS status
  FROM uw a
  UNION ALL
  SELECT a.week + INTERVAL 7 DAY, a.user_id, 'gone' FROM uw a
  WHERE NOT EXISTS (SELECT 1 FROM uw b WHERE b.user_id = a.user_id AND b.week = a.week + INTERVAL 7 DAY)
    AND a.week + INTERVAL 7 DAY <> date_trunc('week', DATE '2024-03-01') + INTERVAL 7 DAY
)
SELECT CAST(this_week AS DATE) AS this_week, CAST(this_week - INTERVAL 7 DAY AS DATE) AS previous_week, status,
       CASE WHEN status = 'gone' THEN -count(DISTINCT user_id) ELSE count(DISTINCT user_id) END AS num_users
FROM s GROUP BY this_week, status
"""

WEEKLY_FLOW_MATRIX_SQL = f"""
WITH f AS ({WEEKLY_USER_FLOW_SQL})
SELECT this_week,
       coalesce(max(num_users) FILTER (WHERE status = 'retained'), 0) AS retained,
       coalesce(max(num_users) FILTER (WHERE status = 'new'), 0) AS new,
       coalesce(max(num_users) FILTER (WHERE status = 'gone'), 0) AS gone
FROM f GROUP BY this_week
"""
