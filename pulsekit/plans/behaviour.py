"""In-app behaviour of a classifieds app: cleaning, sessions, user paths, funnels and conversion.

The target action is ``contacts_show`` (a user viewing a seller's contacts). Jobs read the raw
``app_events`` and ``app_sources`` tables and start from ``prepare_app_events``.

Scale notes: sessions and path steps use the chunked sequence operators, so one very active user
is spread over many tasks; per-user profiles (event counts, first times, flags) are partial
aggregates; grand totals are scalar subqueries (one value), never a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType
from pyspark.sql.window import Window

from pulsekit.functions.expressions import parse_timestamp, ratio, round_to_second
from pulsekit.operators.funnels import funnel
from pulsekit.operators.quantiles import exact_median
from pulsekit.operators.relational import collapse_categories
from pulsekit.operators.sequences import ordered_steps, sessionize
from pulsekit.operators.windows import share_of_total
from pulsekit.operators.significance import pearson, proportion_ztest
from pulsekit.session import materialize, output_dir
from pulsekit.sources.sinks import read_delimited_export, write_delimited
from pulsekit.sources.tables import read_table

TARGET = "contacts_show"
NAME_ALIASES = {"show_contacts": "contacts_show"}
COLLAPSE_CONTAINING = {"search": "search"}
SESSION_GAP_SECONDS = 30 * 60

FUNNELS = [
    ["map", "tips_show", "contacts_show"],
    ["tips_show", "contacts_show"],
    ["photos_show", "contacts_show"],
    ["advert_open", "tips_show", "contacts_show"],
    ["search", "photos_show", "contacts_show"],
    ["search", "contacts_show"],
]
CORRELATED_EVENTS = ["advert_open", "contacts_call", "favorites_add", "map", "photos_show", "search", "tips_click", "tips_show"]
SEGMENT_COMPARISONS = [("tips_show", "tips_click"), ("search", "photos_show")]


# ---------------------------------------------------------------------------------------------
# Cleaning and overview
# ---------------------------------------------------------------------------------------------


def merge_event_names(name, aliases: dict[str, str] = NAME_ALIASES, containing: dict[str, str] = COLLAPSE_CONTAINING):
    """Exact aliases first, then any name containing a fragment becomes that fragment's label."""
    return collapse_categories(name, containing, exact=aliases)


def prepare_app_events(events: DataFrame, sources: DataFrame) -> DataFrame:
    """Round times to the second, drop exact repeats, attach the install source, merge names.

    Repeats are removed before names are merged, so rows made equal by the merge remain. The
    distinct runs before the join (one row per user in ``sources``, so the order is equivalent),
    which shrinks the join input and keeps a heavy user's repeats out of the join shuffle.
    """
    typed = events.select(
        round_to_second(parse_timestamp("event_time")).alias("event_time"), "event_name", "user_id"
    ).distinct()
    src = sources.select(F.col("userId").alias("user_id"), "source")
    joined = typed.join(src, "user_id")
    return joined.select(
        "event_time",
        merge_event_names("event_name").alias("event_name"),
        "user_id",
        "source",
        F.to_date("event_time").alias("event_date"),
    )


def raw_event_name_counts(events: DataFrame) -> DataFrame:
    return events.where(F.col("event_name").isNotNull()).groupBy("event_name").agg(F.count(F.lit(1)).alias("events"))


def log_overview(prepared: DataFrame) -> DataFrame:
    """One row: events, event types, users, span, mean and median events per user."""
    per_user = prepared.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("event_time").alias("t0"), F.max("event_time").alias("t1")
    )
    event_types = prepared.select(F.count_distinct("event_name")).scalar()
    median_per_user = exact_median(per_user, "n").select("median").scalar()
    return per_user.agg(
        F.sum("n").cast("long").alias("events"),
        event_types.alias("event_types"),
        F.count(F.lit(1)).alias("users"),
        F.min("t0").alias("first_event"),
        F.max("t1").alias("last_event"),
        F.avg("n").alias("mean_events_per_user"),
        median_per_user.alias("median_events_per_user"),
    )


def events_per_day(prepared: DataFrame) -> DataFrame:
    return prepared.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users")
    )


def event_reach(prepared: DataFrame) -> DataFrame:
    """Per event: rows, distinct users and the percentage of all users (1 decimal)."""
    total = prepared.select(F.count_distinct("user_id")).scalar()
    return prepared.groupBy("event_name").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users")
    ).select("event_name", "events", "users", ratio("users", total, 1, 100.0).alias("users_pct"))


# ---------------------------------------------------------------------------------------------
# Sessions and paths
# ---------------------------------------------------------------------------------------------


def sessionize_events(prepared: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    return sessionize(prepared, "user_id", "event_time", gap_seconds).select(
        "user_id", "event_time", "event_name", "session_no"
    )


def session_table(sessions: DataFrame) -> DataFrame:
    """One row per (user, session): start, end, events and whole seconds from start to end."""
    return sessions.groupBy("user_id", "session_no").agg(
        F.min("event_time").alias("session_start"),
        F.max("event_time").alias("session_end"),
        F.count(F.lit(1)).alias("events"),
    ).select(
        "user_id",
        "session_no",
        "session_start",
        "session_end",
        "events",
        (F.unix_seconds("session_end") - F.unix_seconds("session_start")).alias("duration_s"),
    )


def session_summary(table: DataFrame) -> DataFrame:
    """Durations of non-empty sessions, sessions per user and events per session (medians exact)."""
    positive = F.col("duration_s") > 0
    per_user = (
        table.groupBy("user_id").agg(F.count_if(positive).alias("k")).where(F.col("k") > 0)
    )
    median_sessions = exact_median(per_user, "k").select("median").scalar()
    # both session medians in one pass: sessions melted to (measure, value), durations of positive ones only
    melted = table.select(
        F.explode(
            F.array(
                F.struct(F.lit("duration_s").alias("m"), F.when(positive, F.col("duration_s")).cast("double").alias("v")),
                F.struct(F.lit("events").alias("m"), F.col("events").cast("double").alias("v")),
            )
        ).alias("x")
    ).select("x.*")
    medians = exact_median(melted, "v", ["m"], few_groups=True).select(
        F.struct(
            F.max(F.when(F.col("m") == "duration_s", F.col("median"))).alias("duration_s"),
            F.max(F.when(F.col("m") == "events", F.col("median"))).alias("events"),
        )
    ).scalar()
    median_duration = medians["duration_s"]
    median_events = medians["events"]
    return table.agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("duration_s") == 0).alias("zero_sessions"),
        F.avg(F.when(positive, F.col("duration_s"))).alias("mean_duration_s"),
        median_duration.alias("median_duration_s"),
        median_sessions.alias("median_sessions_per_user"),
        median_events.alias("median_events_per_session"),
    )


def path_steps(sessions: DataFrame) -> DataFrame:
    """(user, session, step, source, target): steps numbered before immediate repeats are dropped."""
    steps = ordered_steps(
        sessions, ["user_id", "session_no"], "event_time", "event_name", "event_name", "step", "target"
    )
    return steps.where(F.col("target").isNull() | (F.col("event_name") != F.col("target"))).select(
        "user_id", "session_no", "step", F.col("event_name").alias("source"), "target"
    )


def step_depth(steps: DataFrame) -> DataFrame:
    """Sessions with a row at each step; (user, session, step) is unique, so rows are sessions."""
    return steps.groupBy("step").agg(F.count(F.lit(1)).alias("sessions"))


def path_nodes(steps: DataFrame, max_step: int = 5) -> DataFrame:
    """Node ids from 0 in (step, event_name) order over the first ``max_step`` steps.

    The numbering window has no partition key, but its input is already reduced to distinct
    (step, event name) pairs with step <= max_step: at most ``max_step`` times the name vocabulary.
    """
    nodes = steps.where(F.col("step") <= max_step).select("step", F.col("source").alias("event_name")).distinct()
    w = Window.orderBy("step", "event_name")
    return nodes.select((F.row_number().over(w) - 1).cast("int").alias("node_id"), "step", "event_name")


def path_flows(steps: DataFrame, nodes: DataFrame, max_step: int = 5, min_count: int = 10) -> DataFrame:
    """Counted transitions between nodes of consecutive steps, with their share of the source's outflow."""
    links = (
        steps.where(F.col("target").isNotNull() & (F.col("step") <= max_step))
        .groupBy("step", "source", "target")
        .agg(F.count(F.lit(1)).alias("count"))
        .where(F.col("count") > min_count)
    )
    src = nodes.select(F.col("step"), F.col("event_name").alias("source"), F.col("node_id").alias("source_node"))
    tgt = nodes.select(
        (F.col("step") - 1).alias("step"), F.col("event_name").alias("target"), F.col("node_id").alias("target_node")
    )
    kept = links.join(src, ["step", "source"]).join(tgt, ["step", "target"])
    return share_of_total(kept, "count", ["step", "source"], name="pct").select(
        "step", "source", "target", "source_node", "target_node", "count", "pct"
    )


# ---------------------------------------------------------------------------------------------
# Funnels, conversion, correlation and segments
# ---------------------------------------------------------------------------------------------


def event_funnel(prepared: DataFrame, funnels: list[list[str]] = FUNNELS) -> DataFrame:
    return funnel(prepared, {" > ".join(f): f for f in funnels}).select(
        "funnel", "step", "event_name", "users", "pct_of_first", "pct_of_previous"
    )


def user_event_counts(prepared: DataFrame, target: str = TARGET) -> DataFrame:
    """(user, event_name, n, converted): rows per user and event, and whether the user ever did the target.

    The flag comes from a window over the user's distinct event names (a handful of rows per user),
    not from a join of all events with the set of converters.
    """
    counts = prepared.groupBy("user_id", "event_name").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("user_id")
    return counts.withColumn("converted", F.max(F.col("event_name") == target).over(w))


def converter_actions(prepared: DataFrame, target: str = TARGET) -> DataFrame:
    """Event rows (not users) of every other event among users who ever did the target."""
    ue = user_event_counts(prepared, target)
    return (
        ue.where(F.col("converted") & (F.col("event_name") != target))
        .groupBy("event_name")
        .agg(F.sum("n").cast("long").alias("events"))
    )


def action_conversion(prepared: DataFrame, target: str = TARGET) -> DataFrame:
    """Per other event: its users, how many of them ever did the target, and the percentage."""
    ue = user_event_counts(prepared, target)
    return (
        ue.where(F.col("event_name") != target)
        .groupBy("event_name")
        .agg(F.count(F.lit(1)).alias("users"), F.count_if("converted").alias("converters"))
        .select("event_name", "users", "converters", ratio("converters", "users", 1, 100.0).alias("pct"))
    )


def source_conversion(prepared: DataFrame, target: str = TARGET) -> DataFrame:
    """Per install source: users, users who ever did the target, and the percentage (1 decimal)."""
    per_user = prepared.groupBy("user_id", "source").agg(F.bool_or(F.col("event_name") == target).alias("_conv"))
    return (
        per_user.groupBy("source")
        .agg(F.count(F.lit(1)).alias("users"), F.count_if("_conv").alias("converters"))
        .select("source", "users", "converters", ratio("converters", "users", 1, 100.0).alias("pct"))
    )


def user_event_profile(prepared: DataFrame, names: list[str], target: str = TARGET) -> DataFrame:
    """One row per user: row count of each event in ``names`` (0 when absent) and a 0/1 target flag."""
    return prepared.groupBy("user_id").agg(
        *[F.count_if(F.col("event_name") == n).alias(n) for n in names],
        F.max(F.when(F.col("event_name") == target, 1).otherwise(0)).alias(target),
    )


def event_correlation(prepared: DataFrame, names: list[str] = CORRELATED_EVENTS, target: str = TARGET) -> DataFrame:
    """Pearson r of every unordered pair of per-user event counts, all pairs in one aggregate."""
    profile = user_event_profile(prepared, names, target)
    variables = sorted([*names, target])
    pairs = [(a, b) for i, a in enumerate(variables) for b in variables[i + 1:]]
    wide = profile.agg(*[pearson(a, b).alias(f"_r{i}") for i, (a, b) in enumerate(pairs)])
    return wide.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.col(f"_r{i}").alias("r"))
                    for i, (a, b) in enumerate(pairs)
                ]
            )
        ).alias("p")
    ).select("p.*")


def behaviour_segments(
    prepared: DataFrame, comparisons: list[tuple[str, str]] = SEGMENT_COMPARISONS, target: str = TARGET
) -> DataFrame:
    """Users who did ``base``, split by whether they also did ``extra``; size, converters and rate."""
    names = sorted({n for pair in comparisons for n in pair} | {target})
    flags = prepared.groupBy("user_id").agg(*[F.bool_or(F.col("event_name") == n).alias(n) for n in names])
    rows = flags.select(
        F.col(target).alias("_conv"),
        F.explode(
            F.array_compact(
                F.array(
                    *[
                        F.when(
                            F.col(base),
                            F.struct(
                                F.lit(f"{base}+{extra}").alias("comparison"),
                                F.when(F.col(extra), F.lit("with_extra")).otherwise(F.lit("without_extra")).alias("segment"),
                            ),
                        )
                        for base, extra in comparisons
                    ]
                )
            )
        ).alias("s"),
    )
    return (
        rows.groupBy(F.col("s.comparison").alias("comparison"), F.col("s.segment").alias("segment"))
        .agg(F.count(F.lit(1)).alias("users"), F.count_if("_conv").alias("converters"))
        .select("comparison", "segment", "users", "converters", ratio("converters", "users").alias("rate"))
    )


def segment_ztest(segments: DataFrame, alpha: float = 0.05, comparisons: list[tuple[str, str]] = ()) -> DataFrame:
    """Two-proportion z-test of conversion: with_extra (group 1) against without_extra (group 2).

    Each of ``comparisons`` has a row, also if nobody did its base action.
    """
    if comparisons:
        names = segments.sparkSession.createDataFrame([(f"{base}+{extra}",) for base, extra in comparisons], "comparison string")
        segments = names.join(segments, "comparison", "left")

    def pick(seg, c):
        return F.coalesce(F.max(F.when(F.col("segment") == seg, F.col(c))), F.lit(0)).cast("long")

    summary = segments.groupBy("comparison").agg(
        pick("with_extra", "users").alias("n1"),
        pick("with_extra", "converters").alias("c1"),
        pick("without_extra", "users").alias("n2"),
        pick("without_extra", "converters").alias("c2"),
    )
    return proportion_ztest(summary, alpha).select("comparison", "n1", "c1", "n2", "c2", "z", "p_value", "reject")


SESSION_TABLE_SCHEMA = StructType(
    [
        StructField("user_id", StringType()),
        StructField("session_no", IntegerType()),
        StructField("session_start", TimestampType()),
        StructField("session_end", TimestampType()),
        StructField("events", LongType()),
        StructField("duration_s", LongType()),
    ]
)


# ---------------------------------------------------------------------------------------------
# Jobs over the raw tables
# ---------------------------------------------------------------------------------------------


def prepared_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepare_app_events(read_table(spark, tables_dir, "app_events"), read_table(spark, tables_dir, "app_sources"))


def app_events_prepare_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the log, write it as Parquet (replacing an earlier run) and return the stored rows."""
    path = output_dir(spark, "app_events_clean")
    prepared_events(spark, tables_dir).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def raw_event_name_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw_event_name_counts(read_table(spark, tables_dir, "app_events"))


def log_overview_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return log_overview(prepared_events(spark, tables_dir))


def events_per_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events_per_day(prepared_events(spark, tables_dir))


def event_reach_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return event_reach(prepared_events(spark, tables_dir))


def sessionize_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessionize_events(prepared_events(spark, tables_dir))


def session_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return session_table(sessionize_events(prepared_events(spark, tables_dir)))


def session_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The summary reads the session table twice (per-user medians and the totals): store it once."""
    return session_summary(materialize(session_table(sessionize_events(prepared_events(spark, tables_dir)))))


def _stored_steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Path steps from a stored copy of the sessionized log (the step numbering reads it twice)."""
    return path_steps(materialize(sessionize_events(prepared_events(spark, tables_dir))))


def path_steps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stored_steps(spark, tables_dir)


def step_depth_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return step_depth(_stored_steps(spark, tables_dir))


def path_nodes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return path_nodes(_stored_steps(spark, tables_dir))


def path_flows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    steps = materialize(_stored_steps(spark, tables_dir))
    return path_flows(steps, path_nodes(steps))


def event_funnel_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return event_funnel(prepared_events(spark, tables_dir))


def converter_actions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return converter_actions(prepared_events(spark, tables_dir))


def action_conversion_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return action_conversion(prepared_events(spark, tables_dir))


def source_conversion_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return source_conversion(prepared_events(spark, tables_dir))


def event_correlation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return event_correlation(prepared_events(spark, tables_dir))


def behaviour_segments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behaviour_segments(prepared_events(spark, tables_dir))


def segment_ztest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segment_ztest(behaviour_segments(prepared_events(spark, tables_dir)), comparisons=SEGMENT_COMPARISONS)


def sessions_export_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the session table as CSV with a header (folder replaced) and return it read back."""
    path = output_dir(spark, "sessions_export")
    write_delimited(session_table(sessionize_events(prepared_events(spark, tables_dir))), path)
    return read_delimited_export(spark, path, SESSION_TABLE_SCHEMA)


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------------------------

PREPARED_SQL = """
WITH r AS (
  SELECT epoch_us(CAST(event_time AS TIMESTAMP)) AS us, event_name, user_id FROM app_events
), t AS (
  SELECT DISTINCT make_timestamp(((us // 1000000) + CASE WHEN us % 1000000 > 500000
              OR (us % 1000000 = 500000 AND (us // 1000000) % 2 = 1) THEN 1 ELSE 0 END) * 1000000) AS event_time,
         event_name, user_id
  FROM r
)
SELECT t.event_time,
       CASE WHEN t.event_name = 'show_contacts' THEN 'contacts_show'
            WHEN contains(t.event_name, 'search') THEN 'search' ELSE t.event_name END AS event_name,
       t.user_id, s.source, CAST(t.event_time AS DATE) AS event_date
FROM t JOIN app_sources s ON t.user_id = s.userId
"""

RAW_EVENT_NAME_COUNTS_SQL = """
SELECT event_name, count(*) AS events FROM app_events WHERE event_name IS NOT NULL GROUP BY event_name
"""

LOG_OVERVIEW_SQL = f"""
WITH p AS ({PREPARED_SQL}), u AS (SELECT user_id, count(*) AS n FROM p GROUP BY user_id)
SELECT (SELECT count(*) FROM p) AS events, (SELECT count(DISTINCT event_name) FROM p) AS event_types,
       (SELECT count(*) FROM u) AS users, (SELECT min(event_time) FROM p) AS first_event,
       (SELECT max(event_time) FROM p) AS last_event, (SELECT avg(n) FROM u) AS mean_events_per_user,
       (SELECT CAST(median(n) AS DOUBLE) FROM u) AS median_events_per_user
"""

EVENTS_PER_DAY_SQL = f"""
WITH p AS ({PREPARED_SQL})
SELECT event_date, count(*) AS events, count(DISTINCT user_id) AS users FROM p GROUP BY event_date
"""

EVENT_REACH_SQL = f"""
WITH p AS ({PREPARED_SQL}), t AS (SELECT count(DISTINCT user_id) AS total FROM p)
SELECT event_name, count(*) AS events, count(DISTINCT user_id) AS users,
       round_even(count(DISTINCT user_id) * 1000.0 / (SELECT total FROM t), 0) / 10 AS users_pct
FROM p GROUP BY event_name
"""

SESSIONIZE_SQL = f"""
WITH p AS ({PREPARED_SQL}), g AS (
  SELECT user_id, event_time, event_name,
         lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) AS prev FROM p
)
SELECT user_id, event_time, event_name,
       CAST(sum(CASE WHEN prev IS NULL OR event_time - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
            OVER (PARTITION BY user_id ORDER BY event_time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER)
         AS session_no
FROM g
"""

SESSION_TABLE_SQL = f"""
WITH s AS ({SESSIONIZE_SQL})
SELECT user_id, session_no, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS events,
       CAST(epoch(max(event_time)) - epoch(min(event_time)) AS BIGINT) AS duration_s
FROM s GROUP BY user_id, session_no
"""

SESSION_SUMMARY_SQL = f"""
WITH t AS ({SESSION_TABLE_SQL}),
u AS (SELECT user_id, count(*) AS k FROM t WHERE duration_s > 0 GROUP BY user_id)
SELECT count(*) AS sessions, count(*) FILTER (WHERE duration_s = 0) AS zero_sessions,
       avg(duration_s) FILTER (WHERE duration_s > 0) AS mean_duration_s,
       CAST(median(duration_s) FILTER (WHERE duration_s > 0) AS DOUBLE) AS median_duration_s,
       (SELECT CAST(median(k) AS DOUBLE) FROM u) AS median_sessions_per_user,
       CAST(median(events) AS DOUBLE) AS median_events_per_session
FROM t
"""

PATH_STEPS_SQL = f"""
WITH s AS ({SESSIONIZE_SQL}), n AS (
  SELECT user_id, session_no,
         CAST(row_number() OVER (PARTITION BY user_id, session_no ORDER BY event_time, event_name) AS INTEGER) AS step,
         event_name AS source,
         lead(event_name) OVER (PARTITION BY user_id, session_no ORDER BY event_time, event_name) AS target
  FROM s
)
SELECT * FROM n WHERE target IS NULL OR source <> target
"""

STEP_DEPTH_SQL = f"""
WITH s AS ({PATH_STEPS_SQL}) SELECT step, count(*) AS sessions FROM s GROUP BY step
"""

PATH_NODES_SQL = f"""
WITH s AS ({PATH_STEPS_SQL}), d AS (SELECT DISTINCT step, source AS event_name FROM s WHERE step <= 5)
SELECT CAST(row_number() OVER (ORDER BY step, event_name) - 1 AS INTEGER) AS node_id, step, event_name FROM d
"""

PATH_FLOWS_SQL = f"""
WITH s AS ({PATH_STEPS_SQL}),
d AS (SELECT DISTINCT step, source AS event_name FROM s WHERE step <= 5),
nd AS (SELECT CAST(row_number() OVER (ORDER BY step, event_name) - 1 AS INTEGER) AS node_id, step, event_name FROM d),
l AS (
  SELECT step, source, target, count(*) AS count FROM s
  WHERE target IS NOT NULL AND step <= 5 GROUP BY step, source, target HAVING count(*) > 10
), k AS (
  SELECT l.step, l.source, l.target, a.node_id AS source_node, b.node_id AS target_node, l.count
  FROM l JOIN nd a ON a.step = l.step AND a.event_name = l.source
         JOIN nd b ON b.step = l.step + 1 AND b.event_name = l.target
)
SELECT *, 100.0 * count / sum(count) OVER (PARTITION BY step, source) AS pct FROM k
"""

EVENT_FUNNEL_SQL = f"""
WITH p AS ({PREPARED_SQL}), u AS (
  SELECT user_id,
         min(event_time) FILTER (WHERE event_name = 'map') AS map,
         min(event_time) FILTER (WHERE event_name = 'tips_show') AS tips_show,
         min(event_time) FILTER (WHERE event_name = 'contacts_show') AS contacts_show,
         min(event_time) FILTER (WHERE event_name = 'photos_show') AS photos_show,
         min(event_time) FILTER (WHERE event_name = 'advert_open') AS advert_open,
         min(event_time) FILTER (WHERE event_name = 'search') AS search
  FROM p GROUP BY user_id
), c AS (
  SELECT 'map > tips_show > contacts_show' AS funnel, 1 AS step, 'map' AS event_name, count(map) AS users FROM u
  UNION ALL SELECT 'map > tips_show > contacts_show', 2, 'tips_show', count(*) FILTER (WHERE tips_show > map) FROM u
  UNION ALL SELECT 'map > tips_show > contacts_show', 3, 'contacts_show',
    count(*) FILTER (WHERE tips_show > map AND contacts_show > tips_show) FROM u
  UNION ALL SELECT 'tips_show > contacts_show', 1, 'tips_show', count(tips_show) FROM u
  UNION ALL SELECT 'tips_show > contacts_show', 2, 'contacts_show', count(*) FILTER (WHERE contacts_show > tips_show) FROM u
  UNION ALL SELECT 'photos_show > contacts_show', 1, 'photos_show', count(photos_show) FROM u
  UNION ALL SELECT 'photos_show > contacts_show', 2, 'contacts_show', count(*) FILTER (WHERE contacts_show > photos_show) FROM u
  UNION ALL SELECT 'advert_open > tips_show > contacts_show', 1, 'advert_open', count(advert_open) FROM u
  UNION ALL SELECT 'advert_open > tips_show > contacts_show', 2, 'tips_show', count(*) FILTER (WHERE tips_show > advert_open) FROM u
  UNION ALL SELECT 'advert_open > tips_show > contacts_show', 3, 'contacts_show',
    count(*) FILTER (WHERE tips_show > advert_open AND contacts_show > tips_show) FROM u
  UNION ALL SELECT 'search > photos_show > contacts_show', 1, 'search', count(search) FROM u
  UNION ALL SELECT 'search > photos_show > contacts_show', 2, 'photos_show', count(*) FILTER (WHERE photos_show > search) FROM u
  UNION ALL SELECT 'search > photos_show > contacts_show', 3, 'contacts_show',
    count(*) FILTER (WHERE photos_show > search AND contacts_show > photos_show) FROM u
  UNION ALL SELECT 'search > contacts_show', 1, 'search', count(search) FROM u
  UNION ALL SELECT 'search > contacts_show', 2, 'contacts_show', count(*) FILTER (WHERE contacts_show > search) FROM u
)
SELECT funnel, CAST(step AS INTEGER) AS step, event_name, users,
       CASE WHEN step = 1 THEN 100.0 ELSE round_even(users * 1000.0 / nullif(first_value(users) OVER w, 0), 0) / 10 END AS pct_of_first,
       CASE WHEN step = 1 THEN 100.0 ELSE round_even(users * 1000.0 / nullif(lag(users) OVER w, 0), 0) / 10 END AS pct_of_previous
FROM c WINDOW w AS (PARTITION BY funnel ORDER BY step)
"""

CONVERTER_ACTIONS_SQL = f"""
WITH p AS ({PREPARED_SQL}), c AS (SELECT DISTINCT user_id FROM p WHERE event_name = 'contacts_show')
SELECT event_name, count(*) AS events FROM p WHERE user_id IN (SELECT user_id FROM c) AND event_name <> 'contacts_show'
GROUP BY event_name
"""

ACTION_CONVERSION_SQL = f"""
WITH p AS ({PREPARED_SQL}), c AS (SELECT DISTINCT user_id FROM p WHERE event_name = 'contacts_show'),
ue AS (SELECT DISTINCT user_id, event_name FROM p WHERE event_name <> 'contacts_show')
SELECT event_name, count(*) AS users, count(*) FILTER (WHERE user_id IN (SELECT user_id FROM c)) AS converters,
       round_even(count(*) FILTER (WHERE user_id IN (SELECT user_id FROM c)) * 1000.0 / count(*), 0) / 10 AS pct
FROM ue GROUP BY event_name
"""

BEHAVIOUR_SEGMENTS_SQL = f"""
WITH p AS ({PREPARED_SQL}), u AS (
  SELECT user_id, bool_or(event_name = 'tips_show') AS tips_show, bool_or(event_name = 'tips_click') AS tips_click,
         bool_or(event_name = 'search') AS search, bool_or(event_name = 'photos_show') AS photos_show,
         bool_or(event_name = 'contacts_show') AS conv
  FROM p GROUP BY user_id
), s AS (
  SELECT 'tips_show+tips_click' AS comparison, CASE WHEN tips_click THEN 'with_extra' ELSE 'without_extra' END AS segment, conv
  FROM u WHERE tips_show
  UNION ALL
  SELECT 'search+photos_show', CASE WHEN photos_show THEN 'with_extra' ELSE 'without_extra' END, conv FROM u WHERE search
)
SELECT comparison, segment, count(*) AS users, count(*) FILTER (WHERE conv) AS converters,
       count(*) FILTER (WHERE conv) * 1.0 / count(*) AS rate
FROM s GROUP BY comparison, segment
"""

SOURCE_CONVERSION_SQL = f"""
WITH p AS ({PREPARED_SQL}), u AS (SELECT user_id, source, bool_or(event_name = 'contacts_show') AS conv FROM p GROUP BY ALL)
SELECT source, count(*) AS users, count(*) FILTER (WHERE conv) AS converters,
       round_even(count(*) FILTER (WHERE conv) * 1000.0 / count(*), 0) / 10 AS pct
FROM u GROUP BY source
"""
