"""App sessions from the live event log: each is emitted once, after no more event can join it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsekit.functions.expressions import parse_timestamp, round_to_second
from pulsekit.sources.sinks import read_rows, replace_rows
from pulsekit.sources.tables import read_table
from pulsekit.streaming.alerts import LATENESS, run_dirs, table_stream

# Times are whole seconds, so this joins events up to exactly 30 minutes apart and none beyond.
GAP = "30 minutes 500 milliseconds"
SESSIONS = "user_id string, session_start timestamp, session_end timestamp, events long, duration_s long"


def sessions_stream(events: DataFrame, sources: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Sessions of users with an install source, by event time.

    An event that is up to ``lateness`` behind the newest one still joins its session, and merges two
    sessions if it lies between them. A repeated event within that time changes nothing.
    """
    timed = events.select("user_id", "event_name", round_to_second(parse_timestamp("event_time")).alias("event_time"))
    once = timed.withWatermark("event_time", lateness).dropDuplicates(["user_id", "event_name", "event_time"])
    known = once.join(sources.select(F.col("userId").alias("user_id")), "user_id")
    sessions = known.groupBy("user_id", F.session_window("event_time", GAP).alias("window")).agg(
        F.min("event_time").alias("session_start"), F.max("event_time").alias("session_end"), F.count("*").alias("events")
    )
    duration = F.unix_seconds("session_end") - F.unix_seconds("session_start")
    return sessions.select("user_id", "session_start", "session_end", "events", duration.alias("duration_s"))


def run_sessions(spark: SparkSession, tables_dir: str, sink: str, ckpt: str) -> None:
    """Process everything available, then stop; a rerun resumes from ``ckpt`` and never stores a session twice."""
    sessions = sessions_stream(table_stream(spark, tables_dir, "app_events"), read_table(spark, tables_dir, "app_sources"))
    store = lambda df, _: replace_rows(df, sink, ["user_id", "session_start"], F.to_date("session_start"))
    query = sessions.writeStream.outputMode("append").option("checkpointLocation", ckpt).foreachBatch(store).trigger(availableNow=True).start()
    query.awaitTermination()


def stream_sessions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run (or resume) the session stream over the tables and return every session it has emitted."""
    ckpt, sink = run_dirs(spark, "app_sessions", tables_dir)
    run_sessions(spark, tables_dir, sink, ckpt)
    return read_rows(spark, sink, SESSIONS)
