import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from pulsekit.plans.behaviour import session_table_job
from pulsekit.streaming.sessions import stream_sessions_job


def write_files(table, folder, count=4):
    """Store a table as a folder of files that arrived one after the other."""
    folder.mkdir()
    rows = table.num_rows // count + 1
    for i in range(count):
        pq.write_table(table.slice(i * rows, rows), folder / f"part-{i}.parquet")
        os.utime(folder / f"part-{i}.parquet", (1_700_000_000 + i, 1_700_000_000 + i))


def closed(table, latest):
    return {tuple(r) for r in table.where(F.col("session_end") <= F.lit(latest) - F.expr("INTERVAL 13 HOURS")).collect()}


def test_stream_equals_the_session_table_across_a_restart(spark, sf_small, tmp_path):
    """The log arrives in two files with a stop between them, and its first rows arrive once more."""
    log = pq.read_table(os.path.join(sf_small, "app_events.parquet")).sort_by("event_time")
    half = log.num_rows // 2
    os.symlink(os.path.join(sf_small, "app_sources.parquet"), tmp_path / "app_sources.parquet")
    pq.write_table(log.slice(0, half), tmp_path / "app_events.parquet")
    first = stream_sessions_job(spark, str(tmp_path)).count()
    pq.write_table(log.slice(half - 50), tmp_path / "app_events-part2.parquet")
    found = stream_sessions_job(spark, str(tmp_path))
    expected = session_table_job(spark, sf_small).drop("session_no")
    latest = expected.agg(F.max("session_end")).first()[0]
    assert 0 < first < found.count() == found.select("user_id", "session_start").distinct().count()
    assert closed(found, latest) == closed(expected, latest)
    assert stream_sessions_job(spark, str(tmp_path)).count() == found.count()


def test_small_files_are_read_together(spark, sf_tiny, tmp_path):
    """The newest events come first, in a file of their own: the older ones are late only for a later batch."""
    log = pq.read_table(os.path.join(sf_tiny, "app_events.parquet")).sort_by([("event_time", "descending")])
    os.symlink(os.path.join(sf_tiny, "app_sources.parquet"), tmp_path / "app_sources.parquet")
    write_files(log, tmp_path / "app_events.parquet")
    expected = session_table_job(spark, sf_tiny).drop("session_no")
    latest = expected.agg(F.max("session_end")).first()[0]
    assert closed(expected, latest) == closed(stream_sessions_job(spark, str(tmp_path)), latest)
