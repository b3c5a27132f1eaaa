import datetime as dt
import os
import subprocess
import sys

import pytest
from pyspark.sql import Row

from pulsekit.plans import feed
from tests.oracle import assert_same_rows, duckdb_frame

CASES = [
    (feed.user_feed_activity_job, feed.USER_FEED_ACTIVITY_SQL),
    (feed.user_message_activity_job, feed.USER_MESSAGE_ACTIVITY_SQL),
    (feed.user_attributes_job, feed.USER_ATTRIBUTES_SQL),
    (feed.user_activity_merge_job, feed.USER_ACTIVITY_MERGE_SQL),
    (feed.daily_user_slices_etl_job, feed.DAILY_USER_SLICES_SQL),
    (feed.daily_kpis_job, feed.DAILY_KPIS_SQL),
    (feed.weekly_user_flow_job, feed.WEEKLY_USER_FLOW_SQL),
    (feed.weekly_flow_matrix_job, feed.WEEKLY_FLOW_MATRIX_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_small, job, sql):
    assert_same_rows(job(spark, sf_small), duckdb_frame(sf_small, sql))


def test_messages_to_the_same_peer(spark):
    # Messages 0->1, 0->1, 0->2: user 0 sent 3 to 2 users; 1 received 2 from 1; 2 received 1 from 1.
    t = dt.datetime(2024, 2, 29, 12)
    msgs = spark.createDataFrame([Row(user_id=0, receiver_id=1, time=t)] * 2 + [Row(user_id=0, receiver_id=2, time=t)])
    got = {r.user_id: r for r in feed.user_message_activity(msgs, "2024-02-29").collect()}
    assert (got[0].messages_sent, got[0].users_sent, got[0].messages_received) == (3, 2, 0)
    assert (got[1].messages_received, got[1].users_received, got[1].messages_sent) == (2, 1, 0)
    assert (got[2].messages_received, got[2].users_received) == (1, 1)


def test_weekly_flow_gaps(spark):
    # One user active in weeks 1, 2 and 4 of February 2024, as_of in week 4.
    days = [dt.datetime(2024, 2, 5, 10), dt.datetime(2024, 2, 12, 10), dt.datetime(2024, 2, 26, 10)]
    df = spark.createDataFrame([Row(user_id=7, time=d) for d in days])
    got = {(r.this_week.isoformat(), r.status): r.num_users for r in feed.weekly_user_flow(df, "2024-02-28").collect()}
    assert got == {
        ("2024-02-05", "new"): 1,
        ("2024-02-12", "retained"): 1,
        ("2024-02-19", "gone"): -1,
        ("2024-02-26", "new"): 1,
    }


def test_weekly_flow_law(spark, sf_small):
    flow = feed.weekly_flow_matrix_job(spark, sf_small).collect()
    active = {
        r.week: r.n
        for r in feed._user_weeks(feed._feed(spark, sf_small)).groupBy("week").count().withColumnRenamed("count", "n").collect()
    }
    for r in flow:
        prev = r.this_week - dt.timedelta(days=7)
        if prev in active and r.this_week in active:
            assert r.retained + abs(r.gone) == active[prev]


def test_approx_flow_close_to_exact(spark, sf_small):
    exact = {(r.this_week, r.status): r.num_users for r in feed.weekly_user_flow_job(spark, sf_small).collect()}
    approx = {(r.this_week, r.status): r.num_users for r in feed.weekly_user_flow_approx_job(spark, sf_small).collect()}
    assert exact.keys() == approx.keys()
    for k, v in exact.items():
        assert abs(abs(approx[k]) - abs(v)) <= 0.05 * abs(v)
        assert (approx[k] < 0) == (v < 0)


def test_etl_rerun_replaces_partition(spark, sf_tiny):
    first = feed.daily_user_slices_etl_job(spark, sf_tiny).count()
    second = feed.daily_user_slices_etl_job(spark, sf_tiny).count()
    assert first == second > 0


def test_days_without_rows_are_replaced_too(spark, sf_tiny, tmp_path):
    empty = str(tmp_path / "tables")
    for name in ("feed_actions", "message_actions"):
        feed.read_table(spark, sf_tiny, name).where("time < timestamp'2024-02-10 00:00:00'").write.parquet(f"{empty}/{name}.parquet")
    for job in (feed.daily_user_slices_etl_job, feed.daily_slices_backfill_job, feed.kpi_digest_job):
        assert job(spark, sf_tiny).where("true").count() > 0
        left = job(spark, empty)
        day = "report_date" if "report_date" in left.columns else "event_date"
        assert left.where(f"{day} >= date'2024-02-10'").count() == 0


def test_approximate_flow_of_a_small_group(spark):
    """Of 2 million users in one week, 20,000 are gone in the next."""
    users = spark.range(2_000_000).withColumnRenamed("id", "user_id")
    weeks = users.selectExpr("user_id", "timestamp'2024-02-05 10:00:00' as time").union(users.where("user_id % 100 > 0").selectExpr("user_id", "timestamp'2024-02-12 10:00:00'"))
    got = {(str(r.this_week), r.status): r.num_users for r in feed.weekly_user_flow_approx(weeks, "2024-02-14").collect()}
    assert abs(got["2024-02-12", "gone"] + 20_000) <= 1_000


def test_days_do_not_depend_on_the_time_zone_of_the_machine(sf_tiny):
    script = (
        "import sys; from pulsekit.session import local_session; from pulsekit.plans.feed import daily_kpis_job;"
        "print([str(r.day) for r in daily_kpis_job(local_session(cores=2), sys.argv[1]).orderBy('day').collect()])"
    )
    run = subprocess.run([sys.executable, "-c", script, sf_tiny], env=os.environ | {"TZ": "Asia/Tokyo"}, capture_output=True, text=True, timeout=300)
    assert run.stdout.strip().endswith(str([f"2024-02-{day}" for day in range(22, 30)])), run.stderr[-2000:]
