import datetime as dt

from pulsekit.plans import growth
from pulsekit.sources.tables import read_table
from tests.oracle import assert_same_rows, duckdb_frame


def test_matches_reference_sql_and_reruns_add_nothing(spark, sf_small):
    expected = duckdb_frame(sf_small, growth.WEEKLY_USER_GROWTH_SQL)
    for _ in range(2):
        assert_same_rows(growth.weekly_user_growth_job(spark, sf_small), expected)


def test_later_runs_read_only_new_rows(spark, sf_small, tmp_path):
    """Run at mid-week, then with the rows since the last stored week only."""
    feed = read_table(spark, sf_small, "feed_actions")
    path = str(tmp_path / "weeks")
    growth.update_weeks(feed.where("time < timestamp'2024-02-14 12:00:00'"), path)
    growth.update_weeks(feed.where("time >= timestamp'2024-02-12 00:00:00'"), path)
    assert_same_rows(growth.weekly_user_growth(growth.stored_weeks(spark, path)), duckdb_frame(sf_small, growth.WEEKLY_USER_GROWTH_SQL))


def test_returning_users_and_a_silent_week(spark, tmp_path):
    at = lambda day: dt.datetime(2024, 4, day, 12, tzinfo=dt.timezone.utc)
    rows = [(1, at(1)), (2, at(2)), (40_000, at(3)), (1, at(8)), (1, at(9)), (2, at(22)), (5, at(23))]
    growth.update_weeks(spark.createDataFrame(rows, "user_id long, time timestamp"), str(tmp_path / "weeks"))
    found = growth.weekly_user_growth(growth.stored_weeks(spark, str(tmp_path / "weeks"))).collect()
    assert sorted((r.week.day, *r[1:]) for r in found) == [(1, 3, 0, 3, 0, 0), (8, 1, 1, 0, 0, -2), (15, 0, 0, 0, 0, -1), (22, 2, 0, 1, 1, 0)]
