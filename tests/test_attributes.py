import datetime as dt

import pytest

from pulsekit.operators.sequences import as_of
from pulsekit.plans import attributes
from tests.oracle import assert_same_rows, duckdb_frame

CASES = [
    (attributes.user_attribute_history_job, attributes.USER_ATTRIBUTE_HISTORY_SQL),
    (attributes.daily_slices_as_of_job, attributes.DAILY_SLICES_AS_OF_SQL),
]
FEED = "user_id long, time timestamp, gender int, age int, os string"


def at(hour, minute=0, day=1):
    return dt.datetime(2024, 2, day, hour, minute, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_small, job, sql):
    assert_same_rows(job(spark, sf_small), duckdb_frame(sf_small, sql))


@pytest.mark.parametrize("target_rows", [1_000_000, 1])
def test_a_returning_tuple_starts_a_new_period(spark, target_rows):
    """Late, repeated and contradicting rows; with one row a chunk, every change crosses an edge."""
    rows = [
        (1, at(9), 0, 20, "iOS"), (1, at(8), 0, 20, "iOS"), (1, at(9), 0, 20, "iOS"),
        (1, at(10), 0, 20, "Android"), (1, at(10), 0, 20, "iOS"), (1, at(10, 1), 0, 20, "Android"),
        (1, at(12), 0, 21, "Android"), (1, at(12), 0, 20, "iOS"), (1, at(13), 0, 20, "iOS"), (2, at(7), 1, 30, "iOS"),
    ]
    found = attributes.user_attribute_history(spark.createDataFrame(rows, FEED), target_rows=target_rows)
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    text = found.selectExpr("user_id", "gender", "age", "os", "date_format(valid_from, 'HH:mm')", "date_format(valid_to, 'HH:mm')")
    assert sorted(map(tuple, text.collect()), key=lambda r: (r[0], r[4])) == [
        (1, 0, 20, "iOS", "08:00", "10:01"), (1, 0, 20, "Android", "10:01", "12:00"),
        (1, 0, 21, "Android", "12:00", "13:00"), (1, 0, 20, "iOS", "13:00", None), (2, 1, 30, "iOS", "07:00", None),
    ]


@pytest.mark.parametrize("target_rows", [1_000_000, 1])
def test_events_take_the_latest_state(spark, target_rows):
    states = spark.createDataFrame([(1, at(10), "a"), (1, at(12), "b"), (1, at(3, day=9), None), (2, at(5), "c")], "k long, t timestamp, state string")
    events = [(1, at(2), 0), (1, at(10), 1), (1, at(11, 59), 2), (1, at(12), 3), (1, at(1, day=5), 4), (1, at(4, day=9), 5), (3, at(4), 6), (2, at(5), 7), (2, at(5), 7)]
    found = as_of(spark.createDataFrame(events, "k long, t timestamp, n int"), states, "k", "t", target_rows=target_rows)
    assert found.columns == ["k", "t", "n", "state"]
    assert sorted((r.n, r.state) for r in found.collect()) == [(0, "a"), (1, "a"), (2, "a"), (3, "b"), (4, "b"), (5, None), (7, "c"), (7, "c")]


def test_rerun_replaces_the_days(spark, sf_tiny):
    assert attributes.daily_slices_as_of_job(spark, sf_tiny).count() == attributes.daily_slices_as_of_job(spark, sf_tiny).count() > 0
