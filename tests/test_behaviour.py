import datetime as dt
import re

import pytest
from pyspark.sql import Row

from pulsekit.operators.sequences import ordered_steps, sessionize
from pulsekit.plans import behaviour as b
from tests.oracle import assert_same_rows, duckdb_frame

CASES = [
    (b.app_events_prepare_job, b.PREPARED_SQL),
    (b.raw_event_name_counts_job, b.RAW_EVENT_NAME_COUNTS_SQL),
    (b.log_overview_job, b.LOG_OVERVIEW_SQL),
    (b.events_per_day_job, b.EVENTS_PER_DAY_SQL),
    (b.event_reach_job, b.EVENT_REACH_SQL),
    (b.sessionize_events_job, b.SESSIONIZE_SQL),
    (b.session_table_job, b.SESSION_TABLE_SQL),
    (b.session_summary_job, b.SESSION_SUMMARY_SQL),
    (b.path_steps_job, b.PATH_STEPS_SQL),
    (b.step_depth_job, b.STEP_DEPTH_SQL),
    (b.path_nodes_job, b.PATH_NODES_SQL),
    (b.path_flows_job, b.PATH_FLOWS_SQL),
    (b.event_funnel_job, b.EVENT_FUNNEL_SQL),
    (b.converter_actions_job, b.CONVERTER_ACTIONS_SQL),
    (b.action_conversion_job, b.ACTION_CONVERSION_SQL),
    (b.behaviour_segments_job, b.BEHAVIOUR_SEGMENTS_SQL),
    (b.source_conversion_job, b.SOURCE_CONVERSION_SQL),
    (b.sessions_export_job, b.SESSION_TABLE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_small, job, sql):
    assert_same_rows(job(spark, sf_small), duckdb_frame(sf_small, sql))


def _events(spark, rows):
    return spark.createDataFrame(
        [Row(user_id=u, event_time=t, event_name=n) for u, t, n in rows],
        "user_id string, event_time timestamp, event_name string",
    )


def test_session_gap_equal_to_timeout_stays(spark):
    t0 = dt.datetime(2019, 10, 7)
    ev = _events(spark, [("u", t0, "a"), ("u", t0 + dt.timedelta(minutes=30), "b"), ("u", t0 + dt.timedelta(minutes=60, seconds=1), "c")])
    table = b.session_table(b.sessionize_events(ev)).orderBy("session_no").collect()
    assert [(r.session_no, r.duration_s) for r in table] == [(1, 1800), (2, 0)]


def test_sessions_across_chunks_match_single_window(spark):
    # Many events of one user spread over several hours: chunked numbering equals one ordered pass.
    t0 = dt.datetime(2019, 10, 7)
    gaps = [0, 5, 40, 3, 29, 31, 90, 1, 1, 200, 30, 30, 30, 31, 0, 0, 45]
    times, t = [], t0
    for g in gaps:
        t = t + dt.timedelta(minutes=g)
        times.append(t)
    ev = _events(spark, [("hot", x, "e") for x in times] + [("other", t0, "e")])
    got = sorted((r.event_time, r.session_no) for r in sessionize(ev, "user_id", "event_time", 1800, chunk_seconds=600).where("user_id = 'hot'").collect())
    fine = sorted((r.event_time, r.session_no) for r in sessionize(ev, "user_id", "event_time", 1800, chunk_seconds=86400, target_rows=2).where("user_id = 'hot'").collect())
    assert fine == got
    expected, s, prev = [], 0, None
    for x in times:
        if prev is None or (x - prev).total_seconds() > 1800:
            s += 1
        expected.append((x, s))
        prev = x
    assert got == expected


def test_steps_across_chunks(spark):
    t0 = dt.datetime(2019, 10, 7)
    rows = [("u", t0 + dt.timedelta(minutes=7 * i), n) for i, n in enumerate("abcabbcda")]
    ev = _events(spark, rows).withColumn("session_no", __import__("pyspark.sql.functions", fromlist=["lit"]).lit(1))
    got = sorted((r.step, r.event_name, r.next_value) for r in ordered_steps(ev, ["user_id", "session_no"], "event_time", "event_name", "event_name", chunk_seconds=900).collect())
    names = "abcabbcda"
    assert got == [(i + 1, n, names[i + 1] if i + 1 < len(names) else None) for i, n in enumerate(names)]
    fine = sorted((r.step, r.event_name, r.next_value) for r in ordered_steps(ev, ["user_id", "session_no"], "event_time", "event_name", "event_name", chunk_seconds=86400, target_rows=2).collect())
    assert fine == got


def test_path_repeats_dropped(spark):
    t0 = dt.datetime(2019, 10, 7)
    ev = _events(spark, [("u", t0, "A"), ("u", t0 + dt.timedelta(seconds=1), "A"), ("u", t0 + dt.timedelta(seconds=2), "B")])
    steps = b.path_steps(b.sessionize_events(ev)).collect()
    assert sorted((r.step, r.source, r.target) for r in steps) == [(2, "A", "B"), (3, "B", None)]


def test_funnel_needs_strictly_later_first_time(spark):
    t0 = dt.datetime(2019, 10, 7)
    s = dt.timedelta(seconds=1)
    ev = _events(spark, [
        ("u1", t0, "A"), ("u1", t0 + s, "B"),
        ("u2", t0, "B"), ("u2", t0 + s, "A"), ("u2", t0 + 2 * s, "B"),
        ("u3", t0, "A"), ("u3", t0, "B"),
    ])
    got = {r.step: r.users for r in b.event_funnel(ev, [["A", "B"]]).collect()}
    assert got == {1: 3, 2: 1}


def test_funnel_users_never_rise(spark, sf_small):
    rows = b.event_funnel_job(spark, sf_small).collect()
    by_funnel = {}
    for r in rows:
        by_funnel.setdefault(r.funnel, {})[r.step] = r.users
    for steps in by_funnel.values():
        values = [steps[k] for k in sorted(steps)]
        assert values == sorted(values, reverse=True)


def test_ztest_known_values(spark):
    seg = spark.createDataFrame([
        Row(comparison="x", segment="with_extra", users=100, converters=60, rate=0.6),
        Row(comparison="x", segment="without_extra", users=100, converters=40, rate=0.4),
    ])
    r = b.segment_ztest(seg).collect()[0]
    assert r.z == pytest.approx(2.8284271, rel=1e-6)
    assert r.p_value == pytest.approx(0.004678, rel=1e-3)
    assert r.reject is True


def test_ztest_undefined_is_null(spark):
    seg = spark.createDataFrame([Row(comparison="x", segment="with_extra", users=10, converters=0, rate=0.0)])
    r = b.segment_ztest(seg).collect()[0]
    assert r.z is None and r.p_value is None and r.reject is False


def test_correlation_pairs_and_constant(spark, sf_small):
    rows = b.event_correlation_job(spark, sf_small).collect()
    assert len(rows) == 36 and all(r.a < r.b for r in rows)
    expected = duckdb_frame(sf_small, f"""
        WITH p AS ({b.PREPARED_SQL}), u AS (
          SELECT user_id, count(*) FILTER (WHERE event_name = 'map') AS m,
                 count(*) FILTER (WHERE event_name = 'photos_show') AS ph,
                 max(CASE WHEN event_name = 'contacts_show' THEN 1 ELSE 0 END) AS c
          FROM p GROUP BY user_id)
        SELECT corr(m, ph) AS r1, corr(c, m) AS r2 FROM u""")
    got = {(r.a, r.b): r.r for r in rows}
    assert got[("map", "photos_show")] == pytest.approx(expected.r1[0], rel=1e-9)
    assert got[("contacts_show", "map")] == pytest.approx(expected.r2[0], rel=1e-9)


def test_a_busy_user_is_dealt_out_by_chunk(spark):
    """Directly before the windows, rows are shuffled by user and time chunk, not by user alone."""
    events = spark.range(100).selectExpr("id % 3 as user_id", "timestamp_seconds(id * 3600) as ts")
    shuffles = re.findall(r"hashpartitioning\(user_id#\d+L?, _chunk#\d+L?", sessionize(events, "user_id", "ts")._jdf.queryExecution().toString())
    assert shuffles


def test_ztest_has_a_row_for_a_comparison_without_users(spark):
    nobody = spark.createDataFrame([], "comparison string, segment string, users long, converters long, rate double")
    assert [tuple(r) for r in b.segment_ztest(nobody, comparisons=[("a", "b")]).collect()] == [("a+b", 0, 0, 0, 0, None, None, False)]
