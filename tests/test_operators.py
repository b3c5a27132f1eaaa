import datetime as dt

from pyspark.sql import Row
from pyspark.sql import functions as F

from pulsekit.functions import expressions as ex
from pulsekit.operators import cleaning, relational
from pulsekit.plans import behaviour


def test_outer_join_fills_measures(spark):
    a = spark.createDataFrame([Row(u=0, x=1), Row(u=1, x=2)])
    b = spark.createDataFrame([Row(u=1, y=5), Row(u=2, y=7)])
    got = sorted(tuple(r) for r in relational.outer_join(a, b, ["u"], {"x": 0, "y": 0}).collect())
    assert got == [(0, 1, 0), (1, 2, 5), (2, 0, 7)]


def test_mark_exists_and_overlap(spark):
    a = spark.createDataFrame([Row(u=1), Row(u=2), Row(u=3)])
    b = spark.createDataFrame([Row(u=2), Row(u=2), Row(u=9)])
    flags = {r.u: r.payer for r in relational.mark_exists(a, b, "u", "payer").collect()}
    assert flags == {1: False, 2: True, 3: False}
    assert relational.overlap(a, b, "u").collect()[0].shared == 1


def test_not_equal_keeps_missing(spark):
    df = spark.createDataFrame([Row(s=None), Row(s=0.0), Row(s=7.5)], "s double")
    assert df.where(relational.not_equal_keep_null("s", 0.0)).count() == 2


def test_trim_outliers_bounds_and_exclusions(spark):
    df = spark.createDataFrame([Row(h=v) for v in [1.9, 2.0, 2.5, 4.5, 4.6, None, 3.0]], "h double")
    kept = sorted(r.h for r in relational.trim_outliers(df, {"h": (2.0, 4.5, (False, True))}, {"h": [3.0]}).collect())
    assert kept == [2.5, 4.5]


def test_flow_links_share_of_kept_outflow(spark):
    # Links from one node with counts 30, 20 and 10; only counts above 10 are kept.
    rows = []
    for target, n in [("B", 30), ("C", 20), ("D", 10)]:
        rows += [Row(user_id=f"u{target}{i}", session_no=1, step=1, source="A", target=target) for i in range(n)]
        rows += [Row(user_id=f"u{target}{i}", session_no=1, step=2, source=target, target=None) for i in range(n)]
    steps = spark.createDataFrame(rows, "user_id string, session_no int, step int, source string, target string")
    flows = behaviour.path_flows(steps, behaviour.path_nodes(steps))
    assert sorted((r.target, r.pct) for r in flows.collect()) == [("B", 60.0), ("C", 40.0)]


def test_first_non_null_in_time_order(spark):
    from pulsekit.plans.marketing import first_non_null

    t = dt.datetime(2019, 5, 1)
    df = spark.createDataFrame([Row(u=1, ts=t, c=None), Row(u=1, ts=t + dt.timedelta(hours=1), c="b")], "u int, ts timestamp, c string")
    assert df.groupBy("u").agg(first_non_null("c", "ts").alias("c")).collect()[0].c == "b"


def test_lifetime_counts_elapsed_days(spark):
    first = dt.datetime(2019, 5, 1, 23)
    df = spark.createDataFrame([Row(ts=first + dt.timedelta(hours=2)), Row(ts=first - dt.timedelta(hours=1))])
    got = [r.l for r in df.select(ex.lifetime_days("ts", F.lit(first)).alias("l")).collect()]
    assert got == [0, -1]


def test_rounding_half_to_even(spark):
    df = spark.createDataFrame([Row(t=dt.datetime(2019, 1, 1, 0, 0, 0, 500000)), Row(t=dt.datetime(2019, 1, 1, 0, 0, 1, 500000))])
    secs = [r.s.second for r in df.select(ex.round_to_second("t").alias("s")).collect()]
    assert secs == [0, 2]
    m = spark.createDataFrame([Row(d=2500.0), Row(d=3500.0)])
    assert [r.km for r in m.select(ex.round_half_even(F.col("d") / 1000).alias("km")).collect()] == [2.0, 4.0]
    r = spark.createDataFrame([Row(n=1, d=40)]).select(ex.ratio("n", "d", 0, 100.0).alias("p")).collect()[0]
    assert r.p == 2.0


def test_position_category(spark):
    df = spark.createDataFrame([Row(f=1, t=1), Row(f=5, t=5), Row(f=3, t=5), Row(f=6, t=5)])
    assert [r.c for r in df.select(ex.position_category("f", "t").alias("c")).collect()] == ["first", "last", "other", None]


def test_snake_case_names():
    assert [cleaning.snake_case(n) for n in ["User Id", "userId", "user.id", "NA_sales", "Year_of_Release"]] == [
        "user_id", "user_id", "user_id", "na_sales", "year_of_release"
    ]


def test_timestamp_parsing_accepts_unpadded_and_rejects_impossible(spark):
    df = spark.createDataFrame([Row(s="1.5.2019 9:05"), Row(s="01.05.2019 09:05"), Row(s="31.02.2019 25:61")])
    got = [r.t for r in df.select(ex.parse_timestamp("s", "d.M.yyyy H:mm").alias("t")).collect()]
    assert got[0] == got[1] == dt.datetime(2019, 5, 1, 9, 5) and got[2] is None


def test_pivot_and_conditional_counts(spark):
    df = spark.createDataFrame([Row(w=1, s="new", n=3), Row(w=2, s="gone", n=-1)])
    wide = {r.w: (r.new, r.gone, r.retained) for r in relational.pivot_table(df, ["w"], "s", ["retained", "new", "gone"], F.first("n"), 0).collect()}
    assert wide == {1: (3, 0, 0), 2: (0, -1, 0)}
    ev = spark.createDataFrame([Row(d=1, u=1, a="like"), Row(d=1, u=1, a="like"), Row(d=1, u=2, a="view")])
    c = relational.conditional_counts(ev, ["d"], {"likes": F.col("a") == "like"}, distinct_of="u").collect()[0]
    assert c.likes == 1


def test_hot_key_chunks_are_bounded(spark):
    from pulsekit.operators.sequences import with_chunks

    t0 = dt.datetime(2019, 10, 7)
    hot = [Row(u="hot", t=t0 + dt.timedelta(seconds=s)) for s in range(0, 7200, 2)]
    cold = [Row(u=f"c{i}", t=t0 + dt.timedelta(minutes=i)) for i in range(50)]
    chunked = with_chunks(spark.createDataFrame(hot + cold), ["u"], "t", 3600, 100)
    sizes = chunked.groupBy("u", "_chunk").count()
    assert sizes.where("u = 'hot'").agg(F.max("count")).collect()[0][0] <= 100
    assert sizes.where("u != 'hot'").agg(F.max("count")).collect()[0][0] == 1
    assert chunked.count() == len(hot) + len(cold)


def test_distinct_count_exact_and_sketch(spark):
    df = spark.createDataFrame([Row(g=g, u=u) for g in ("a", "b") for u in range(40 if g == "a" else 7)] * 2)
    exact = {r.g: r.u_distinct for r in relational.distinct_count(df, ["g"], "u").collect()}
    approx = {r.g: r.u_distinct for r in relational.distinct_count(df, ["g"], "u", approx=True).collect()}
    assert exact == {"a": 40, "b": 7} and approx == exact
