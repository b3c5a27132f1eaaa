import datetime as dt
import random

from pulsekit.llm.url_filter import filter_captures, validity_intervals

CHANGES = "entry string, category string, changed_on date, listed boolean"
DAY = dt.date(2024, 1, 1)


def in_force(changes, host, day):
    """Categories of the entries that cover ``host`` and whose last change up to ``day`` lists them."""
    out = set()
    for entry, category in {(e.lower(), c) for e, c, _, _ in changes}:
        if host == entry or host.endswith("." + entry):
            past = [(on, listed) for e, c, on, listed in changes if (e.lower(), c) == (entry, category) and on <= day]
            if past and max(past)[1]:
                out.add(category)
    return sorted(out)


def test_every_capture_is_judged_by_the_day_of_its_fetch(spark):
    rng = random.Random(6)
    hosts = ["a.example", "www.a.example", "b.example", "x.y.b.example", "example", "ba.example", "c.test"]
    changes = [(rng.choice(hosts[:5]).upper(), rng.choice("pq"), DAY + dt.timedelta(rng.randrange(60)), rng.random() < 0.6) for _ in range(60)]
    captures = [(i, f"{rng.choice(['http://', 'HTTPS://u:p@', '//'])}{rng.choice(hosts)}{rng.choice(['', ':80/x', '/a?b=//c.test', '#f', './'])}", DAY + dt.timedelta(rng.randrange(-5, 70))) for i in range(500)]
    got = filter_captures(spark.createDataFrame(captures, "page_id long, url string, fetched_on date"), spark.createDataFrame(changes, CHANGES)).collect()
    assert len(got) == 500
    for r in got:
        host = r.url.lower().split("//", 1)[1].split("/")[0].split("#")[0].split("@")[-1].split(":")[0].rstrip(".")
        assert r.categories == in_force(changes, host, r.fetched_on), r
        assert r.blocked == bool(r.categories)


def test_intervals(spark):
    day = lambda n: DAY + dt.timedelta(n)
    changes = [("a", "p", day(0), True), ("a", "p", day(5), False), ("a", "p", day(9), True), ("a", "p", day(9), False), (None, "p", day(1), True), ("b", "p", None, True), ("b", "p", day(1), None)]
    got = validity_intervals(spark.createDataFrame(changes, CHANGES)).collect()
    assert sorted(map(tuple, got), key=str) == [("a", "p", day(0), day(5)), ("a", "p", day(9), None)]


def test_odd_captures_and_empty_tables(spark):
    rows = [(None, DAY, "old"), ("", DAY, "old"), ("no url", DAY, "old"), ("http://a.example/", None, "old"), ("http://A.example/", DAY, "old"), ("http://A.example/", DAY, "old")]
    captures = spark.createDataFrame(rows, "url string, fetched_on date, blocked string")
    changes = spark.createDataFrame([("a.example", None, DAY, True)], CHANGES)
    got = filter_captures(captures, changes).collect()
    assert len(got) == 6 and sum(r.blocked for r in got) == 2
    assert not any(r.blocked for r in filter_captures(captures, changes.limit(0)).collect())
    assert filter_captures(captures.limit(0), changes).count() == 0
    clash = captures.selectExpr("url", "fetched_on", "'mine' as host", "'mine' as _host", "1 as entry", "2 as row")
    got = filter_captures(clash, changes)
    assert got.columns == ["url", "fetched_on", "host", "_host", "entry", "row", "blocked", "categories"]
    assert {(r.host, r._host, r.entry, r.row) for r in got.collect()} == {("mine", "mine", 1, 2)} and got.where("blocked").count() == 2
