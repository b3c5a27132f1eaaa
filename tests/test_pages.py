import datetime as dt
import re

import pytest
from pyspark.sql import Row

from pulsekit.operators.extraction import Select, parse_fields
from pulsekit.plans import pages as pg
from tests.oracle import assert_same_rows, duckdb_frame

# The pages below are made up for the test: small snippets with the markup problems of real fetches.
VACANCY = (
    '<html><head><link rel="canonical" href="https://jobs.example/vacancy/9?a=1&amp;b=2">'
    '<meta property="og:title" content="Data &amp; BI"></head><body>'
    '<h1 data-qa="job-title">  Analyst  of\n data </h1>'
    '<span data-qa="job-salary">от 50 000 ₽ до вычета налогов</span>'
    '<p data-qa="job-address">Town</p>'
    '<script>var s = "</p><p data-qa=\'job-title\'>fake</p>";</script>'
    '<div class="job-description"><p>first</p><p>second <b>bold</b> &lt;tag&gt;</p><p>third</div>'
    '<p class="job-posted">today'
)
SEARCH = (
    '<div><a class="x result-card__title" href="https://jobs.example/vacancy/26?from=search&amp;pos=0">A</a>'
    '<a class="result-card__titled" href="/vacancy/1">no</a>'
    '<a href="/vacancy/70" class="result-card__title">B</a>'
    '<a class="result-card__title" href="https://jobs.example/about">C</a>'
    '<a class="result-card__title" href="/vacancy/5'
)
PLACE_OK = (
    '<div class="place-header__address">ул. Тихая, 62/1</div><div class="transit-stop__name">Stop</div>'
    '<div class="hours__day">пн</div><div class="hours__day">вт</div>'
    '<div class="hours__interval">8:00–20:00</div><div class="hours__interval">9:00–21:00</div>'
    '<span class="review__text">good 🙂</span><span class="review__text">bad, "really"\nbad</span>'
)
PLACE_BAD = '<div class="hours__day">пн</div><div class="hours__day">вт</div><div class="hours__interval">8:00</div>'


def _pages(spark, rows):
    t = dt.datetime(2024, 3, 4, 5, 27, 5, 433376)
    return spark.createDataFrame(
        [Row(page_id=i, url=u, html=h, http_status=200, fetched_at=t) for i, (u, h) in enumerate(rows, start=1)],
        "page_id long, url string, html string, http_status int, fetched_at timestamp",
    )


def test_vacancy_record_fields(spark):
    pages = _pages(spark, [("https://jobs.example/vacancy/9", VACANCY)])
    r = pg.vacancy_records(pages).collect()[0]
    assert r.title == "Analyst of data"
    assert r.salary == "от 50 000 ₽"
    assert r.city == "Town"
    assert r.description == "second bold <tag>"
    assert r.posted == "today"
    assert r.link == "https://jobs.example/vacancy/9?a=1&b=2"
    assert r.og_title == "Data & BI"


def test_vacancy_defaults_when_absent(spark):
    pages = _pages(spark, [("https://jobs.example/vacancy/3", "<html><body><h1 data-qa=\"job-title\">T</h1>")])
    r = pg.vacancy_records(pages).collect()[0]
    assert (r.title, r.salary, r.city, r.description, r.link) == ("T", None, None, None, "https://jobs.example/vacancy/3")


def test_search_links(spark):
    pages = _pages(spark, [("https://jobs.example/search/vacancy?text=a", SEARCH)])
    rows = sorted((r.position, r.href, r.vacancy_id) for r in pg.vacancy_links(pages).collect())
    assert rows == [
        (0, "https://jobs.example/vacancy/26?from=search&pos=0", 26),
        (1, "/vacancy/70", 70),
        (2, "https://jobs.example/about", None),
    ]


def test_place_pairing_and_rejection(spark):
    pages = _pages(spark, [("https://maps.example/org/1/", PLACE_OK), ("https://maps.example/org/2/", PLACE_BAD)])
    rows = pg.place_records(pg.place_fields(pages)).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r.hours == ["пн 8:00–20:00", "вт 9:00–21:00"]
    assert r.reviews == ["good 🙂", 'bad, "really" bad'] and r.features == [] and r.operations == []
    assert [x.page_id for x in pg.rejected_places(pg.place_fields(pages)).collect()] == [2]


def test_parser_never_fails_on_garbage():
    for html in ["", "<", "<div class=", "<<<>>>", "</p></p>", "<p>" * 1000, "\x00�<a href='x"]:
        parse_fields(html, [Select("class", "x"), Select(tag="a", take="href", many=True)])


def test_links_match_a_brute_force_count(spark, sf_small):
    raw = pg.read_table(spark, sf_small, "scraped_pages").where("url LIKE '%/search/vacancy%'").collect()
    expected = 0
    for p in raw:
        body = re.sub(r"(?is)<script\b.*?(</script>|$)", "", p.html)
        for tag in re.findall(r"<a\b[^>]*>", body):
            m = re.search(r'class\s*=\s*"([^"]*)"', tag)
            if m and "result-card__title" in m.group(1).split() and re.search(r"href\s*=", tag):
                expected += 1
    assert pg.vacancy_links_job(spark, sf_small).count() == expected


@pytest.mark.parametrize(
    "job,sql",
    [(pg.address_lookup_urls_job, pg.ADDRESS_LOOKUP_URLS_SQL), (pg.address_coordinates_job, pg.ADDRESS_COORDINATES_SQL)],
    ids=["lookup", "coordinates"],
)
def test_address_jobs_match_reference_sql(spark, sf_small, job, sql):
    assert_same_rows(job(spark, sf_small), duckdb_frame(sf_small, sql))


def test_coordinates_edge_cases(spark):
    df = spark.createDataFrame(
        [Row(address="a", category="c", resolved_url=u) for u in
         ["https://maps.example/?center=56.3%2C44.0&zoom=15", "https://maps.example/?zoom=15", None, "https://m/?center=x%2C1"]],
        "address string, category string, resolved_url string",
    )
    got = [(r.lat, r.lon) for r in pg.attach_coordinates(df).collect()]
    assert got == [(56.3, 44.0), (None, None), (None, None), (None, None)]


def test_crawl_takes_the_newest_page_of_each_linked_vacancy(spark, sf_small):
    crawled = {r.vacancy_id: r for r in pg.vacancy_crawl_job(spark, sf_small).collect()}
    links = [r.vacancy_id for r in pg.vacancy_links_job(spark, sf_small).collect() if r.vacancy_id is not None]
    assert {v: r.links for v, r in crawled.items()} == {v: links.count(v) for v in set(links)}
    fetched = {r.page_id: r.fetched_at for r in pg.read_table(spark, sf_small, "scraped_pages").select("page_id", "fetched_at").collect()}
    stored = {}
    for r in pg.vacancy_records_job(spark, sf_small).collect():
        if number := re.search(r"/vacancy/(\d+)", r.url):
            stored.setdefault(int(number[1]), []).append((fetched[r.page_id], r.page_id, r))
    for vacancy, r in crawled.items():
        pages = stored.get(vacancy, [])
        newest = max(pages, key=lambda p: p[:2])[2] if pages else None
        assert r.stored_pages == len(pages)
        assert all(r[c] == (newest and newest[c]) for c in ("page_id", "title", "salary", "city", "description", "posted", "link"))
    waiting = spark.read.parquet(pg.vacancy_work_list(spark)).collect()
    assert {r.vacancy_id for r in waiting} == set(crawled) - set(stored) and all(str(r.vacancy_id) in r.href for r in waiting)
