"""Records from stored job-board and map pages, and map look-ups of addresses.

Pages come from a table ``scraped_pages(page_id, url, html, http_status, fetched_at)`` that a
fetcher filled; the jobs here turn them into link lists, vacancy records and place records.
Selectors are parameters (``Select`` specs); the defaults describe the two sites' markup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType, TimestampType

from pulsekit.functions.expressions import pair_lists
from pulsekit.operators.extraction import Select, extract
from pulsekit.session import materialize, output_dir
from pulsekit.sources.sinks import write_delimited
from pulsekit.sources.tables import read_table

SEARCH_PAGES = "/search/vacancy"
VACANCY_PAGES = "/vacancy/"
PLACE_PAGES = "/org/"
LOOKUP_PREFIX = "https://maps.example/?text="
SALARY_TAX_NOTE = " до вычета налогов"

VACANCY_LINK = Select("class", "result-card__title", tag="a", take="href", many=True, exact=True)

VACANCY_FIELDS = {
    "title": Select("data-qa", "job-title"),
    "salary": Select("data-qa", "job-salary"),
    "city_main": Select("data-qa", "job-location"),
    "city_fallback": Select("data-qa", "job-address"),
    "description": Select(tag="p", within=Select("class", "job-description"), nth=1),
    "posted": Select("class", "job-posted", tag="p"),
    "canonical": Select("rel", "canonical", tag="link", take="href"),
    "og_title": Select("property", "og:title", tag="meta", take="content"),
}

PLACE_FIELDS = {
    "address": Select("class", "place-header__address", tag="div"),
    "stop": Select("class", "transit-stop__name", tag="div"),
    "reviews": Select("class", "review__text", many=True),
    "features": Select("class", "feature__label", many=True),
    "operations": Select("class", "payment-option__label", many=True),
    "days": Select("class", "hours__day", many=True),
    "intervals": Select("class", "hours__interval", many=True),
}

PLACE_SCHEMA = StructType(
    [
        StructField("page_id", LongType()),
        StructField("url", StringType()),
        StructField("address", StringType()),
        StructField("stop", StringType()),
        StructField("reviews", ArrayType(StringType())),
        StructField("features", ArrayType(StringType())),
        StructField("operations", ArrayType(StringType())),
        StructField("hours", ArrayType(StringType())),
        StructField("time_added", TimestampType()),
    ]
)


def pages_of_kind(pages: DataFrame, marker: str) -> DataFrame:
    return pages.where(F.col("url").contains(marker))


def vacancy_links(pages: DataFrame, link: Select = VACANCY_LINK) -> DataFrame:
    """One row per result link of each search page, numbered from 0 in page order."""
    found = extract(pages_of_kind(pages, SEARCH_PAGES), {"links": link}, ["page_id"])
    rows = found.select("page_id", F.posexplode("links").alias("position", "href"))
    return rows.select(
        "page_id",
        F.col("position").cast("int").alias("position"),
        "href",
        F.regexp_extract("href", r"/vacancy/(\d+)", 1).try_cast("long").alias("vacancy_id"),
    )


def vacancy_records(pages: DataFrame, fields: dict[str, Select] = VACANCY_FIELDS) -> DataFrame:
    """One record per vacancy page: title, salary before the tax note, city with a fallback, and more."""
    found = extract(pages_of_kind(pages, VACANCY_PAGES), fields, ["page_id", "url"])
    salary = F.substring_index(F.col("salary"), SALARY_TAX_NOTE, 1)
    return found.select(
        "page_id",
        "url",
        "title",
        F.when(F.trim(salary) != "", F.trim(salary)).alias("salary"),
        F.coalesce("city_main", "city_fallback").alias("city"),
        "description",
        "posted",
        F.coalesce("canonical", "url").alias("link"),
        "og_title",
    )


def vacancy_crawl(pages: DataFrame) -> DataFrame:
    """Follow the links of stored search pages: the newest stored record of each linked vacancy.

    The newest page of a vacancy is found from URLs and fetch times alone, so that only these pages are
    parsed, however often a vacancy was fetched. ``href`` is one of the links that lead to it.
    """
    linked = materialize(vacancy_links(pages).where("vacancy_id is not null").groupBy("vacancy_id").agg(F.count("*").alias("links"), F.min("href").alias("href")))
    number = F.regexp_extract("url", VACANCY_PAGES + r"(\d+)", 1).try_cast("long")
    newest = F.max_by("page_id", F.struct("fetched_at", "page_id"))
    stored = pages_of_kind(pages, VACANCY_PAGES).groupBy(number.alias("vacancy_id")).agg(F.count("*").alias("stored_pages"), newest.alias("page_id"))
    found = materialize(linked.join(stored, "vacancy_id", "left").na.fill(0, ["stored_pages"]))
    records = vacancy_records(pages.join(found.select("page_id"), "page_id", "left_semi")).drop("url", "og_title").dropDuplicates(["page_id"])
    return found.join(records, "page_id", "left").select(
        "vacancy_id", "links", "stored_pages", "page_id", "title", "salary", "city", "description", "posted", "link", "href"
    )


def place_fields(pages: DataFrame, fields: dict[str, Select] = PLACE_FIELDS) -> DataFrame:
    """What the place pages say, field by field; stored once, since records and rejects both read it."""
    return materialize(extract(pages_of_kind(pages, PLACE_PAGES), fields, ["page_id", "url", "fetched_at"]))


def place_records(found: DataFrame) -> DataFrame:
    """One record per place page, from its ``place_fields``, whose day and interval lists have equal length; hours paired by position."""
    paired = pair_lists("days", "intervals")
    return found.where(F.size("days") == F.size("intervals")).select(
        "page_id",
        "url",
        "address",
        "stop",
        "reviews",
        "features",
        "operations",
        paired.alias("hours"),
        F.col("fetched_at").alias("time_added"),
    )


def rejected_places(found: DataFrame) -> DataFrame:
    """Place pages left out because their day and interval lists differ in length."""
    return found.where(F.size("days") != F.size("intervals")).select(
        "page_id", "url", F.size("days").alias("days"), F.size("intervals").alias("intervals")
    )


def lookup_urls(addresses: DataFrame, prefix: str = LOOKUP_PREFIX) -> DataFrame:
    """A map-search URL per address: '/' becomes a space, nothing else changes."""
    return addresses.select(
        "address", "category", F.concat(F.lit(prefix), F.replace(F.col("address"), F.lit("/"), F.lit(" "))).alias("lookup_url")
    )


def attach_coordinates(addresses: DataFrame) -> DataFrame:
    """Latitude and longitude from the ``center=LAT%2CLON`` parameter of the resolved URL."""
    center = F.regexp_extract(F.col("resolved_url"), r"(?:^|[?&])center=([^&]*)", 1)
    parts = F.split(center, "(?i)%2C")
    lat = F.when(F.size(parts) == 2, parts[0].try_cast("double"))
    lon = F.when(F.size(parts) == 2, parts[1].try_cast("double"))
    both = lat.isNotNull() & lon.isNotNull()
    return addresses.select(
        "address", "category", "resolved_url", F.when(both, lat).alias("lat"), F.when(both, lon).alias("lon")
    )


# ---------------------------------------------------------------------------------------------
# Jobs over the raw tables
# ---------------------------------------------------------------------------------------------


def _pages(spark, tables_dir):
    return read_table(spark, tables_dir, "scraped_pages")


def vacancy_links_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vacancy_links(_pages(spark, tables_dir))


def vacancy_crawl_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per linked vacancy; those without a stored page are written as the next fetch's work list."""
    found = materialize(vacancy_crawl(_pages(spark, tables_dir)))
    missing = found.where("stored_pages = 0").select("vacancy_id", "href", "links")
    missing.write.mode("overwrite").parquet(vacancy_work_list(spark))
    return found.drop("href")


def vacancy_work_list(spark: SparkSession) -> str:
    return output_dir(spark, "vacancies_to_fetch")


def vacancy_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vacancy_records(_pages(spark, tables_dir))


def place_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place records; the rejected pages are written beside them for review."""
    found = place_fields(_pages(spark, tables_dir))
    rejected_places(found).write.mode("overwrite").parquet(output_dir(spark, "places", "rejected"))
    return place_records(found)


def place_records_export_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write place records as CSV with a header (folder replaced) and return the records."""
    records = place_records(place_fields(_pages(spark, tables_dir)))
    write_delimited(records, output_dir(spark, "places", "export"))
    return records


def address_lookup_urls_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookup_urls(read_table(spark, tables_dir, "addresses"))


def address_coordinates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return attach_coordinates(read_table(spark, tables_dir, "addresses"))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the URL jobs
# ---------------------------------------------------------------------------------------------

ADDRESS_LOOKUP_URLS_SQL = """
SELECT address, category, 'https://maps.example/?text=' || replace(address, '/', ' ') AS lookup_url FROM addresses
"""

ADDRESS_COORDINATES_SQL = """
WITH c AS (
  SELECT *, string_split(regexp_extract(resolved_url, '(?:^|[?&])center=([^&]*)', 1), '%2C') AS parts FROM addresses
), p AS (
  SELECT *, CASE WHEN len(parts) = 2 THEN TRY_CAST(parts[1] AS DOUBLE) END AS la,
            CASE WHEN len(parts) = 2 THEN TRY_CAST(parts[2] AS DOUBLE) END AS lo FROM c
)
SELECT address, category, resolved_url,
       CASE WHEN la IS NOT NULL AND lo IS NOT NULL THEN la END AS lat,
       CASE WHEN la IS NOT NULL AND lo IS NOT NULL THEN lo END AS lon
FROM p
"""
