"""Data-quality profiles of raw tables: null rates per column and exact repeated rows per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulsekit.operators.profiling import duplicate_profile, missing_profile
from pulsekit.sources.tables import read_table

MISSING_TABLES = ["listings", "games"]
DUPLICATE_TABLES = ["visits", "purchases", "costs", "app_events", "experiment_events", "games"]


def _stack(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def missing_profile_job(spark: SparkSession, tables_dir: str, tables: list[str] = MISSING_TABLES) -> DataFrame:
    return _stack([missing_profile(read_table(spark, tables_dir, t), t) for t in tables])


def duplicate_profile_job(spark: SparkSession, tables_dir: str, tables: list[str] = DUPLICATE_TABLES) -> DataFrame:
    return _stack([duplicate_profile(read_table(spark, tables_dir, t), t) for t in tables])


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB). The column lists are the tables' documented layouts with the type names
# Spark reports for them.
# ---------------------------------------------------------------------------------------------

LISTINGS_COLUMNS = [
    ("total_images", "int"), ("last_price", "double"), ("total_area", "double"), ("first_day_exposition", "string"),
    ("rooms", "int"), ("ceiling_height", "double"), ("floors_total", "int"), ("living_area", "double"),
    ("floor", "int"), ("is_apartment", "boolean"), ("studio", "boolean"), ("open_plan", "boolean"),
    ("kitchen_area", "double"), ("balcony", "int"), ("locality_name", "string"), ("airports_nearest", "double"),
    ("cityCenters_nearest", "double"), ("parks_around3000", "int"), ("parks_nearest", "double"),
    ("ponds_around3000", "int"), ("ponds_nearest", "double"), ("days_exposition", "int"),
]
GAMES_COLUMNS = [
    ("Name", "string"), ("Platform", "string"), ("Year_of_Release", "int"), ("Genre", "string"),
    ("NA_sales", "double"), ("EU_sales", "double"), ("JP_sales", "double"), ("Other_sales", "double"),
    ("Critic_Score", "double"), ("User_Score", "string"), ("Rating", "string"),
]


def _missing_sql(table: str, columns: list[tuple[str, str]]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, '{t}' AS data_type, count(\"{c}\") AS non_null, "
        f"count(*) - count(\"{c}\") AS nulls, round_even((count(*) - count(\"{c}\")) * 1000.0 / count(*), 0) / 10 AS null_pct "
        f"FROM {table}"
        for c, t in columns
    )


MISSING_PROFILE_SQL = _missing_sql("listings", LISTINGS_COLUMNS) + "\nUNION ALL\n" + _missing_sql("games", GAMES_COLUMNS)

DUPLICATE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS duplicate_rows, "
    f"round_even((count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t}))) * 10000.0 / count(*), 0) / 100 AS dup_pct FROM {t}"
    for t in DUPLICATE_TABLES
)
