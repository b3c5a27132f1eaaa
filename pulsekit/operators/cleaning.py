"""Cleaning operators: column names, casts with null tokens, imputation, remapping, outlier trims.

Statistics used for imputation (a median, a ratio of means) are single values computed by scalar
subqueries, so filling a column never joins the table to anything.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsekit.operators.quantiles import exact_median


def snake_case(name: str) -> str:
    """``User Id``, ``userId`` and ``user.id`` become ``user_id``; ``NA_sales`` becomes ``na_sales``."""
    s = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", name.strip())
    s = re.sub(r"[\s.\-]+", "_", s)
    return re.sub(r"_+", "_", s).lower()


def normalize_columns(df: DataFrame, overrides: dict[str, str] | None = None) -> DataFrame:
    """Rename every column to snake_case (``toDF`` needs no quoting of dotted names)."""
    overrides = overrides or {}
    return df.toDF(*[overrides.get(c, snake_case(c)) for c in df.columns])


def lower_columns(df: DataFrame) -> DataFrame:
    return df.toDF(*[c.lower() for c in df.columns])


def to_number(c: str | Column, null_tokens: tuple[str, ...] = ("tbd",)) -> Column:
    """Text to double with listed tokens as null; text that is not a number also becomes null."""
    x = F.col(c) if isinstance(c, str) else c
    for token in null_tokens:
        x = F.nullif(x, F.lit(token))
    return x.try_cast("double")


def cast_columns(df: DataFrame, types: dict[str, str], null_tokens: tuple[str, ...] = (), lenient: bool = True) -> DataFrame:
    """Cast listed columns; tokens become null first. Lenient casts give null instead of failing."""
    out = df
    for name, t in types.items():
        x = F.col(name)
        for token in null_tokens:
            x = F.nullif(x, F.lit(token))
        out = out.withColumn(name, x.try_cast(t) if lenient else x.cast(t))
    return out


def drop_missing(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.na.drop(subset=cols)


def impute_median(df: DataFrame, col: str) -> DataFrame:
    """Fill nulls with the exact (interpolated) median of the column."""
    median = exact_median(df, col).select("median").scalar()
    return df.withColumn(col, F.coalesce(F.col(col), median.cast(df.schema[col].dataType)))


def impute_ratio(df: DataFrame, col: str, base: str) -> DataFrame:
    """Fill nulls with ``base * mean(col) / mean(base)``, each mean over its own non-null values."""
    factor = df.select(F.avg(col) / F.avg(base)).scalar()
    return df.withColumn(col, F.coalesce(F.col(col), F.col(base) * factor))


def remap_values(df: DataFrame, col: str, mapping: dict) -> DataFrame:
    """Exact replacement of listed values; other values are unchanged."""
    expr = None
    c = F.col(col)
    for src, dst in mapping.items():
        expr = F.when(c == F.lit(src), F.lit(dst)) if expr is None else expr.when(c == F.lit(src), F.lit(dst))
    return df if expr is None else df.withColumn(col, expr.otherwise(c))


def replace_substrings(df: DataFrame, col: str, replacements: list[tuple[str, str]]) -> DataFrame:
    """Ordered literal substring replacements (each sees the result of the previous one)."""
    x = F.col(col)
    for src, dst in replacements:
        x = F.replace(x, F.lit(src), F.lit(dst))
    return df.withColumn(col, x)


def update_where(df: DataFrame, cond: Column, col: str, value) -> DataFrame:
    return df.withColumn(col, F.when(cond, value).otherwise(F.col(col)))
