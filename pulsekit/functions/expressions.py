"""Scalar column expressions: time grains, rounding, guarded ratios, calendar parts, text helpers.

All of these are compositions of built-in Spark SQL functions, so they run inside whole-stage
code generation and never call Python per row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def instant(value: str | dt.date) -> dt.datetime:
    """A point in time with its zone; text, dates and datetimes without a zone are taken as UTC.

    Spark reads a Python datetime without a zone in the time zone of the driver's machine.
    """
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    elif not isinstance(value, dt.datetime):
        value = dt.datetime.combine(value, dt.time())
    return value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)


def parse_timestamp(c: ColumnLike, fmt: str | None = None) -> Column:
    """Parse text to a timestamp; unparseable text gives null instead of failing the job.

    Use single-letter day and month fields (``d.M.yyyy H:mm``) to accept unpadded input.
    """
    return F.try_to_timestamp(col(c), F.lit(fmt)) if fmt else F.try_to_timestamp(col(c))


def floor_seconds(c: ColumnLike, seconds: int) -> Column:
    """Truncate a timestamp to a grain of ``seconds`` aligned to UTC midnight (e.g. 900 for 15 min)."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(col(c)) / seconds) * seconds)


def week_start(c: ColumnLike) -> Column:
    """The Monday on or before a date or timestamp."""
    return F.trunc(F.to_date(col(c)), "week")


def month_start(c: ColumnLike) -> Column:
    return F.trunc(F.to_date(col(c)), "month")


def round_to_second(c: ColumnLike) -> Column:
    """Round a timestamp to the nearest second, exact halves to the even second."""
    return F.timestamp_micros((F.rint(F.unix_micros(col(c)) / 1_000_000) * 1_000_000).cast("long"))


def round_half_even(x: ColumnLike, digits: int = 0) -> Column:
    """Scale, round half to even, scale back: the floating-point rounding of NumPy and pandas."""
    scale = 10.0**digits
    return F.rint(col(x) * scale) / scale


def ratio(num: ColumnLike, den: ColumnLike, digits: int | None = None, scale: float = 1.0) -> Column:
    """``scale * num / den``, null when ``den`` is 0 or null, optionally rounded half to even.

    The numerator is scaled before dividing, so that for integer inputs an exact half such as
    100 * 1 / 40 = 2.5 is represented exactly and rounds to the even neighbour.
    """
    if digits is None:
        return F.try_divide(col(num).cast("double") * scale, col(den).cast("double"))
    factor = 10.0**digits
    return F.rint(F.try_divide(col(num).cast("double") * (scale * factor), col(den).cast("double"))) / factor


def lifetime_days(ts: ColumnLike, first_ts: ColumnLike) -> Column:
    """Whole 24-hour periods elapsed from ``first_ts`` to ``ts``, rounded down (negative before it)."""
    return F.floor((F.unix_micros(col(ts)) - F.unix_micros(col(first_ts))) / 86_400_000_000).cast("int")


def weekday_monday0(c: ColumnLike) -> Column:
    """Day of week with Monday = 0 … Sunday = 6."""
    return F.weekday(col(c))


def time_of_day(c: ColumnLike) -> Column:
    return F.date_format(col(c), "HH:mm:ss")


def position_category(pos: ColumnLike, total: ColumnLike) -> Column:
    """'first' at position 1, else 'last' at the total, else 'other' in between, else null."""
    p, t = col(pos), col(total)
    return (
        F.when(p == 1, F.lit("first"))
        .when(p == t, F.lit("last"))
        .when((p > 1) & (p < t), F.lit("other"))
    )


def row_sum(*cols: ColumnLike) -> Column:
    """Sum across columns with nulls skipped (all-null gives 0, as pandas ``sum(axis=1)``)."""
    total = F.lit(0.0)
    for c in cols:
        total = total + F.coalesce(col(c).cast("double"), F.lit(0.0))
    return total


def nan_to_null(c: ColumnLike) -> Column:
    x = col(c)
    return F.when(~F.isnan(x), x)


def collapse_whitespace(c: ColumnLike) -> Column:
    """Collapse runs of white space (no-break space included) to one space and trim; empty gives null."""
    text = F.trim(F.regexp_replace(col(c), r"[\s ]+", " "))
    return F.when(text != "", text)


def pair_lists(a: ColumnLike, b: ColumnLike, sep: str = " ") -> Column:
    """Pair two arrays by position into ``a[i] + sep + b[i]`` (callers check the lengths match)."""
    return F.zip_with(col(a), col(b), lambda x, y: F.concat_ws(sep, x, y))
