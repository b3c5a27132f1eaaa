"""Marketing payback: ingest, first-touch profiles with allocated spend, cohorts, LTV and ROI.

Inputs are raw ``visits`` (site sessions with text times), ``purchases`` and ``costs`` (spend per
day and paid channel). The chain is ingest -> ``user_profiles`` (one row per user) -> cohort
metrics over a horizon of lifetime days.

Cohort metrics are computed as long tables ``(dimensions..., lifetime, cohort_size, value)`` on a
dense grid of lifetimes, so a lifetime with no activity is 0 rather than missing. Raw events are
reduced to per-(group, lifetime) aggregates before they meet the grid; the grid itself has
``groups x horizon`` rows. Money is summed as decimals so totals do not depend on row order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pulsekit.functions.expressions import lifetime_days, month_start, parse_timestamp, ratio, week_start
from pulsekit.operators.relational import mark_exists
from pulsekit.operators.windows import rolling_mean_expr
from pulsekit.session import materialize, output_dir
from pulsekit.sources.tables import read_table

VISIT_TIME_FORMAT = "d.M.yyyy H:mm"
PURCHASE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
MONEY = "decimal(38,10)"
OBSERVATION_DATE = "2019-11-01"
HORIZON_DAYS = 14
ALL_USERS = "All users"
UNPAID_CHANNELS = ["organic"]
# Region subsets whose paid channels the payback study examines on their own.
US_REGIONS = ["United States"]
EUROPE_REGIONS = ["France", "Germany", "UK"]


def _date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


# ---------------------------------------------------------------------------------------------
# Ingest
# ---------------------------------------------------------------------------------------------


def typed_visits(raw_visits: DataFrame, keep_unparsed: bool = False) -> DataFrame:
    """Distinct raw visit rows with times parsed; rows whose start or end does not parse are left
    out (or, with ``keep_unparsed``, kept with a ``parsed`` flag for quarantine)."""
    distinct = raw_visits.distinct()
    typed = distinct.select(
        "user_id",
        "region",
        "device",
        "channel",
        parse_timestamp("session_start", VISIT_TIME_FORMAT).alias("session_start"),
        parse_timestamp("session_end", VISIT_TIME_FORMAT).alias("session_end"),
        F.col("session_start").alias("raw_session_start"),
        F.col("session_end").alias("raw_session_end"),
    )
    parsed = F.col("session_start").isNotNull() & F.col("session_end").isNotNull()
    if keep_unparsed:
        return typed.withColumn("parsed", parsed)
    return typed.where(parsed).drop("raw_session_start", "raw_session_end")


def typed_purchases(raw_purchases: DataFrame) -> DataFrame:
    return raw_purchases.distinct().select(
        "user_id", parse_timestamp("event_dt", PURCHASE_TIME_FORMAT).alias("event_dt"), "revenue"
    )


def typed_costs(raw_costs: DataFrame) -> DataFrame:
    return raw_costs.distinct().select(
        F.to_date("dt").alias("dt"), F.col("Channel").alias("channel"), F.col("costs")
    )


def repeat_report(tables: dict[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """Rows, distinct rows and repeated rows dropped, from each raw table and its distinct rows."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"),
            "rows",
            distinct.select(F.count(F.lit(1))).scalar().alias("distinct_rows"),
        )
        for name, (df, distinct) in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("repeats_dropped", F.col("rows") - F.col("distinct_rows"))


# ---------------------------------------------------------------------------------------------
# Profiles and spend
# ---------------------------------------------------------------------------------------------


def first_non_null(value: str, order: str):
    """The first non-null ``value`` in ``order``; ties on ``order`` take the smallest value."""
    return F.min_by(F.col(value), F.when(F.col(value).isNotNull(), F.struct(F.col(order), F.col(value))))


def user_profiles(visits: DataFrame, purchases: DataFrame, costs: DataFrame) -> DataFrame:
    """One profile per visitor: first touch, acquisition date and month, payer flag, allocated cost.

    Spend of a (dt, channel) is split equally among the users acquired there: users are counted per
    (dt, channel) (a partial aggregate), joined to the spend, and the per-user share is joined back.
    Both small sides have one row per (dt, channel), so the optimizer can broadcast them.
    """
    firsts = visits.groupBy("user_id").agg(
        F.min("session_start").alias("first_ts"),
        first_non_null("channel", "session_start").alias("channel"),
        first_non_null("device", "session_start").alias("device"),
        first_non_null("region", "session_start").alias("region"),
    )
    profiles = mark_exists(
        firsts.withColumn("dt", F.to_date("first_ts")).withColumn("month", month_start("first_ts")),
        purchases,
        "user_id",
        "payer",
    )
    acquired = profiles.groupBy("dt", "channel").agg(F.count(F.lit(1)).alias("_users"))
    share = acquired.join(costs, ["dt", "channel"]).select(
        "dt", "channel", (F.col("costs") / F.col("_users")).alias("_share")
    )
    return profiles.join(share, ["dt", "channel"], "left").select(
        "user_id",
        "first_ts",
        "channel",
        "device",
        "region",
        "dt",
        "month",
        "payer",
        F.coalesce(F.col("_share"), F.lit(0.0)).alias("acquisition_cost"),
    )


def payer_share(profiles: DataFrame, dim: str = "region") -> DataFrame:
    return (
        profiles.where(F.col(dim).isNotNull())
        .groupBy(dim)
        .agg(F.count(F.lit(1)).alias("users"), F.count_if("payer").alias("payers"))
        .select(dim, "users", "payers", ratio("payers", "users", 2, 100.0).alias("payer_pct"))
    )


def spend_summary(costs: DataFrame) -> DataFrame:
    """Spend per channel and its share of all spend (2 decimals); the grand total is one value."""
    per_channel = costs.groupBy("channel").agg(F.sum(F.col("costs").cast(MONEY)).alias("_spend"))
    total = costs.select(F.sum(F.col("costs").cast(MONEY))).scalar()
    return per_channel.select(
        "channel",
        F.col("_spend").cast("double").alias("spend"),
        ratio(F.col("_spend"), total, 2, 100.0).alias("share_pct"),
    )


def spend_by_period(costs: DataFrame) -> DataFrame:
    """Spend per channel per Monday-week and per month, keyed by the period's first date."""
    periods = costs.select(
        "channel",
        "costs",
        F.explode(
            F.array(
                F.struct(F.lit("week").alias("grain"), week_start("dt").alias("period_start")),
                F.struct(F.lit("month").alias("grain"), month_start("dt").alias("period_start")),
            )
        ).alias("p"),
    )
    return periods.groupBy(F.col("p.grain").alias("grain"), F.col("p.period_start").alias("period_start"), "channel").agg(
        F.sum(F.col("costs").cast(MONEY)).cast("double").alias("spend")
    )


def paid_profiles(profiles: DataFrame, unpaid: list[str] = UNPAID_CHANNELS) -> DataFrame:
    return profiles.where(F.col("channel").isNotNull() & ~F.col("channel").isin(unpaid))


def cac_by_channel(profiles: DataFrame) -> DataFrame:
    """Mean acquisition cost per paid channel, plus a null-channel row over all paid users."""
    return (
        paid_profiles(profiles)
        .rollup("channel")
        .agg(F.count(F.lit(1)).alias("users"), F.avg("acquisition_cost").alias("cac"))
    )


# ---------------------------------------------------------------------------------------------
# Cohorts
# ---------------------------------------------------------------------------------------------


def cohort(profiles: DataFrame, observation_date, horizon_days: int, ignore_horizon: bool = False) -> DataFrame:
    """Profiles acquired early enough to be observed for the whole horizon."""
    last = _date(observation_date) if ignore_horizon else _date(observation_date) - dt.timedelta(days=horizon_days - 1)
    return profiles.where(F.col("dt") <= F.lit(last))


def cohort_events(profiles: DataFrame, visits: DataFrame, observation_date, horizon_days: int) -> DataFrame:
    """Each cohort user's visits (any date) with the lifetime day of each."""
    users = cohort(profiles, observation_date, horizon_days)
    return users.join(visits.select("user_id", "session_start"), "user_id").select(
        "user_id",
        "dt",
        "channel",
        "device",
        "region",
        "payer",
        "session_start",
        lifetime_days("session_start", "first_ts").alias("lifetime"),
    )


def _grid(cohort_users: DataFrame, dims: list[str], horizon_days: int) -> DataFrame:
    """(dims..., cohort_size, lifetime) for every group present and every lifetime in the horizon."""
    sizes = cohort_users.groupBy(*dims).agg(F.count(F.lit(1)).alias("cohort_size"))
    return sizes.select(*dims, "cohort_size", F.explode(F.sequence(F.lit(0), F.lit(horizon_days - 1))).alias("lifetime"))


def _dims_or_all(cohort_users: DataFrame, dims: list[str]) -> tuple[DataFrame, list[str]]:
    """With no dimension, all cohort users form one group labelled ``cohort = 'All users'``."""
    if dims:
        return cohort_users, dims
    return cohort_users.withColumn("cohort", F.lit(ALL_USERS)), ["cohort"]


def _drop_null_dims(df: DataFrame, dims: list[str]) -> DataFrame:
    cond = F.lit(True)
    for d in dims:
        cond = cond & F.col(d).isNotNull()
    return df.where(cond)


def retention(
    profiles: DataFrame, visits: DataFrame, observation_date, horizon_days: int, dims: list[str] = ()
) -> DataFrame:
    """Share of each (payer, dims...) cohort with a visit on each lifetime day (not cumulative)."""
    keys = ["payer", *dims]
    users = _drop_null_dims(cohort(profiles, observation_date, horizon_days), list(dims))
    active = (
        users.select("user_id", "first_ts", *keys)
        .join(visits.select("user_id", "session_start"), "user_id")
        .select("user_id", *keys, lifetime_days("session_start", "first_ts").alias("lifetime"))
        .where(F.col("lifetime").between(0, horizon_days - 1))
        .distinct()
        .groupBy(*keys, "lifetime")
        .agg(F.count(F.lit(1)).alias("_active"))
    )
    return _grid(users, keys, horizon_days).join(active, [*keys, "lifetime"], "left").select(
        *keys,
        "cohort_size",
        "lifetime",
        (F.coalesce(F.col("_active"), F.lit(0)) / F.col("cohort_size")).alias("retention"),
    )


def _cumulative(grid: DataFrame, counts: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Running total of ``value`` over lifetimes of each group, on the dense grid."""
    w = Window.partitionBy(*keys).orderBy("lifetime").rowsBetween(Window.unboundedPreceding, 0)
    return grid.join(counts, [*keys, "lifetime"], "left").withColumn(
        "_cum", F.sum(F.coalesce(F.col(value), F.lit(0))).over(w)
    )


def conversion(
    profiles: DataFrame, purchases: DataFrame, observation_date, horizon_days: int, dims: list[str] = ()
) -> DataFrame:
    """Cumulative share of the cohort whose first purchase (lifetime raised to 0) is on or before day d."""
    users, keys = _dims_or_all(_drop_null_dims(cohort(profiles, observation_date, horizon_days), list(dims)), list(dims))
    first_buy = purchases.groupBy("user_id").agg(F.min("event_dt").alias("_first_buy"))
    buyers = (
        users.join(first_buy.where("_first_buy is not null"), "user_id")
        .select(*keys, F.greatest(lifetime_days("_first_buy", "first_ts"), F.lit(0)).alias("lifetime"))
        .groupBy(*keys, "lifetime")
        .agg(F.count(F.lit(1)).alias("_buyers"))
    )
    out = _cumulative(_grid(users, keys, horizon_days), buyers, keys, "_buyers")
    return out.select(*keys, "cohort_size", "lifetime", (F.col("_cum") / F.col("cohort_size")).alias("conversion"))


def _revenue_by_lifetime(users: DataFrame, purchases: DataFrame, keys: list[str]) -> DataFrame:
    return (
        users.join(purchases.where("event_dt is not null"), "user_id")
        .select(
            *keys,
            F.greatest(lifetime_days("event_dt", "first_ts"), F.lit(0)).alias("lifetime"),
            F.coalesce(F.col("revenue"), F.lit(0.0)).cast(MONEY).alias("_rev"),
        )
        .groupBy(*keys, "lifetime")
        .agg(F.sum("_rev").alias("_revenue"))
    )


def ltv(profiles: DataFrame, purchases: DataFrame, observation_date, horizon_days: int, dims: list[str] = ()) -> DataFrame:
    """Cumulative revenue per cohort user by lifetime day; non-payers count in the denominator."""
    users, keys = _dims_or_all(_drop_null_dims(cohort(profiles, observation_date, horizon_days), list(dims)), list(dims))
    out = _cumulative(_grid(users, keys, horizon_days), _revenue_by_lifetime(users, purchases, keys), keys, "_revenue")
    return out.select(
        *keys, "cohort_size", "lifetime", (F.col("_cum").cast("double") / F.col("cohort_size")).alias("ltv")
    )


def roi(profiles: DataFrame, purchases: DataFrame, observation_date, horizon_days: int, dims: list[str] = ()) -> DataFrame:
    """LTV divided by CAC (mean acquisition cost of the group's cohort users); CAC of 0 drops the group."""
    users, keys = _dims_or_all(_drop_null_dims(cohort(profiles, observation_date, horizon_days), list(dims)), list(dims))
    cac = users.groupBy(*keys).agg(F.avg("acquisition_cost").alias("cac")).where(F.col("cac") != 0)
    values = ltv(profiles, purchases, observation_date, horizon_days, list(dims))
    return values.join(cac, keys).select(
        *keys, "cohort_size", "cac", "lifetime", "ltv", (F.col("ltv") / F.col("cac")).alias("roi")
    )


def cohort_curves(users: DataFrame, visits: DataFrame, purchases: DataFrame, horizon_days: int, groups: Column) -> DataFrame:
    """Conversion, LTV and retention by lifetime day for every group that a user belongs to.

    ``groups`` is an array of structs; a user counts once in each of them, and the structs' fields come
    first in the result. Conversion and LTV are cumulative. Retention is the share of the group's payers,
    and of its other users, with a visit on that very day; it is null where a group has none of them.
    Purchases without a time count nowhere. Users stay in every denominator, however new they are.
    """
    users = users.select("user_id", "first_ts", "payer", groups.alias("_groups"))
    events = (
        visits.select("user_id", F.col("session_start").alias("_at"), F.lit(1).alias("_visit"))
        .unionByName(purchases.select("user_id", F.col("event_dt").alias("_at"), F.coalesce("revenue", F.lit(0.0)).cast(MONEY).alias("_revenue")), True)
        .unionByName(purchases.groupBy("user_id").agg(F.min("event_dt").alias("_at")).withColumn("_buyer", F.lit(1)), True)
    )
    lifetime = lifetime_days("_at", "first_ts")
    days = (
        users.join(events.where("_at is not null"), "user_id")
        .withColumn("lifetime", F.when(F.col("_visit").isNull(), F.greatest(lifetime, F.lit(0))).otherwise(lifetime))
        .where(F.col("lifetime").between(0, horizon_days - 1))
        .groupBy("user_id", "payer", "_groups", "lifetime")
        .agg(F.max("_visit").alias("_visit"), F.sum("_revenue").alias("_revenue"), F.sum("_buyer").alias("_buyer"))
        .select("*", F.explode("_groups").alias("_group"))
        .groupBy("_group", "lifetime")
        .agg(
            F.sum("_revenue").alias("_revenue"),
            F.sum("_buyer").alias("_buyers"),
            F.count_if(F.col("payer") & (F.col("_visit") == 1)).alias("_payers_seen"),
            F.count_if(~F.col("payer") & (F.col("_visit") == 1)).alias("_others_seen"),
        )
    )
    sizes = (
        users.select("payer", F.explode("_groups").alias("_group"))
        .groupBy("_group")
        .agg(F.count("*").alias("cohort_size"), F.count_if("payer").alias("_payers"), F.count_if(~F.col("payer")).alias("_others"))
    )
    grid = sizes.select("*", F.explode(F.sequence(F.lit(0), F.lit(horizon_days - 1))).alias("lifetime"))
    so_far = Window.partitionBy("_group").orderBy("lifetime")
    total = lambda value: F.coalesce(F.sum(value).over(so_far), F.lit(0)).cast("double")
    share = lambda seen, of: F.when(F.col(of) > 0, F.coalesce(seen, F.lit(0)) / F.col(of))
    return grid.join(days, ["_group", "lifetime"], "left").select(
        "_group.*",
        "cohort_size",
        "lifetime",
        (total("_buyers") / F.col("cohort_size")).alias("conversion"),
        (total("_revenue") / F.col("cohort_size")).alias("ltv"),
        share("_payers_seen", "_payers").alias("payer_retention"),
        share("_others_seen", "_others").alias("other_retention"),
    )


def cohort_trend(
    profiles: DataFrame, purchases: DataFrame, observation_date, horizon_days: int, dim: str = "channel", window: int = 7
) -> DataFrame:
    """LTV at the last horizon day per acquisition date and group, with a trailing mean of ``window`` dates.

    The grid is every date between the first and last cohort date times every group, so a date with
    no acquisitions is a null that keeps the trailing mean null until ``window`` values exist again.
    """
    users = _drop_null_dims(cohort(profiles, observation_date, horizon_days), [dim])
    last = horizon_days - 1
    per_user = (
        users.join(purchases, "user_id")
        .where(lifetime_days("event_dt", "first_ts") <= last)
        .groupBy("user_id")
        .agg(F.sum(F.coalesce(F.col("revenue"), F.lit(0.0)).cast(MONEY)).alias("_rev"))
    )
    daily = (
        users.join(per_user, "user_id", "left")
        .groupBy(dim, "dt")
        .agg(F.count(F.lit(1)).alias("_n"), F.sum(F.coalesce(F.col("_rev"), F.lit(0))).alias("_rev"))
    )
    bounds = users.agg(F.min("dt").alias("lo"), F.max("dt").alias("hi"))
    dates = bounds.select(F.explode(F.sequence("lo", "hi")).alias("dt"))
    groups = users.select(dim).distinct()
    grid = _dense(groups, dates)
    filled = grid.join(daily, [dim, "dt"], "left").withColumn(
        f"ltv_{last}", F.col("_rev").cast("double") / F.col("_n")
    )
    return filled.select(
        dim, "dt", f"ltv_{last}", rolling_mean_expr(f"ltv_{last}", dim, "dt", window).alias("ltv_smoothed")
    )


def _dense(groups: DataFrame, dates: DataFrame) -> DataFrame:
    """Every (group, date) pair: the date list is attached to each group as an array and exploded.

    Both inputs are small by construction (distinct groups; one row per calendar date of the span).
    """
    date_list = dates.agg(F.collect_list("dt").alias("_dates")).scalar()
    return groups.select("*", F.explode(date_list).alias("dt"))


def payback_at_horizon(
    profiles: DataFrame, visits: DataFrame, purchases: DataFrame, observation_date, horizon_days: int
) -> DataFrame:
    """Per cohort user: cost, revenue up to the last horizon day, converted and active by/at that day."""
    users = cohort(profiles, observation_date, horizon_days)
    last = horizon_days - 1
    buys = purchases.groupBy("user_id").agg(F.min("event_dt").alias("_first_buy"))
    rev = (
        users.select("user_id", "first_ts")
        .join(purchases, "user_id")
        .where(lifetime_days("event_dt", "first_ts") <= last)
        .groupBy("user_id")
        .agg(F.sum(F.coalesce(F.col("revenue"), F.lit(0.0)).cast(MONEY)).alias("revenue"))
    )
    active = (
        users.select("user_id", "first_ts")
        .join(visits.select("user_id", "session_start"), "user_id")
        .where(lifetime_days("session_start", "first_ts") == last)
        .select("user_id")
        .distinct()
        .withColumn("active_last", F.lit(True))
    )
    return (
        users.join(rev, "user_id", "left")
        .join(buys, "user_id", "left")
        .join(active, "user_id", "left")
        .select(
            "user_id",
            "dt",
            "channel",
            "device",
            "region",
            "payer",
            "acquisition_cost",
            F.coalesce(F.col("revenue"), F.lit(0).cast(MONEY)).alias("revenue"),
            (F.col("_first_buy").isNotNull() & (lifetime_days("_first_buy", "first_ts") <= last)).alias("converted"),
            F.coalesce(F.col("active_last"), F.lit(False)).alias("active_last"),
        )
    )


def roi_breakdown(facts: DataFrame, dims: list[str] = ("device", "region", "channel")) -> DataFrame:
    """Payback at the horizon by each dimension separately, in one ``GROUPING SETS`` aggregate."""
    paid = paid_profiles(facts)
    grouped = paid.groupingSets([[d] for d in dims], *dims).agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("cohort_size"),
        F.avg("acquisition_cost").alias("cac"),
        F.sum("revenue").alias("_rev"),
    )
    n = len(dims)
    dimension = F.lit(None).cast("string")
    value = F.lit(None).cast("string")
    for i, d in enumerate(dims):
        gid = sum(1 << (n - 1 - j) for j in range(n) if j != i)
        dimension = F.when(F.col("_gid") == gid, F.lit(d)).otherwise(dimension)
        value = F.when(F.col("_gid") == gid, F.col(d)).otherwise(value)
    ltv13 = F.col("_rev").cast("double") / F.col("cohort_size")
    return grouped.select(
        dimension.alias("dimension"),
        value.alias("value"),
        "cohort_size",
        "cac",
        ltv13.alias("ltv_13"),
        F.when(F.col("cac") != 0, ltv13 / F.col("cac")).alias("roi_13"),
    ).where(F.col("value").isNotNull())


def payback_report(facts: DataFrame) -> DataFrame:
    """Per first-touch channel with CAC above 0: size, CAC, LTV, ROI, conversion and retention at the horizon."""
    per = facts.where(F.col("channel").isNotNull()).groupBy("channel").agg(
        F.count(F.lit(1)).alias("cohort_size"),
        F.avg("acquisition_cost").alias("cac"),
        F.sum("revenue").alias("_rev"),
        F.count_if("converted").alias("_conv"),
        F.count_if("active_last").alias("_active"),
    )
    ltv13 = F.col("_rev").cast("double") / F.col("cohort_size")
    return per.where(F.col("cac") > 0).select(
        "channel",
        "cohort_size",
        "cac",
        ltv13.alias("ltv_13"),
        (ltv13 / F.col("cac")).alias("roi_13"),
        (F.col("_conv") / F.col("cohort_size")).alias("conversion_13"),
        (F.col("_active") / F.col("cohort_size")).alias("retention_13"),
    )


# ---------------------------------------------------------------------------------------------
# Jobs over the raw tables
# ---------------------------------------------------------------------------------------------


def _raw(spark, tables_dir):
    return (
        read_table(spark, tables_dir, "visits"),
        read_table(spark, tables_dir, "purchases"),
        read_table(spark, tables_dir, "costs"),
    )


def _typed(spark, tables_dir):
    v, p, c = _raw(spark, tables_dir)
    return typed_visits(v), typed_purchases(p), typed_costs(c)


def stored_profiles(spark, tables_dir):
    """Profiles (stored once: cohort jobs read them several times), typed visits, purchases, costs."""
    v, p, c = _typed(spark, tables_dir)
    return materialize(user_profiles(v, p, c)), v, p, c


def marketing_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type and de-duplicate the three raw tables, quarantine unparseable visits, report repeats.

    Writes ``visits``, ``purchases``, ``costs``, ``visits_quarantine`` and ``repeats`` under the job's
    output folder (each replaced on rerun) and returns the typed visits as stored.
    """
    v, p, c = _raw(spark, tables_dir)
    root = output_dir(spark, "marketing")
    marked = materialize(typed_visits(v, keep_unparsed=True))
    marked.where(~F.col("parsed")).select(
        "user_id", "region", "device", "channel",
        F.col("raw_session_start").alias("session_start"), F.col("raw_session_end").alias("session_end"),
    ).write.mode("overwrite").parquet(f"{root}/visits_quarantine")
    marked.where("parsed").drop("parsed", "raw_session_start", "raw_session_end").write.mode("overwrite").parquet(
        f"{root}/visits"
    )
    typed_purchases(p).write.mode("overwrite").parquet(f"{root}/purchases")
    typed_costs(c).write.mode("overwrite").parquet(f"{root}/costs")
    stored = {name: spark.read.parquet(f"{root}/{name}") for name in ("purchases", "costs")}  # one row per distinct raw row
    repeat_report({"visits": (v, marked), "purchases": (p, stored["purchases"]), "costs": (c, stored["costs"])}).write.mode("overwrite").parquet(f"{root}/repeats")
    return spark.read.parquet(f"{root}/visits")


def user_profiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    v, p, c = _typed(spark, tables_dir)
    return user_profiles(v, p, c)


def payer_share_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payer_share(stored_profiles(spark, tables_dir)[0])


def spend_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spend_summary(typed_costs(read_table(spark, tables_dir, "costs")))


def spend_by_period_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spend_by_period(typed_costs(read_table(spark, tables_dir, "costs")))


def cac_by_channel_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cac_by_channel(stored_profiles(spark, tables_dir)[0])


def cohort_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    profiles, v, _, _ = stored_profiles(spark, tables_dir)
    return cohort_events(profiles, v, OBSERVATION_DATE, HORIZON_DAYS)


def cohort_retention_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    profiles, v, _, _ = stored_profiles(spark, tables_dir)
    return retention(profiles, v, OBSERVATION_DATE, HORIZON_DAYS)


def cohort_retention_by_channel_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    profiles, v, _, _ = stored_profiles(spark, tables_dir)
    return retention(profiles, v, OBSERVATION_DATE, HORIZON_DAYS, ["channel"])


def cohort_conversion_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    profiles, _, p, _ = stored_profiles(spark, tables_dir)
    return conversion(profiles, p, OBSERVATION_DATE, HORIZON_DAYS)


def cohort_ltv_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    profiles, _, p, _ = stored_profiles(spark, tables_dir)
    return ltv(profiles, p, OBSERVATION_DATE, HORIZON_DAYS, ["channel"])


def cohort_roi_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    profiles, _, p, _ = stored_profiles(spark, tables_dir)
    return roi(profiles, p, OBSERVATION_DATE, HORIZON_DAYS, ["channel"])


def _paid_roi(spark, tables_dir, dim):
    profiles, _, p, _ = stored_profiles(spark, tables_dir)
    return roi(paid_profiles(profiles), p, OBSERVATION_DATE, HORIZON_DAYS, [dim])


def cohort_roi_by_device_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROI by lifetime day per first-touch device, paid users only."""
    return _paid_roi(spark, tables_dir, "device")


def cohort_roi_by_region_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROI by lifetime day per first-touch region, paid users only."""
    return _paid_roi(spark, tables_dir, "region")


def roi_by_channel_in_regions(
    profiles: DataFrame, purchases: DataFrame, regions: list[str], observation_date=OBSERVATION_DATE, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """ROI by lifetime day per paid channel among users whose first-touch region is in ``regions``.

    The region filter is on the profiles, before the cohort is formed, so cohort sizes, acquisition
    cost and revenue all come from the subset's users only.
    """
    subset = paid_profiles(profiles).where(F.col("region").isin(list(regions)))
    return roi(subset, purchases, observation_date, horizon_days, ["channel"])


def cohort_roi_us_by_channel_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paid-channel ROI by lifetime day for United States users."""
    profiles, _, p, _ = stored_profiles(spark, tables_dir)
    return roi_by_channel_in_regions(profiles, p, US_REGIONS)


def cohort_roi_europe_by_channel_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paid-channel ROI by lifetime day for users from the European regions of ``EUROPE_REGIONS``."""
    profiles, _, p, _ = stored_profiles(spark, tables_dir)
    return roi_by_channel_in_regions(profiles, p, EUROPE_REGIONS)


def cohort_conversion_by_channel_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative conversion by lifetime day per first-touch channel."""
    profiles, _, p, _ = stored_profiles(spark, tables_dir)
    return conversion(profiles, p, OBSERVATION_DATE, HORIZON_DAYS, ["channel"])


def cohort_segment_curves_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conversion and retention of paid users by lifetime day, for each device and each region."""
    profiles, v, p, _ = stored_profiles(spark, tables_dir)
    users = cohort(paid_profiles(profiles), OBSERVATION_DATE, HORIZON_DAYS)
    segments = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in ("device", "region")])
    known = F.filter(segments, lambda segment: segment["value"].isNotNull())
    return cohort_curves(users, v, p, HORIZON_DAYS, known).drop("ltv")


def monthly_cohorts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All curves by acquisition month, with the newest users who haven't lived through the horizon yet."""
    profiles, v, p, _ = stored_profiles(spark, tables_dir)
    users = cohort(profiles, OBSERVATION_DATE, HORIZON_DAYS, ignore_horizon=True)
    return cohort_curves(users, v, p, HORIZON_DAYS, F.array(F.struct(F.trunc("dt", "month").alias("month"))))


def cohort_trend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    profiles, _, p, _ = stored_profiles(spark, tables_dir)
    return cohort_trend(profiles, p, OBSERVATION_DATE, HORIZON_DAYS)


def roi_breakdown_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    profiles, v, p, _ = stored_profiles(spark, tables_dir)
    return roi_breakdown(payback_at_horizon(profiles, v, p, OBSERVATION_DATE, HORIZON_DAYS))


def marketing_payback_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From raw files to the payback report table (replaced on rerun), returned as stored."""
    profiles, v, p, _ = stored_profiles(spark, tables_dir)
    report = payback_report(payback_at_horizon(profiles, v, p, OBSERVATION_DATE, HORIZON_DAYS))
    path = output_dir(spark, "marketing", "payback_report")
    report.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------------------------

TYPED_VISITS_SQL = """
SELECT user_id, region, device, channel,
       try_strptime(session_start, '%d.%m.%Y %H:%M') AS session_start,
       try_strptime(session_end, '%d.%m.%Y %H:%M') AS session_end
FROM (SELECT DISTINCT * FROM visits) v
WHERE try_strptime(session_start, '%d.%m.%Y %H:%M') IS NOT NULL AND try_strptime(session_end, '%d.%m.%Y %H:%M') IS NOT NULL
"""

TYPED_CTES = f"""
v AS ({TYPED_VISITS_SQL}),
p AS (SELECT user_id, strptime(event_dt, '%Y-%m-%d %H:%M:%S') AS event_dt, revenue FROM (SELECT DISTINCT * FROM purchases) x),
c AS (SELECT DISTINCT CAST(dt AS DATE) AS dt, Channel AS channel, costs FROM costs),
f AS (
  SELECT user_id, min(session_start) AS first_ts,
         arg_min(channel, (session_start, channel)) FILTER (WHERE channel IS NOT NULL) AS channel,
         arg_min(device, (session_start, device)) FILTER (WHERE device IS NOT NULL) AS device,
         arg_min(region, (session_start, region)) FILTER (WHERE region IS NOT NULL) AS region
  FROM v GROUP BY user_id
),
pr AS (
  SELECT f.*, CAST(first_ts AS DATE) AS dt, CAST(date_trunc('month', first_ts) AS DATE) AS month,
         user_id IN (SELECT user_id FROM p) AS payer
  FROM f
),
a AS (SELECT dt, channel, count(*) AS n FROM pr GROUP BY dt, channel),
profiles AS (
  SELECT pr.user_id, pr.first_ts, pr.channel, pr.device, pr.region, pr.dt, pr.month, pr.payer,
         coalesce(c.costs / a.n, 0.0) AS acquisition_cost
  FROM pr JOIN a ON pr.dt = a.dt AND pr.channel IS NOT DISTINCT FROM a.channel
          LEFT JOIN c ON c.dt = pr.dt AND c.channel = pr.channel
),
co AS (SELECT * FROM profiles WHERE dt <= DATE '2019-10-19')
"""

LIFETIME_SQL = "CAST(floor((epoch_us({t}) - epoch_us(first_ts)) / 86400000000.0) AS INTEGER)"

USER_PROFILES_SQL = f"WITH {TYPED_CTES} SELECT * FROM profiles"

PAYER_SHARE_SQL = f"""WITH {TYPED_CTES}
SELECT region, count(*) AS users, count(*) FILTER (WHERE payer) AS payers,
       round_even(count(*) FILTER (WHERE payer) * 10000.0 / count(*), 0) / 100 AS payer_pct
FROM profiles WHERE region IS NOT NULL GROUP BY region
"""

SPEND_SUMMARY_SQL = """
WITH c AS (SELECT DISTINCT dt, Channel AS channel, CAST(costs AS DECIMAL(38, 10)) AS costs FROM costs)
SELECT channel, CAST(sum(costs) AS DOUBLE) AS spend,
       round_even(CAST(sum(costs) AS DOUBLE) * 100 * 100 / (SELECT CAST(sum(costs) AS DOUBLE) FROM c), 0) / 100 AS share_pct
FROM c GROUP BY channel
"""

SPEND_BY_PERIOD_SQL = """
WITH c AS (SELECT DISTINCT CAST(dt AS DATE) AS dt, Channel AS channel, CAST(costs AS DECIMAL(38, 10)) AS costs FROM costs)
SELECT 'week' AS grain, CAST(date_trunc('week', dt) AS DATE) AS period_start, channel, CAST(sum(costs) AS DOUBLE) AS spend
FROM c GROUP BY 2, 3
UNION ALL
SELECT 'month', CAST(date_trunc('month', dt) AS DATE), channel, CAST(sum(costs) AS DOUBLE) FROM c GROUP BY 2, 3
"""

CAC_BY_CHANNEL_SQL = f"""WITH {TYPED_CTES}, paid AS (SELECT * FROM profiles WHERE channel IS NOT NULL AND channel <> 'organic')
SELECT channel, count(*) AS users, avg(acquisition_cost) AS cac FROM paid GROUP BY channel
UNION ALL SELECT NULL, count(*), avg(acquisition_cost) FROM paid
"""

COHORT_EVENTS_SQL = f"""WITH {TYPED_CTES}
SELECT co.user_id, co.dt, co.channel, co.device, co.region, co.payer, v.session_start,
       {LIFETIME_SQL.format(t='v.session_start')} AS lifetime
FROM co JOIN v ON co.user_id = v.user_id
"""

_GRID = "CROSS JOIN (SELECT CAST(unnest(range(0, 14)) AS INTEGER) AS lifetime) l"

COHORT_RETENTION_SQL = f"""WITH {TYPED_CTES},
act AS (
  SELECT DISTINCT co.user_id, co.payer, {LIFETIME_SQL.format(t='v.session_start')} AS lifetime
  FROM co JOIN v ON co.user_id = v.user_id
),
s AS (SELECT payer, count(*) AS cohort_size FROM co GROUP BY payer),
g AS (SELECT * FROM s {_GRID}),
n AS (SELECT payer, lifetime, count(*) AS k FROM act GROUP BY payer, lifetime)
SELECT g.payer, g.cohort_size, g.lifetime, coalesce(n.k, 0) * 1.0 / g.cohort_size AS retention
FROM g LEFT JOIN n ON g.payer = n.payer AND g.lifetime = n.lifetime
"""

COHORT_RETENTION_BY_CHANNEL_SQL = f"""WITH {TYPED_CTES},
cc AS (SELECT * FROM co WHERE channel IS NOT NULL),
act AS (
  SELECT DISTINCT cc.user_id, cc.payer, cc.channel, {LIFETIME_SQL.format(t='v.session_start')} AS lifetime
  FROM cc JOIN v ON cc.user_id = v.user_id
),
s AS (SELECT payer, channel, count(*) AS cohort_size FROM cc GROUP BY payer, channel),
g AS (SELECT * FROM s {_GRID}),
n AS (SELECT payer, channel, lifetime, count(*) AS k FROM act GROUP BY payer, channel, lifetime)
SELECT g.payer, g.channel, g.cohort_size, g.lifetime, coalesce(n.k, 0) * 1.0 / g.cohort_size AS retention
FROM g LEFT JOIN n ON g.payer = n.payer AND g.channel = n.channel AND g.lifetime = n.lifetime
"""

COHORT_CONVERSION_SQL = f"""WITH {TYPED_CTES},
fb AS (
  SELECT co.user_id, greatest({LIFETIME_SQL.format(t='min(p.event_dt)')}, 0) AS lt
  FROM co JOIN p ON co.user_id = p.user_id GROUP BY co.user_id, co.first_ts
),
g AS (SELECT 'All users' AS cohort, (SELECT count(*) FROM co) AS cohort_size, lifetime
      FROM (SELECT CAST(unnest(range(0, 14)) AS INTEGER) AS lifetime) l)
SELECT cohort, cohort_size, lifetime,
       (SELECT count(*) FROM fb WHERE fb.lt <= g.lifetime) * 1.0 / cohort_size AS conversion
FROM g
"""

COHORT_LTV_SQL = f"""WITH {TYPED_CTES},
cc AS (SELECT * FROM co WHERE channel IS NOT NULL),
r AS (
  SELECT cc.channel, greatest({LIFETIME_SQL.format(t='p.event_dt')}, 0) AS lt,
         CAST(coalesce(p.revenue, 0) AS DECIMAL(38, 10)) AS rev
  FROM cc JOIN p ON cc.user_id = p.user_id
),
s AS (SELECT channel, count(*) AS cohort_size FROM cc GROUP BY channel),
g AS (SELECT * FROM s {_GRID})
SELECT channel, cohort_size, lifetime,
       CAST(coalesce((SELECT sum(rev) FROM r WHERE r.channel = g.channel AND r.lt <= g.lifetime), 0) AS DOUBLE) / cohort_size AS ltv
FROM g
"""

COHORT_ROI_SQL = f"""WITH {TYPED_CTES},
cc AS (SELECT * FROM co WHERE channel IS NOT NULL),
r AS (
  SELECT cc.channel, greatest({LIFETIME_SQL.format(t='p.event_dt')}, 0) AS lt,
         CAST(coalesce(p.revenue, 0) AS DECIMAL(38, 10)) AS rev
  FROM cc JOIN p ON cc.user_id = p.user_id
),
s AS (SELECT channel, count(*) AS cohort_size, avg(acquisition_cost) AS cac FROM cc GROUP BY channel HAVING avg(acquisition_cost) <> 0),
g AS (SELECT * FROM s {_GRID}),
l AS (
  SELECT channel, cohort_size, cac, lifetime,
         CAST(coalesce((SELECT sum(rev) FROM r WHERE r.channel = g.channel AND r.lt <= g.lifetime), 0) AS DOUBLE) / cohort_size AS ltv
  FROM g
)
SELECT channel, cohort_size, cac, lifetime, ltv, ltv / cac AS roi FROM l
"""

COHORT_TREND_SQL = f"""WITH {TYPED_CTES},
cc AS (SELECT * FROM co WHERE channel IS NOT NULL),
ur AS (
  SELECT cc.user_id, sum(CAST(coalesce(p.revenue, 0) AS DECIMAL(38, 10))) AS rev
  FROM cc JOIN p ON cc.user_id = p.user_id WHERE {LIFETIME_SQL.format(t='p.event_dt')} <= 13 GROUP BY cc.user_id
),
d AS (
  SELECT cc.channel, cc.dt, count(*) AS n, sum(coalesce(ur.rev, 0)) AS rev
  FROM cc LEFT JOIN ur ON cc.user_id = ur.user_id GROUP BY cc.channel, cc.dt
),
dates AS (SELECT CAST(unnest(generate_series((SELECT min(dt) FROM cc), (SELECT max(dt) FROM cc), INTERVAL 1 DAY)) AS DATE) AS dt),
g AS (SELECT ch.channel, dates.dt FROM (SELECT DISTINCT channel FROM cc) ch CROSS JOIN dates),
x AS (SELECT g.channel, g.dt, CAST(d.rev AS DOUBLE) / d.n AS ltv_13 FROM g LEFT JOIN d ON g.channel = d.channel AND g.dt = d.dt)
SELECT channel, dt, ltv_13,
       CASE WHEN count(ltv_13) OVER w = 7 THEN avg(ltv_13) OVER w END AS ltv_smoothed
FROM x WINDOW w AS (PARTITION BY channel ORDER BY dt ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""

FACTS_CTES = f"""
ur AS (
  SELECT co.user_id, sum(CAST(coalesce(p.revenue, 0) AS DECIMAL(38, 10))) AS rev
  FROM co JOIN p ON co.user_id = p.user_id WHERE {LIFETIME_SQL.format(t='p.event_dt')} <= 13 GROUP BY co.user_id
),
fb AS (SELECT co.user_id, greatest({LIFETIME_SQL.format(t='min(p.event_dt)')}, 0) <= 13 AS conv
       FROM co JOIN p ON co.user_id = p.user_id GROUP BY co.user_id, co.first_ts),
ac AS (SELECT DISTINCT co.user_id FROM co JOIN v ON co.user_id = v.user_id WHERE {LIFETIME_SQL.format(t='v.session_start')} = 13),
facts AS (
  SELECT co.*, coalesce(ur.rev, 0) AS rev, coalesce(fb.conv, false) AS conv, ac.user_id IS NOT NULL AS active
  FROM co LEFT JOIN ur ON co.user_id = ur.user_id LEFT JOIN fb ON co.user_id = fb.user_id LEFT JOIN ac ON co.user_id = ac.user_id
)
"""

ROI_BREAKDOWN_SQL = f"""WITH {TYPED_CTES}, {FACTS_CTES},
paid AS (SELECT * FROM facts WHERE channel IS NOT NULL AND channel <> 'organic'),
s AS (
  SELECT 'device' AS dimension, device AS value, count(*) AS cohort_size, avg(acquisition_cost) AS cac, sum(rev) AS rev
  FROM paid WHERE device IS NOT NULL GROUP BY device
  UNION ALL SELECT 'region', region, count(*), avg(acquisition_cost), sum(rev) FROM paid WHERE region IS NOT NULL GROUP BY region
  UNION ALL SELECT 'channel', channel, count(*), avg(acquisition_cost), sum(rev) FROM paid GROUP BY channel
)
SELECT dimension, value, cohort_size, cac, CAST(rev AS DOUBLE) / cohort_size AS ltv_13,
       CASE WHEN cac <> 0 THEN CAST(rev AS DOUBLE) / cohort_size / cac END AS roi_13
FROM s
"""

MARKETING_PAYBACK_REPORT_SQL = f"""WITH {TYPED_CTES}, {FACTS_CTES},
s AS (
  SELECT channel, count(*) AS cohort_size, avg(acquisition_cost) AS cac, sum(rev) AS rev,
         count(*) FILTER (WHERE conv) AS nconv, count(*) FILTER (WHERE active) AS nact
  FROM facts WHERE channel IS NOT NULL GROUP BY channel
)
SELECT channel, cohort_size, cac, CAST(rev AS DOUBLE) / cohort_size AS ltv_13,
       CAST(rev AS DOUBLE) / cohort_size / cac AS roi_13, nconv * 1.0 / cohort_size AS conversion_13,
       nact * 1.0 / cohort_size AS retention_13
FROM s WHERE cac > 0
"""


def _roi_by_sql(dim: str, regions: list[str] | None = None) -> str:
    in_regions = "" if regions is None else " AND region IN (" + ", ".join(f"'{r}'" for r in regions) + ")"
    return f"""WITH {TYPED_CTES},
cc AS (SELECT * FROM co WHERE channel IS NOT NULL AND channel <> 'organic' AND {dim} IS NOT NULL{in_regions}),
r AS (
  SELECT cc.{dim} AS g, greatest({LIFETIME_SQL.format(t='p.event_dt')}, 0) AS lt,
         CAST(coalesce(p.revenue, 0) AS DECIMAL(38, 10)) AS rev
  FROM cc JOIN p ON cc.user_id = p.user_id
),
s AS (SELECT {dim} AS g, count(*) AS cohort_size, avg(acquisition_cost) AS cac FROM cc GROUP BY 1 HAVING avg(acquisition_cost) <> 0),
gr AS (SELECT * FROM s {_GRID}),
l AS (
  SELECT g, cohort_size, cac, lifetime,
         CAST(coalesce((SELECT sum(rev) FROM r WHERE r.g = gr.g AND r.lt <= gr.lifetime), 0) AS DOUBLE) / cohort_size AS ltv
  FROM gr
)
SELECT g AS {dim}, cohort_size, cac, lifetime, ltv, ltv / cac AS roi FROM l
"""


COHORT_ROI_BY_DEVICE_SQL = _roi_by_sql("device")
COHORT_ROI_BY_REGION_SQL = _roi_by_sql("region")
COHORT_ROI_US_BY_CHANNEL_SQL = _roi_by_sql("channel", US_REGIONS)
COHORT_ROI_EUROPE_BY_CHANNEL_SQL = _roi_by_sql("channel", EUROPE_REGIONS)

COHORT_CONVERSION_BY_CHANNEL_SQL = f"""WITH {TYPED_CTES},
cc AS (SELECT * FROM co WHERE channel IS NOT NULL),
fb AS (
  SELECT cc.user_id, cc.channel, greatest({LIFETIME_SQL.format(t='min(p.event_dt)')}, 0) AS lt
  FROM cc JOIN p ON cc.user_id = p.user_id GROUP BY cc.user_id, cc.channel, cc.first_ts
),
s AS (SELECT channel, count(*) AS cohort_size FROM cc GROUP BY channel),
g AS (SELECT * FROM s {_GRID})
SELECT channel, cohort_size, lifetime,
       (SELECT count(*) FROM fb WHERE fb.channel = g.channel AND fb.lt <= g.lifetime) * 1.0 / cohort_size AS conversion
FROM g
"""


def _curves_sql(users: str, columns: str) -> str:
    return f"""WITH {TYPED_CTES}, u AS ({users}),
fb AS (SELECT u.g, greatest({LIFETIME_SQL.format(t='min(p.event_dt)')}, 0) AS lt
       FROM u JOIN p ON u.user_id = p.user_id WHERE p.event_dt IS NOT NULL GROUP BY u.g, u.user_id, u.first_ts),
r AS (SELECT u.g, greatest({LIFETIME_SQL.format(t='p.event_dt')}, 0) AS lt, CAST(coalesce(p.revenue, 0) AS DECIMAL(38, 10)) AS rev
      FROM u JOIN p ON u.user_id = p.user_id WHERE p.event_dt IS NOT NULL),
seen AS (SELECT DISTINCT u.g, u.user_id, u.payer, {LIFETIME_SQL.format(t='v.session_start')} AS lt FROM u JOIN v ON u.user_id = v.user_id),
s AS (SELECT g, count(*) AS cohort_size, count(*) FILTER (WHERE payer) AS payers FROM u GROUP BY g),
cells AS (SELECT * FROM s {_GRID})
SELECT {columns}
FROM cells
"""


_CONVERSION = "(SELECT count(*) FROM fb WHERE fb.g = cells.g AND fb.lt <= cells.lifetime) * 1.0 / cohort_size AS conversion"
_LTV = "CAST(coalesce((SELECT sum(rev) FROM r WHERE r.g = cells.g AND r.lt <= cells.lifetime), 0) AS DOUBLE) / cohort_size AS ltv"
_RETENTION = """
       (SELECT count(*) FROM seen WHERE seen.g = cells.g AND seen.lt = cells.lifetime AND payer) * 1.0 / nullif(payers, 0) AS payer_retention,
       (SELECT count(*) FROM seen WHERE seen.g = cells.g AND seen.lt = cells.lifetime AND NOT payer) * 1.0 / nullif(cohort_size - payers, 0) AS other_retention"""

COHORT_SEGMENT_CURVES_SQL = _curves_sql(
    """SELECT user_id, first_ts, payer, 'device:' || device AS g FROM co WHERE channel <> 'organic' AND device IS NOT NULL
UNION ALL SELECT user_id, first_ts, payer, 'region:' || region FROM co WHERE channel <> 'organic' AND region IS NOT NULL""",
    f"g[:6] AS dimension, g[8:] AS value, cohort_size, lifetime, {_CONVERSION}, {_RETENTION}",
)
MONTHLY_COHORTS_SQL = _curves_sql(
    "SELECT user_id, first_ts, payer, CAST(date_trunc('month', dt) AS DATE) AS g FROM profiles WHERE dt <= DATE '2019-11-01'",
    f"g AS month, cohort_size, lifetime, {_CONVERSION}, {_LTV}, {_RETENTION}",
)
