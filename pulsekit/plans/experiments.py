"""A/A/B test of a food-delivery app: log cleaning, group checks, funnels per arm and z-tests.

Groups 246 and 247 are the two controls, 248 the treatment; ``246+247`` is both controls pooled.
The raw ``experiment_events`` table has Unix-second timestamps and may hold devices seen in more
than one group, which ``prepare_experiment`` removes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsekit.functions.expressions import instant
from pulsekit.operators.funnels import first_times, funnel_counts, with_funnel_shares
from pulsekit.operators.significance import proportion_ztest
from pulsekit.session import materialize, output_dir
from pulsekit.sources.tables import read_table

CONTROLS = (246, 247)
TREATMENT = 248
POOLED = "246+247"
FULL_DATA_START = "2019-08-01 00:00:00"
PURCHASE_STEPS = ["MainScreenAppear", "OffersScreenAppear", "CartScreenAppear", "PaymentScreenSuccessful"]
GROUP_PAIRS = [("246", "247"), ("246", "248"), ("247", "248"), (POOLED, "248")]


def readable(raw: DataFrame) -> DataFrame:
    """Snake-case names and a timestamp from Unix seconds; exact repeats kept once."""
    return raw.distinct().select(
        F.col("EventName").alias("event_name"),
        F.col("DeviceIDHash").alias("device_id"),
        F.timestamp_seconds("EventTimestamp").alias("event_ts"),
        F.col("ExpId").alias("exp_id"),
    )


def devices_in_several_groups(events: DataFrame) -> DataFrame:
    """Devices with rows in more than one group, with the groups they appear in."""
    return (
        events.groupBy("device_id")
        .agg(F.sort_array(F.collect_set("exp_id")).alias("groups"))
        .where(F.size("groups") > 1)
    )


def prepare_experiment(raw: DataFrame, start=FULL_DATA_START) -> DataFrame:
    """Readable, de-duplicated rows from ``start`` on, without devices seen in several groups."""
    return without_mixed_devices(readable(raw).where(F.col("event_ts") >= F.lit(instant(start))))


def without_mixed_devices(events: DataFrame) -> DataFrame:
    """Readable rows of the devices that were in one group only, with their date.

    The devices to drop come from a partial aggregate per device; removing them is an anti join,
    which adaptive execution splits if one device holds a large share of the rows.
    """
    mixed = events.groupBy("device_id").agg(F.count_distinct("exp_id").alias("_g")).where(F.col("_g") > 1)
    return events.join(mixed, "device_id", "left_anti").select(
        "event_name", "device_id", "event_ts", "exp_id", F.to_date("event_ts").alias("event_date")
    )


def log_by_day(raw: DataFrame) -> DataFrame:
    """Events and distinct devices per (date, group) before any cut."""
    return (
        readable(raw)
        .groupBy(F.to_date("event_ts").alias("event_date"), "exp_id")
        .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("device_id").alias("devices"))
    )


def group_overlap(raw: DataFrame, groups=(246, 247, 248)) -> DataFrame:
    """Devices shared by each pair of groups: per-device membership flags, then one count per pair."""
    flags = raw.groupBy("DeviceIDHash").agg(*[F.bool_or(F.col("ExpId") == g).alias(f"g{g}") for g in groups])
    pairs = [(a, b) for i, a in enumerate(groups) for b in groups[i + 1:]]
    counts = flags.agg(*[F.count_if(F.col(f"g{a}") & F.col(f"g{b}")).alias(f"p{a}_{b}") for a, b in pairs])
    return counts.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(a).alias("group_a"), F.lit(b).alias("group_b"), F.col(f"p{a}_{b}").alias("shared_devices"))
                    for a, b in pairs
                ]
            )
        ).alias("r")
    ).select("r.*")


def _labels():
    """Group labels of a device: its own group, plus the pooled label for either control."""
    own = F.col("exp_id").cast("string")
    return F.when(F.col("exp_id").isin(*CONTROLS), F.array(own, F.lit(POOLED))).otherwise(F.array(own))


def arm_funnel(prepared: DataFrame, steps: list[str] = PURCHASE_STEPS) -> DataFrame:
    """Funnel per group label; a device reaches step i + 1 strictly after its first time at step i."""
    per_device = first_times(prepared, "device_id", "event_name", "event_ts", steps, ["exp_id"])
    labelled = per_device.withColumn("grp", F.explode(_labels()))
    counts = funnel_counts(labelled, {"purchase": steps}, steps, group="grp")
    return with_funnel_shares(counts, ["grp"]).select(
        "grp", "step", "event_name", "users", "pct_of_first", "pct_of_previous"
    )


def group_devices(prepared: DataFrame) -> DataFrame:
    """Distinct devices per group label."""
    per_device = prepared.select("device_id", "exp_id").distinct()
    return per_device.select(F.explode(_labels()).alias("grp")).groupBy("grp").agg(F.count(F.lit(1)).alias("n"))


def aab_test(prepared: DataFrame, funnel: DataFrame, pairs=GROUP_PAIRS, alpha: float = 0.05) -> DataFrame:
    """z-tests of step reach for each pair of groups and purchase step, also for groups without devices."""
    spark = prepared.sparkSession
    steps = [(group, step, name) for group in sorted({g for pair in pairs for g in pair}) for step, name in enumerate(PURCHASE_STEPS, 1)]
    reach = (
        spark.createDataFrame(steps, "grp string, step int, event_name string")
        .join(funnel.select("grp", "step", "users"), ["grp", "step"], "left")
        .join(group_devices(prepared), "grp", "left")
        .na.fill(0, ["users", "n"])
    )
    pair_df = spark.createDataFrame(pairs, "grp1 string, grp2 string")
    a = reach.select(F.col("grp").alias("grp1"), "step", "event_name", F.col("n").alias("n1"), F.col("users").alias("c1"))
    b = reach.select(F.col("grp").alias("grp2"), "step", F.col("n").alias("n2"), F.col("users").alias("c2"))
    summary = pair_df.join(a, "grp1").join(b, ["grp2", "step"])
    return proportion_ztest(summary, alpha).select(
        "grp1", "grp2", "step", "event_name", "n1", "c1", "n2", "c2", "z", "p_value", "reject"
    )


def event_shares(prepared: DataFrame) -> DataFrame:
    """Per group label and event: devices that did it, devices of the group, and the share."""
    did = prepared.select("device_id", "exp_id", "event_name").distinct()
    counts = did.select(F.explode(_labels()).alias("grp"), "event_name").groupBy("grp", "event_name").agg(
        F.count(F.lit(1)).alias("devices")
    )
    sizes = group_devices(prepared).withColumnRenamed("n", "group_devices")
    return counts.join(sizes, "grp").select(
        "grp", "event_name", "devices", "group_devices", (F.col("devices") / F.col("group_devices")).alias("share")
    )


# ---------------------------------------------------------------------------------------------
# Jobs over the raw tables
# ---------------------------------------------------------------------------------------------


def _raw(spark, tables_dir):
    return read_table(spark, tables_dir, "experiment_events")


def experiment_prepare_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the log and write it, with reports of mixed devices and of rows lost, under the job folder."""
    raw = _raw(spark, tables_dir)
    root = output_dir(spark, "experiment")
    distinct = materialize(readable(raw))
    complete = distinct.where(F.col("event_ts") >= F.lit(instant(FULL_DATA_START)))
    without_mixed_devices(complete).write.mode("overwrite").parquet(f"{root}/events")
    devices_in_several_groups(complete).write.mode("overwrite").parquet(f"{root}/mixed_devices")
    stored = spark.read.parquet(f"{root}/events")
    raw.agg(F.count(F.lit(1)).alias("raw_rows")).select(
        "raw_rows",
        distinct.select(F.count(F.lit(1))).scalar().alias("distinct_rows"),
        complete.select(F.count(F.lit(1))).scalar().alias("after_cut"),
        stored.select(F.count(F.lit(1))).scalar().alias("kept_rows"),
    ).write.mode("overwrite").parquet(f"{root}/row_losses")
    return stored


def experiment_log_overview_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return log_by_day(_raw(spark, tables_dir))


def group_overlap_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return group_overlap(_raw(spark, tables_dir))


def arm_funnel_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return arm_funnel(prepare_experiment(_raw(spark, tables_dir)))


def aab_test_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepared = materialize(prepare_experiment(_raw(spark, tables_dir)))
    return aab_test(prepared, arm_funnel(prepared))


def experiment_event_shares_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return event_shares(materialize(prepare_experiment(_raw(spark, tables_dir))))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------------------------

EXPERIMENT_PREPARE_SQL = """
WITH r AS (
  SELECT DISTINCT EventName AS event_name, DeviceIDHash AS device_id,
         make_timestamp(EventTimestamp * 1000000) AS event_ts, ExpId AS exp_id
  FROM experiment_events
), c AS (SELECT * FROM r WHERE event_ts >= TIMESTAMP '2019-08-01 00:00:00'),
m AS (SELECT device_id FROM c GROUP BY device_id HAVING count(DISTINCT exp_id) > 1)
SELECT event_name, device_id, event_ts, exp_id, CAST(event_ts AS DATE) AS event_date
FROM c WHERE device_id NOT IN (SELECT device_id FROM m)
"""

EXPERIMENT_LOG_OVERVIEW_SQL = """
WITH r AS (SELECT DISTINCT * FROM experiment_events)
SELECT CAST(make_timestamp(EventTimestamp * 1000000) AS DATE) AS event_date, ExpId AS exp_id,
       count(*) AS events, count(DISTINCT DeviceIDHash) AS devices
FROM r GROUP BY 1, 2
"""

GROUP_OVERLAP_SQL = """
WITH d AS (SELECT DISTINCT DeviceIDHash AS d, ExpId AS g FROM experiment_events),
p AS (SELECT * FROM (VALUES (246, 247), (246, 248), (247, 248)) t(group_a, group_b))
SELECT group_a, group_b,
       (SELECT count(*) FROM d x JOIN d y ON x.d = y.d WHERE x.g = p.group_a AND y.g = p.group_b) AS shared_devices
FROM p
"""

_ARM_BASE = f"""
WITH prep AS ({EXPERIMENT_PREPARE_SQL}),
u AS (
  SELECT device_id, exp_id,
         min(event_ts) FILTER (WHERE event_name = 'MainScreenAppear') AS s1,
         min(event_ts) FILTER (WHERE event_name = 'OffersScreenAppear') AS s2,
         min(event_ts) FILTER (WHERE event_name = 'CartScreenAppear') AS s3,
         min(event_ts) FILTER (WHERE event_name = 'PaymentScreenSuccessful') AS s4
  FROM prep GROUP BY device_id, exp_id
),
l AS (
  SELECT CAST(exp_id AS VARCHAR) AS grp, * FROM u
  UNION ALL SELECT '246+247', * FROM u WHERE exp_id IN (246, 247)
),
c AS (
  SELECT grp, 1 AS step, 'MainScreenAppear' AS event_name, count(s1) AS users FROM l GROUP BY grp
  UNION ALL SELECT grp, 2, 'OffersScreenAppear', count(*) FILTER (WHERE s2 > s1) FROM l GROUP BY grp
  UNION ALL SELECT grp, 3, 'CartScreenAppear', count(*) FILTER (WHERE s2 > s1 AND s3 > s2) FROM l GROUP BY grp
  UNION ALL SELECT grp, 4, 'PaymentScreenSuccessful', count(*) FILTER (WHERE s2 > s1 AND s3 > s2 AND s4 > s3) FROM l GROUP BY grp
)
"""

ARM_FUNNEL_SQL = _ARM_BASE + """
SELECT grp, CAST(step AS INTEGER) AS step, event_name, users,
       CASE WHEN step = 1 THEN 100.0 ELSE round_even(users * 1000.0 / nullif(first_value(users) OVER w, 0), 0) / 10 END AS pct_of_first,
       CASE WHEN step = 1 THEN 100.0 ELSE round_even(users * 1000.0 / nullif(lag(users) OVER w, 0), 0) / 10 END AS pct_of_previous
FROM c WINDOW w AS (PARTITION BY grp ORDER BY step)
"""

EXPERIMENT_EVENT_SHARES_SQL = f"""
WITH prep AS ({EXPERIMENT_PREPARE_SQL}),
l AS (
  SELECT CAST(exp_id AS VARCHAR) AS grp, device_id, event_name FROM prep
  UNION ALL SELECT '246+247', device_id, event_name FROM prep WHERE exp_id IN (246, 247)
),
g AS (SELECT grp, count(DISTINCT device_id) AS group_devices FROM l GROUP BY grp)
SELECT l.grp, event_name, count(DISTINCT device_id) AS devices, g.group_devices,
       count(DISTINCT device_id) * 1.0 / g.group_devices AS share
FROM l JOIN g ON l.grp = g.grp GROUP BY l.grp, event_name, g.group_devices
"""
