import datetime as dt

import pytest
from pyspark.sql import Row

from pulsekit.plans import marketing as m
from tests.oracle import assert_same_rows, duckdb_frame

CASES = [
    (m.marketing_ingest_job, m.TYPED_VISITS_SQL),
    (m.user_profiles_job, m.USER_PROFILES_SQL),
    (m.payer_share_job, m.PAYER_SHARE_SQL),
    (m.spend_summary_job, m.SPEND_SUMMARY_SQL),
    (m.spend_by_period_job, m.SPEND_BY_PERIOD_SQL),
    (m.cac_by_channel_job, m.CAC_BY_CHANNEL_SQL),
    (m.cohort_events_job, m.COHORT_EVENTS_SQL),
    (m.cohort_retention_job, m.COHORT_RETENTION_SQL),
    (m.cohort_retention_by_channel_job, m.COHORT_RETENTION_BY_CHANNEL_SQL),
    (m.cohort_conversion_job, m.COHORT_CONVERSION_SQL),
    (m.cohort_ltv_job, m.COHORT_LTV_SQL),
    (m.cohort_roi_job, m.COHORT_ROI_SQL),
    (m.cohort_trend_job, m.COHORT_TREND_SQL),
    (m.cohort_roi_by_device_job, m.COHORT_ROI_BY_DEVICE_SQL),
    (m.cohort_roi_by_region_job, m.COHORT_ROI_BY_REGION_SQL),
    (m.cohort_roi_us_by_channel_job, m.COHORT_ROI_US_BY_CHANNEL_SQL),
    (m.cohort_roi_europe_by_channel_job, m.COHORT_ROI_EUROPE_BY_CHANNEL_SQL),
    (m.cohort_conversion_by_channel_job, m.COHORT_CONVERSION_BY_CHANNEL_SQL),
    (m.cohort_segment_curves_job, m.COHORT_SEGMENT_CURVES_SQL),
    (m.monthly_cohorts_job, m.MONTHLY_COHORTS_SQL),
    (m.roi_breakdown_job, m.ROI_BREAKDOWN_SQL),
    (m.marketing_payback_report_job, m.MARKETING_PAYBACK_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_small, job, sql):
    assert_same_rows(job(spark, sf_small), duckdb_frame(sf_small, sql), rel=1e-9, abs_tol=1e-9)


def _tiny(spark):
    # Two users share a spend of 10 on one day; one pays 4 on day 0 and 8 on day 2.
    t0 = dt.datetime(2019, 5, 1, 10)
    visits = spark.createDataFrame(
        [Row(user_id=1, region="X", device="d", channel="ads", session_start=t0, session_end=t0),
         Row(user_id=2, region="X", device="d", channel="ads", session_start=t0, session_end=t0)]
    )
    purchases = spark.createDataFrame(
        [Row(user_id=1, event_dt=t0 + dt.timedelta(hours=1), revenue=4.0),
         Row(user_id=1, event_dt=t0 + dt.timedelta(days=2, hours=1), revenue=8.0)]
    )
    costs = spark.createDataFrame([Row(dt=dt.date(2019, 5, 1), channel="ads", costs=10.0)])
    return visits, purchases, costs


def test_unit_economics_by_hand(spark):
    visits, purchases, costs = _tiny(spark)
    profiles = m.user_profiles(visits, purchases, costs)
    assert sorted(r.acquisition_cost for r in profiles.collect()) == [5.0, 5.0]
    conv = [r.conversion for r in m.conversion(profiles, purchases, "2019-05-10", 3).orderBy("lifetime").collect()]
    assert conv == [0.5, 0.5, 0.5]
    ltv = [r.ltv for r in m.ltv(profiles, purchases, "2019-05-10", 3).orderBy("lifetime").collect()]
    assert ltv == [2.0, 2.0, 6.0]
    roi = [r.roi for r in m.roi(profiles, purchases, "2019-05-10", 3).orderBy("lifetime").collect()]
    assert roi == pytest.approx([0.4, 0.4, 1.2])


def test_purchases_without_time_count_on_no_day(spark):
    visits, purchases, costs = _tiny(spark)
    profiles = m.user_profiles(visits, purchases, costs)
    untimed = purchases.union(spark.createDataFrame([(2, None, 100.0)], purchases.schema))
    curves = m.cohort_curves(profiles, visits, untimed, 3, m.F.array(m.F.struct("channel"))).orderBy("lifetime").collect()
    assert [(r.conversion, r.ltv) for r in curves] == [(0.5, 2.0), (0.5, 2.0), (0.5, 6.0)]
    assert [(r.payer_retention, r.other_retention) for r in curves] == [(1.0, 1.0), (0.0, 0.0), (0.0, 0.0)]
    assert [r.conversion for r in m.conversion(profiles, untimed, "2019-05-10", 3).orderBy("lifetime").collect()] == [0.5] * 3
    assert [r.ltv for r in m.ltv(profiles, untimed, "2019-05-10", 3).orderBy("lifetime").collect()] == [2.0, 2.0, 6.0]


def test_first_touch_skips_nulls(spark):
    t0 = dt.datetime(2019, 5, 1, 10)
    visits = spark.createDataFrame(
        [Row(user_id=1, region=None, device="d", channel=None, session_start=t0, session_end=t0),
         Row(user_id=1, region="R", device="e", channel="b", session_start=t0 + dt.timedelta(hours=1), session_end=t0)],
        "user_id long, region string, device string, channel string, session_start timestamp, session_end timestamp",
    )
    empty_p = spark.createDataFrame([], "user_id long, event_dt timestamp, revenue double")
    empty_c = spark.createDataFrame([], "dt date, channel string, costs double")
    r = m.user_profiles(visits, empty_p, empty_c).collect()[0]
    assert (r.channel, r.device, r.region, r.payer, r.acquisition_cost) == ("b", "d", "R", False, 0.0)


def test_retention_day_zero_is_one(spark, sf_small):
    rows = m.cohort_retention_job(spark, sf_small).where("lifetime = 0").collect()
    assert rows and all(r.retention == 1.0 for r in rows)


def test_cost_allocation_law(spark, sf_small):
    profiles = m.user_profiles_job(spark, sf_small)
    allocated = profiles.agg({"acquisition_cost": "sum"}).collect()[0][0]
    costs = m.typed_costs(m.read_table(spark, sf_small, "costs"))
    pairs = profiles.select("dt", "channel").distinct()
    spent = costs.join(pairs, ["dt", "channel"]).agg({"costs": "sum"}).collect()[0][0]
    assert allocated == pytest.approx(spent, rel=1e-9)


def test_conversion_and_ltv_never_fall(spark, sf_small):
    for job, col in [(m.cohort_conversion_job, "conversion"), (m.cohort_ltv_job, "ltv")]:
        rows = job(spark, sf_small).collect()
        groups = {}
        for r in rows:
            groups.setdefault(r[0], []).append((r.lifetime, r[col]))
        for values in groups.values():
            seq = [v for _, v in sorted(values)]
            assert seq == sorted(seq)
