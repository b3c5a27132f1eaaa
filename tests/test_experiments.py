import math

import pytest
from pyspark.sql import functions as F

from pulsekit.plans import experiments as x
from tests.oracle import assert_same_rows, duckdb_frame

CASES = [
    (x.experiment_prepare_job, x.EXPERIMENT_PREPARE_SQL),
    (x.experiment_log_overview_job, x.EXPERIMENT_LOG_OVERVIEW_SQL),
    (x.group_overlap_job, x.GROUP_OVERLAP_SQL),
    (x.arm_funnel_job, x.ARM_FUNNEL_SQL),
    (x.experiment_event_shares_job, x.EXPERIMENT_EVENT_SHARES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_small, job, sql):
    assert_same_rows(job(spark, sf_small), duckdb_frame(sf_small, sql))


def test_prepared_groups_are_disjoint(spark, sf_small):
    prepared = x.prepare_experiment(x.read_table(spark, sf_small, "experiment_events"))
    assert prepared.groupBy("device_id").agg(F.count_distinct("exp_id").alias("g")).where("g > 1").count() == 0


def test_aab_rows_and_statistics(spark, sf_small):
    rows = x.aab_test_job(spark, sf_small).collect()
    assert len(rows) == 16
    for r in rows:
        p = (r.c1 + r.c2) / (r.n1 + r.n2)
        se = math.sqrt(p * (1 - p) * (1 / r.n1 + 1 / r.n2)) if 0 < p < 1 else 0
        if se == 0:
            assert r.z is None and r.reject is False
        else:
            z = (r.c1 / r.n1 - r.c2 / r.n2) / se
            assert r.z == pytest.approx(z, rel=1e-9)
            assert r.p_value == pytest.approx(math.erfc(abs(z) / math.sqrt(2)), rel=1e-9)
            assert r.reject == (r.p_value < 0.05)


def test_a_group_without_devices_keeps_its_rows(spark, sf_small):
    prepared = x.prepare_experiment(x.read_table(spark, sf_small, "experiment_events")).where("exp_id <> 247")
    rows = x.aab_test(prepared, x.arm_funnel(prepared)).where("grp1 = '247'").collect()
    assert [(r.grp2, r.step, r.n1, r.c1, r.z, r.reject) for r in sorted(rows, key=lambda r: r.step)] == [("248", step, 0, 0, None, False) for step in (1, 2, 3, 4)]
