"""Subscription analyses against their reference SQL."""

import pytest

from tallyspark.plans import subscriptions as s
from tests.oracle import assert_same, duck

CASES = [
    (s.subscription_movements_job, s.SUBSCRIPTION_MOVEMENTS_SQL),
    (s.customer_journey_job, s.CUSTOMER_JOURNEY_SQL),
    (s.subscriber_count_job, s.SUBSCRIBER_COUNT_SQL),
    (s.monthly_trial_starts_job, s.MONTHLY_TRIAL_STARTS_SQL),
    (s.plan_starts_after_job, s.PLAN_STARTS_AFTER_SQL),
    (s.churn_rate_job, s.CHURN_RATE_SQL),
    (s.churn_after_trial_job, s.CHURN_AFTER_TRIAL_SQL),
    (s.plan_after_trial_job, s.PLAN_AFTER_TRIAL_SQL),
    (s.plan_mix_as_of_job, s.PLAN_MIX_AS_OF_SQL),
    (s.annual_upgrades_job, s.ANNUAL_UPGRADES_SQL),
    (s.days_to_annual_job, s.DAYS_TO_ANNUAL_SQL),
    (s.days_to_annual_buckets_job, s.DAYS_TO_ANNUAL_BUCKETS_SQL),
    (s.plan_downgrades_job, s.PLAN_DOWNGRADES_SQL),
    (s.payment_schedule_job, s.PAYMENT_SCHEDULE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert assert_same(job(spark, folder), duck(folder), sql) > 0
