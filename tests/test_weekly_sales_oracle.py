"""Weekly sales cleaning, reports, impact and moving averages against their reference SQL."""

import pytest

from tallyspark.plans import weekly_sales as w
from tests.oracle import assert_same, duck

CASES = [
    (w.clean_weekly_sales_job, w.CLEAN_WEEKLY_SALES_SQL),
    (w.reporting_weekdays_job, w.REPORTING_WEEKDAYS_SQL),
    (w.missing_weeks_job, w.MISSING_WEEKS_SQL),
    (w.transactions_by_year_job, w.TRANSACTIONS_BY_YEAR_SQL),
    (w.sales_by_region_month_job, w.SALES_BY_REGION_MONTH_SQL),
    (w.transactions_by_platform_job, w.TRANSACTIONS_BY_PLATFORM_SQL),
    (w.platform_share_job, w.PLATFORM_SHARE_SQL),
    (w.demographic_share_job, w.DEMOGRAPHIC_SHARE_SQL),
    (w.segment_contribution_job, w.SEGMENT_CONTRIBUTION_SQL),
    (w.average_transaction_size_job, w.AVERAGE_TRANSACTION_SIZE_SQL),
    (w.impact_4_weeks_job, w.IMPACT_4_WEEKS_SQL),
    (w.impact_12_weeks_job, w.IMPACT_12_WEEKS_SQL),
    (w.impact_by_year_job, w.IMPACT_BY_YEAR_SQL),
    (w.impact_by_dimension_job, w.IMPACT_BY_DIMENSION_SQL),
    (w.moving_average_job, w.MOVING_AVERAGE_SQL),
    (w.weighted_moving_average_job, w.WEIGHTED_MOVING_AVERAGE_SQL),
    (w.exponential_moving_average_job, w.EXPONENTIAL_MOVING_AVERAGE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    n = assert_same(job(spark, folder), duck(folder), sql, tol=1e-9)
    assert n > 0 or job is w.missing_weeks_job
