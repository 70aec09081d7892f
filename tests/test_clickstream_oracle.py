"""Clickstream analyses against their reference SQL."""

import pytest

from tallyspark.plans import clickstream as c
from tests.oracle import assert_same, duck

CASES = [
    (c.campaign_report_job, c.CAMPAIGN_REPORT_SQL),
    (c.user_count_job, c.USER_COUNT_SQL),
    (c.cookies_per_user_job, c.COOKIES_PER_USER_SQL),
    (c.monthly_visits_job, c.MONTHLY_VISITS_SQL),
    (c.events_by_type_job, c.EVENTS_BY_TYPE_SQL),
    (c.purchase_visit_rate_job, c.PURCHASE_VISIT_RATE_SQL),
    (c.checkout_abandon_rate_job, c.CHECKOUT_ABANDON_RATE_SQL),
    (c.duplicate_report_job, c.DUPLICATE_REPORT_SQL),
    (c.top_pages_job, c.TOP_PAGES_SQL),
    (c.category_engagement_job, c.CATEGORY_ENGAGEMENT_SQL),
    (c.product_funnel_job, c.PRODUCT_FUNNEL_SQL),
    (c.category_funnel_job, c.CATEGORY_FUNNEL_SQL),
    (c.top_purchased_products_job, c.TOP_PURCHASED_PRODUCTS_SQL),
    (c.funnel_leaders_job, c.FUNNEL_LEADERS_SQL),
    (c.funnel_conversion_job, c.FUNNEL_CONVERSION_SQL),
    (c.visit_summary_job, c.VISIT_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert assert_same(job(spark, folder), duck(folder), sql) > 0


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_approx_daily_visitors_within_five_percent(spark, request, which):
    folder = request.getfixturevalue(which)
    got = {r["day"]: (r["cookies"], r["visits"]) for r in c.approx_daily_visitors_job(spark, folder).collect()}
    exact = duck(folder).sql(
        "SELECT CAST(event_time AS DATE), COUNT(DISTINCT cookie_id), COUNT(DISTINCT visit_id) FROM page_events GROUP BY 1"
    ).fetchall()
    assert len(got) == len(exact)
    for day, cookies, visits in exact:
        assert abs(got[day][0] - cookies) <= 0.05 * cookies
        assert abs(got[day][1] - visits) <= 0.05 * visits
