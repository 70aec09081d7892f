"""Allocation-spell and balance analyses against their reference SQL."""

import pytest

from tallyspark.plans import ledger as g
from tests.oracle import assert_same, duck

CASES = [
    (g.node_stays_job, g.NODE_STAYS_SQL),
    (g.node_count_job, g.NODE_COUNT_SQL),
    (g.nodes_per_region_job, g.NODES_PER_REGION_SQL),
    (g.customers_per_region_job, g.CUSTOMERS_PER_REGION_SQL),
    (g.mean_spell_days_job, g.MEAN_SPELL_DAYS_SQL),
    (g.spell_percentiles_job, g.SPELL_PERCENTILES_SQL),
    (g.totals_by_txn_type_job, g.TOTALS_BY_TXN_TYPE_SQL),
    (g.summary_statistics_job, g.SUMMARY_STATISTICS_SQL),
    (g.deposit_profile_job, g.DEPOSIT_PROFILE_SQL),
    (g.monthly_active_customers_job, g.MONTHLY_ACTIVE_CUSTOMERS_SQL),
    (g.monthly_net_flow_job, g.MONTHLY_NET_FLOW_SQL),
    (g.closing_balance_job, g.CLOSING_BALANCE_SQL),
    (g.balance_growth_share_job, g.BALANCE_GROWTH_SHARE_SQL),
    (g.running_balance_job, g.RUNNING_BALANCE_SQL),
    (g.running_balance_stats_job, g.RUNNING_BALANCE_STATS_SQL),
    (g.allocation_options_job, g.ALLOCATION_OPTIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert assert_same(job(spark, folder), duck(folder), sql) > 0
