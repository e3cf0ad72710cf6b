"""Reports with sums and several distinct counts read the invoice lines once,
and no expensive step is repeated for a second use of its result."""

import os
import re

import pytest

from weekledger.plans import history, loyalty, ops, partner, visits


@pytest.mark.parametrize("report", [history.weekly_center_history, loyalty.loyalty_kpi_by_tier, ops.ops_kpi_measures, partner.partner_loyalty_measures],
                         ids=lambda r: r.__name__)
def test_lines_are_scanned_once(spark, data_root, report):
    df = report(spark, os.path.join(data_root, "sf0.01"))
    df.collect()
    executed = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert len(re.findall(r"FileScan parquet \[[^\]]*payment_date", executed)) == 1


def test_visits_are_ordered_once_and_cross_no_shuffle_as_group_copies(spark, data_root):
    df = visits.visit_frequency_history(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"Window \[lead\(payment_date", plan)) == 1
    # From the result down to the lines: the copies are made after the last shuffle of visits.
    assert plan.index("Window [lead(payment_date") < plan.index("Generate explode(filter(array(tier_name") < plan.index("hashpartitioning(what")
