"""Each query against its equivalent SQL run in DuckDB over the same tables."""

from __future__ import annotations

import pytest

from caudal import jobs
from caudal.plans import customers, delinquency, explore, layers, reports
from tests.conftest import assert_same_rows, data_dir, duck_rows

# (job, equivalent SQL, ordered comparison)
CASES = [
    ("silver_consumption", layers.SILVER_CONSUMPTION_QUERY_SQL, False),
    ("silver_cutoffs", layers.SILVER_CUTOFFS_QUERY_SQL, False),
    ("matched_bills_cutoffs", layers.MATCHED_BILLS_CUTOFFS_SQL, False),
    ("matched_bills_cutoffs_symmetric", layers.MATCHED_BILLS_CUTOFFS_SYMMETRIC_SQL, False),
    ("gold_customers", layers.GOLD_CUSTOMERS_SQL, False),
    ("gold_customers_symmetric", layers.GOLD_CUSTOMERS_SYMMETRIC_SQL, False),
    ("top_late_heavy_consumers", reports.TOP_LATE_HEAVY_CONSUMERS_SQL, True),
    ("avg_consumption_by_neighborhood", reports.AVG_CONSUMPTION_BY_NEIGHBORHOOD_SQL, False),
    ("avg_bill_by_cutoff_status", reports.AVG_BILL_BY_CUTOFF_STATUS_SQL, True),
    ("avg_tax_percent", reports.AVG_TAX_PERCENT_SQL, False),
    ("cutoffs_by_region", reports.CUTOFFS_BY_REGION_SQL, True),
    ("cutoffs_by_region_symmetric", reports.CUTOFFS_BY_REGION_SYMMETRIC_SQL, True),
    ("customer_segments", customers.CUSTOMER_SEGMENTS_SQL, False),
    ("delinquency_factors", delinquency.DELINQUENCY_FACTORS_SQL, False),
    ("heavy_late_customers", customers.HEAVY_LATE_CUSTOMERS_SQL, True),
    ("consumption_lateness_correlation", customers.CONSUMPTION_LATENESS_CORRELATION_SQL, False),
    ("explore_avg_consumption_by_neighborhood", explore.EXPLORE_AVG_CONSUMPTION_BY_NEIGHBORHOOD_SQL, False),
    ("explore_avg_bill_carried_out", explore.EXPLORE_AVG_BILL_CARRIED_OUT_SQL, False),
    ("explore_avg_tax_percent", explore.EXPLORE_AVG_TAX_PERCENT_SQL, False),
    ("explore_rows_by_region", explore.EXPLORE_ROWS_BY_REGION_SQL, True),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_equivalent_sql(spark, scale, name, sql, ordered):
    source = data_dir(scale) if scale != "odd" else data_dir("odd")
    actual = getattr(jobs, name)(spark, source).collect()
    expected = duck_rows(sql, source)
    assert_same_rows(actual, expected, ordered=ordered, places=5)
