"""Physical-plan checks: filters and column pruning reach the scan; no Python UDFs or Cartesian joins."""

import pytest

from ledgerline.plans import analytics as A
from ledgerline.plans import changes as C
from ledgerline.plans import reports as R

JOBS = [R.run_revenue_by_category, R.run_top_customers, R.run_discount_by_product, R.run_orders_per_state,
        A.run_monthly_sales_by_category, A.run_sales_rollup_by_geography, A.run_customer_order_summary,
        A.run_approx_line_total_quantiles, A.run_top_products_per_category, C.run_snapshot_diff,
        C.run_order_status_transitions, C.run_late_arriving_orders, C.run_header_detail_reconciliation]
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_or_cartesian(spark, tiny, job):
    plan = plan_of(job(spark, tiny))
    for node in FORBIDDEN:
        assert node not in plan, node


def test_newest_extract_is_pruned_and_filtered_at_the_scan(spark, tiny):
    plan = plan_of(R.run_revenue_by_category(spark, tiny))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line or "Scan parquet" in line]
    detail = [s for s in scans if "src_order_detail" in s]
    assert detail and all("EqualTo(extracted_at" in s for s in detail)
    assert all("rowguid" not in s and "ModifiedDate" not in s for s in detail)  # unused columns never read


def test_top_k_uses_a_bounded_sort(spark, tiny):
    plan = plan_of(R.run_top_priced_products(spark, tiny))
    assert "TakeOrderedAndProject" in plan
