"""Each read-only result agrees with an independent SQL statement of it."""

import pytest

from strata.plans import from_bronze, from_bronze_sql, runs
from tests.bags import assert_same_bag

CHECKED = [
    "table_scan", "require_not_null", "order_rejects", "dedupe_latest", "derive_order_date",
    "conform_schema", "silver_clickstream", "clickstream_latest_per_customer", "dim_customer",
    "dim_product", "date_spine", "dim_date", "dim_date_data_range", "fact_sales", "fact_orders", "order_line_totals",
    "kpi_summary", "daily_sales", "customer_lifetime_value", "revenue_reconciliation",
    "orders_without_lines", "revenue_by_country_month", "revenue_by_category",
    "top_products_by_revenue", "integrity_report", "find_orphans", "find_orphan_lines",
    "find_orphan_line_products", "row_count", "load_audit", "funnel_by_day", "late_arrivals",
    "order_attribution", "products_bought_together", "customer_retention", "discount_by_product",
    "kpi_history", "delivery_times", "abandoned_carts",
]


@pytest.mark.parametrize("name", CHECKED)
@pytest.mark.parametrize("sample", ["small", "odd"])
def test_matches_sql(spark, request, sample, name):
    folder = request.getfixturevalue(sample)
    df = getattr(from_bronze, name)(spark, folder)
    sql = getattr(from_bronze_sql, f"{name.upper()}_SQL")
    assert_same_bag(df, folder, sql)


@pytest.mark.parametrize("sample", ["small", "odd"])
@pytest.mark.parametrize("name", ["silver_order_items", "daily_sales_changes", "erase_inactive_customers"])
def test_written_results_match_sql(spark, request, sample, name):
    folder = request.getfixturevalue(sample)
    assert_same_bag(getattr(runs, name)(spark, folder), folder, getattr(from_bronze_sql, f"{name.upper()}_SQL"))
