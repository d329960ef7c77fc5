"""Star schema and KPI semantics on small rows."""

import datetime as dt

import pytest

from strata.operators import marts

LINES = "order_id string, product_id string, quantity bigint, unit_price double"


def test_dim_date_calendar(spark):
    df = marts.dim_date(spark, "2024-01-01", "2027-12-31")
    assert df.count() == 1461
    first = df.orderBy("calendar_date").first()
    assert tuple(first) == (20240101, dt.date(2024, 1, 1), 2024, 1, 1, 1, "Monday")
    assert df.columns == ["date_key", "calendar_date", "year", "quarter", "month", "day_of_month", "day_name"]


def test_dim_date_start_after_end_raises(spark):
    with pytest.raises(Exception):
        marts.dim_date(spark, "2025-01-02", "2025-01-01").collect()


def test_dim_date_for_orders_spans_the_data(spark):
    orders = spark.createDataFrame([(dt.date(2025, 1, 30),), (dt.date(2025, 2, 2),), (None,)], "order_date date")
    got = [r.calendar_date for r in marts.dim_date_for_orders(orders).orderBy("calendar_date").collect()]
    assert got == [dt.date(2025, 1, 30), dt.date(2025, 1, 31), dt.date(2025, 2, 1), dt.date(2025, 2, 2)]


def test_customer_dimension_has_one_row_per_customer_as_delivered(spark):
    delivered = [("CUS7", "Zoë  Núñez", None, "Home Office"), ("CUS8", None, "br", None)]
    customers = spark.createDataFrame([(*row, "x") for row in delivered],
                                      "customer_id string, customer_name string, country string, "
                                      "customer_segment string, email string")
    dimension = marts.dim_customer(customers)
    assert dimension.columns == marts.CUSTOMER_ATTRIBUTES
    assert {(r.customer_id, r.customer_name, r.country, r.customer_segment) for r in dimension.collect()} == set(delivered)


def test_sales_fact_drops_lines_without_order_and_keeps_null_products(spark):
    orders = spark.createDataFrame([("A", "CUS7", "2025-03-09"), ("B", None, None)],
                                   "order_id string, customer_id string, order_date string")
    lines = spark.createDataFrame([("A", None, 4, 2.5), ("A", "P9", None, 1.0), ("Z", "P9", 1, 7.0), (None, "P9", 1, 7.0),
                                   ("B", "P9", -1, 3.0)], LINES)
    day = dt.date(2025, 3, 9)
    assert sorted(map(tuple, marts.fact_sales(lines, orders).select(
        "order_id", "customer_id", "product_id", "order_date", "quantity", "unit_price").collect()), key=str) == sorted([
            ("A", "CUS7", None, day, 4, 2.5), ("A", "CUS7", "P9", day, None, 1.0), ("B", None, "P9", None, -1, 3.0)], key=str)


def test_no_amount_is_lost_from_money_sums(spark):
    nan = float("nan")
    lines = spark.createDataFrame([("A", "P1", 2, 1e16), ("A", "P2", 1, 5.0), ("B", "P1", 1, nan), ("B", "P1", 1, 1.0),
                                   ("C", "P3", 1, 0.1), ("C", "P3", 1, 0.2)], LINES)
    totals = {r.order_id: r.order_total for r in marts.order_line_totals(lines).collect()}
    assert totals["A"] == 2e16 + 5 and totals["B"] != totals["B"] and totals["C"] == 0.3
    orders = spark.createDataFrame([(o, "CUS7", None) for o in "AC"], "order_id string, customer_id string, order_date date")
    assert marts.kpi_summary(marts.fact_sales(lines, orders)).first().total_revenue == 2e16 + 5.3


def test_order_fact_null_rules(spark):
    orders = spark.createDataFrame([("o1", "c1", None), ("o2", "c1", None), ("o3", "c2", None)],
                                   "order_id string, customer_id string, order_date date")
    lines = spark.createDataFrame(
        [("o1", "p1", 2, 10.0), ("o1", None, 1, 5.0), ("o2", "p1", None, 10.0), ("o9", "p1", 1, 99.0)], LINES)
    got = {(r.order_id, r.line_count, r.order_total) for r in marts.fact_orders(orders, lines).collect()}
    assert got == {("o1", 1, 25.0), ("o2", 1, None), ("o3", None, None)}


def test_kpi_on_empty_fact(spark):
    empty = spark.createDataFrame([], "order_id string, customer_id string, product_id string, "
                                      "order_date date, quantity bigint, unit_price double")
    assert tuple(marts.kpi_summary(empty).first()) == (0, 0, None)


def test_revenue_agrees_across_facts_and_kpi(spark):
    orders = spark.createDataFrame([(f"o{i}", f"c{i % 3}", None) for i in range(20)],
                                   "order_id string, customer_id string, order_date date")
    lines = spark.createDataFrame([(f"o{i % 25}", f"p{i % 4}", i % 5, 1.1 * i) for i in range(90)], LINES)
    sales = marts.fact_sales(lines, orders)
    row = marts.revenue_reconciliation(sales, marts.fact_orders(orders, lines), marts.kpi_summary(sales)).first()
    assert row.agree and row.sales_revenue == pytest.approx(row.orders_revenue)


def test_top_products_ranks_ties_by_id(spark):
    sales = spark.createDataFrame(
        [("o1", "c", "pb", None, 1, 10.0), ("o1", "c", "pa", None, 2, 5.0), ("o2", "c", "pc", None, 1, 3.0),
         ("o2", "c", "pd", None, None, 3.0), ("o3", "c", None, None, 9, 9.0)],
        "order_id string, customer_id string, product_id string, order_date date, quantity bigint, unit_price double")
    got = [tuple(r) for r in marts.top_products_by_revenue(sales, 2).collect()]
    assert got == [(1, "pa", 10.0, 2), (2, "pb", 10.0, 1)]


def test_funnel_counts_sessions_once_per_step(spark):
    events = spark.createDataFrame(
        [("s1", "product_view", "2025-03-01T10:00:00"), ("s1", "PRODUCT_VIEW", "2025-03-01T10:01:00.123Z"),
         ("s1", "add_to_cart", "2025-03-01T10:02:00"), ("s1", " purchase", "2025-03-01T10:03:00"),
         ("s2", "search", "2025-03-01T11:00:00"), (None, "purchase", "2025-03-01T12:00:00"),
         ("s3", "purchase", "not a time")],
        "session_id string, event_type string, event_time string")
    got = {r.event_date: tuple(r)[1:] for r in marts.funnel_by_day(events).collect()}
    assert got[dt.date(2025, 3, 1)] == (2, 1, 1, 0, 1, 0.5)
    assert got[None] == (1, 0, 0, 0, 1, 1.0)


def test_dim_date_covering_widens_to_the_orders(spark):
    orders = spark.createDataFrame([(dt.date(2023, 12, 30),), (None,)], "order_date date")
    df = marts.dim_date_covering(orders, "2024-01-01", "2024-01-03")
    assert [r.date_key for r in df.orderBy("calendar_date").collect()] == [
        20231230, 20231231, 20240101, 20240102, 20240103]
    none = spark.createDataFrame([], "order_date date")
    assert marts.dim_date_covering(none, "2024-01-01", "2027-12-31").count() == 1461
