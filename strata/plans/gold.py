"""Gold builders over silver DataFrames: the star schema and the reports."""

from __future__ import annotations

from typing import Callable, Union

from pyspark.sql import DataFrame

from strata.operators import marts
from strata.operators.quality import integrity_report


Table = Union[DataFrame, Callable[[], DataFrame]]


class Silver:
    """The silver tables gold is built from.

    Each table is a DataFrame or a function returning one, called only when
    a builder needs that table.
    """

    def __init__(self, orders: Table, order_lines: Table, customers: Table | None = None,
                 products: Table | None = None):
        self._tables = {"orders": orders, "order_lines": order_lines,
                        "customers": customers, "products": products}

    def _get(self, name: str) -> DataFrame:
        table = self._tables[name]
        if table is None:
            raise ValueError(f"silver {name} was not given")
        return table if isinstance(table, DataFrame) else table()

    @property
    def orders(self) -> DataFrame:
        return self._get("orders")

    @property
    def order_lines(self) -> DataFrame:
        return self._get("order_lines")

    @property
    def customers(self) -> DataFrame:
        return self._get("customers")

    @property
    def products(self) -> DataFrame:
        return self._get("products")

    @property
    def fact_sales(self) -> DataFrame:
        return marts.fact_sales(self.order_lines, self.orders)

    @property
    def fact_orders(self) -> DataFrame:
        return marts.fact_orders(self.orders, self.order_lines)

    def kpi_summary(self) -> DataFrame:
        return marts.kpi_summary(self.fact_sales)

    def revenue_reconciliation(self) -> DataFrame:
        sales = self.fact_sales
        return marts.revenue_reconciliation(sales, self.fact_orders, marts.kpi_summary(sales))

    def revenue_by_country_month(self) -> DataFrame:
        return marts.revenue_by_country_month(self.orders, self.order_lines, self.customers)

    def revenue_by_category(self) -> DataFrame:
        return marts.revenue_by_category(self.fact_sales, self.products)

    def integrity_report(self) -> DataFrame:
        return integrity_report([
            ("orders -> customers", self.orders, "customer_id", self.customers, "customer_id"),
            ("order_lines -> orders", self.order_lines, "order_id", self.orders, "order_id"),
            ("order_lines -> products", self.order_lines, "product_id", self.products, "product_id"),
        ])
