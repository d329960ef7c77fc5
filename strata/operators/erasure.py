"""Erasure of customers' data from raw tables, as privacy rules ask.

Raw tables write a customer's id with stray case and spaces, so ids are compared in upper case
without spaces around them.  A NULL id names nobody.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.sources.schemas import INGESTED_AT


def person(customer_id: str | Column = "customer_id") -> Column:
    """The customer that an id names, however it is written."""
    return F.upper(F.trim(customer_id))


def inactive_customers(tables: Iterable[DataFrame], since: Column) -> DataFrame:
    """Customers whom no row of the tables names in a load at or after ``since``; column ``person``."""
    named = reduce(DataFrame.union, [rows.select(person().alias("person"), INGESTED_AT) for rows in tables])
    return (named.where(F.col("person").isNotNull()).groupBy("person").agg(F.max(INGESTED_AT).alias("last_seen"))
            .where(F.col("last_seen") < since).select("person"))


def orders_of_only(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Ids of orders whose rows name at least one customer, and none but ``customers``."""
    named = (orders.select("order_id", person().alias("person"))
             .where(F.col("order_id").isNotNull() & F.col("person").isNotNull()).distinct())
    others = named.join(customers, "person", "left_anti").select("order_id")
    return named.select("order_id").distinct().join(others, "order_id", "left_anti")


def without_customers(rows: DataFrame, customers: DataFrame, order_ids: DataFrame) -> DataFrame:
    """The rows that neither name one of the customers nor belong to one of the orders.

    Applies to whichever of ``customer_id`` and ``order_id`` the rows have; all
    other rows stay as they are, repeats and NULL ids included.
    """
    left = rows
    if "customer_id" in rows.columns:
        left = left.join(customers, person(left["customer_id"]) == customers["person"], "left_anti")
    if "order_id" in rows.columns:
        left = left.join(order_ids, "order_id", "left_anti")
    return left.select(*rows.columns)
