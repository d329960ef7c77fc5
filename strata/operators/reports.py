"""Reports on what customers did before, with and after an order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.columns import instant_from_text, line_amount, money_parts, money_sum, money_total
from strata.operators.asof import asof_join
from strata.operators.marts import order_line_totals
from strata.operators.refine import dedupe_latest
from strata.sources.schemas import INGESTED_AT

# Products of one basket that a single task pairs with as many others.
BASKET_PRODUCTS = 200


def order_attribution(silver_orders: DataFrame, clickstream: DataFrame) -> DataFrame:
    """Each order with the customer's last web or app event before it was placed.

    Events at the same instant rank by event_id, then session_id.  The three event columns are
    NULL when the customer has no earlier event or the order has no valid time.
    """
    orders = silver_orders.select("order_id", "customer_id", instant_from_text("order_timestamp").alias("ordered_at"))
    events = clickstream.select("customer_id", "event_id", "session_id",
                                instant_from_text("event_time").alias("event_at"))
    return asof_join(orders, events, on="customer_id", left_time="ordered_at", right_time="event_at",
                     take=["event_id", "session_id", "event_at"])


def products_bought_together(silver_orders: DataFrame, silver_lines: DataFrame,
                             basket_products: int = BASKET_PRODUCTS) -> DataFrame:
    """Every pair of products that share an order, and in how many orders.

    Columns: ``product_a``, ``product_b`` (the greater id), ``orders_both``, ``orders_a`` and
    ``orders_b``.  A product on several lines of an order counts once.

    Baskets are cut into groups of about ``basket_products`` products, and each pair of groups is
    joined by itself, so a very large basket is shared by many tasks.  Pairs are counted on
    the map tasks before they are shuffled.
    """
    baskets = (silver_lines.where(F.col("product_id").isNotNull()).select("order_id", "product_id").distinct()
               .join(silver_orders.select("order_id"), "order_id", "left_semi"))
    groups = baskets.groupBy("order_id").agg(F.ceil(F.count("*") / basket_products).cast("int").alias("groups"))
    last = F.col("groups") - 1
    grouped = baskets.join(groups, "order_id").withColumn("own", F.pmod(F.hash("product_id"), F.col("groups")))

    def side(name: str, low: Column, high: Column) -> DataFrame:
        return grouped.select("order_id", F.col("product_id").alias(name), low.alias("low"), high.alias("high"))

    # Each pair of groups meets once in either direction, so the lesser id can always be on the left.
    every = F.explode(F.sequence(F.lit(0), last))
    pairs = (side("product_a", F.col("own"), every)
             .join(side("product_b", every, F.col("own")), ["order_id", "low", "high"])
             .where(F.col("product_a") < F.col("product_b"))
             .groupBy("product_a", "product_b").agg(F.count("*").alias("orders_both")))
    orders = baskets.groupBy("product_id").agg(F.count("*").alias("orders"))
    for product, count in (("product_a", "orders_a"), ("product_b", "orders_b")):
        pairs = pairs.join(orders.select(F.col("product_id").alias(product), F.col("orders").alias(count)), product)
    return pairs.select("product_a", "product_b", "orders_both", "orders_a", "orders_b")


def customer_retention(silver_orders: DataFrame, silver_lines: DataFrame) -> DataFrame:
    """How many customers of a first-order month ordered in each later month, and for how much.

    Columns: ``cohort_month`` (its first day), ``months_since``, ``cohort_customers``,
    ``active_customers`` and ``revenue``.  Orders without a valid date are left out.  Orders
    are combined to one row per customer and month before anything is counted.
    """
    totals = order_line_totals(silver_lines).select("order_id", "order_total")
    monthly = (silver_orders.where(F.col("order_date").isNotNull())
               .select("order_id", "customer_id", F.trunc("order_date", "month").alias("month"))
               .join(totals, "order_id", "left")
               .groupBy("customer_id", "month").agg(money_parts("order_total").alias("revenue")))
    first = F.min("month").over(Window.partitionBy("customer_id"))
    months = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    active = (monthly.withColumn("cohort_month", first)
              .groupBy("cohort_month", months.cast("int").alias("months_since"))
              .agg(F.count("*").alias("active_customers"), money_total("revenue").alias("revenue")))
    # All of a cohort ordered in its first month.
    cohort = F.first("active_customers").over(Window.partitionBy("cohort_month").orderBy("months_since"))
    return active.select("cohort_month", "months_since", cohort.alias("cohort_customers"), "active_customers",
                         "revenue")


def discount_by_product(silver_orders: DataFrame, silver_lines: DataFrame, bronze_products: DataFrame) -> DataFrame:
    """What was paid for each product against the list price in force when it was ordered.

    Columns: ``product_id``, ``unpriced_lines`` (without a list price at the time), ``units``,
    ``list_revenue`` and ``paid_revenue``.  Only finite list prices above 0 count.
    """
    orders = silver_orders.select("order_id", instant_from_text("order_timestamp").alias("ordered_at"))
    sales = (silver_lines.dropna(subset=["product_id", "quantity"]).where(F.col("unit_price").isNotNull())
             .select("order_id", "product_id", "quantity", "unit_price").join(orders, "order_id"))
    prices = (bronze_products.where((F.col("list_price") > 0) & (F.col("list_price") < float("inf")))
              .select("product_id", "list_price", INGESTED_AT, instant_from_text("updated_at").alias("since")))
    priced = asof_join(sales, prices, on="product_id", left_time="ordered_at", right_time="since",
                       take=["list_price"], ties=[INGESTED_AT, "list_price"])
    has_price = F.col("list_price").isNotNull()
    return priced.groupBy("product_id").agg(
        F.count_if(~has_price).alias("unpriced_lines"), F.sum(F.when(has_price, F.col("quantity"))).alias("units"),
        money_sum(line_amount("quantity", "list_price")).alias("list_revenue"),
        money_sum(F.when(has_price, line_amount())).alias("paid_revenue"))


def delivery_times(silver_orders: DataFrame, bronze_orders: DataFrame) -> DataFrame:
    """Hours from placement to delivery, per month of placement (UTC) and channel.

    Columns: ``order_month``, ``channel``, ``orders``, ``delivered`` (those with both times),
    ``median_hours`` and ``p90_hours``.  An order is delivered at the first time any of its
    records says so, whatever came later.  Percentiles are exact: orders are counted per
    duration first, and running sums over those counts find the orders they fall on.
    """
    delivered = (bronze_orders.where(F.col("order_status") == "delivered")
                 .groupBy("order_id").agg(F.min(instant_from_text("updated_at")).alias("delivered_at")))
    placed = F.unix_micros(instant_from_text("order_timestamp"))
    day = F.date_from_unix_date(F.floor(placed / 86_400_000_000).cast("int"))
    group = ["order_month", "channel"]
    counted = (silver_orders.join(delivered, "order_id", "left")
               .groupBy(F.trunc(day, "month").alias("order_month"), F.lower(F.trim("channel")).alias("channel"),
                        (F.unix_micros("delivered_at") - placed).alias("took"))
               .agg(F.count("*").alias("orders")))
    arrived = F.when(F.col("took").isNotNull(), F.col("orders")).otherwise(0)
    within = F.sum(arrived).over(Window.partitionBy(*group).orderBy(F.col("took").asc_nulls_last()))
    summed = counted.select("*", arrived.alias("arrived"), within.alias("within"),
                            F.sum(arrived).over(Window.partitionBy(*group)).alias("all"))

    def hours(percent: int) -> Column:
        return F.min(F.when(100 * F.col("within") >= percent * F.col("all"), F.col("took"))) / 3_600_000_000

    return summed.groupBy(*group).agg(F.sum("orders").alias("orders"), F.sum("arrived").alias("delivered"),
                                      hours(50).alias("median_hours"), hours(90).alias("p90_hours"))


def abandoned_carts(silver_clickstream: DataFrame, silver_orders: DataFrame, silver_lines: DataFrame) -> DataFrame:
    """Products still in the cart when a session ended, and when the customer ordered them after all.

    Columns: ``session_id``, ``product_id``, ``customer_id``, ``left_at`` (when the product was put
    in the cart) and ``ordered_at``, the customer's first order of it from then on, or NULL.
    The last cart event or purchase of a session and product decides.
    """
    moves = (silver_clickstream.dropna(subset=["session_id", "product_id"])
             .select("session_id", "product_id", "customer_id", "event_id", F.lower("event_type").alias("move"),
                     instant_from_text("event_time").alias("left_at"))
             .where(F.col("move").isin("add_to_cart", "remove_from_cart", "purchase") & F.col("left_at").isNotNull()))
    left = dedupe_latest(moves, ["session_id", "product_id"], ("left_at", "event_id")).where("move = 'add_to_cart'")
    sales = (silver_lines.select("order_id", "product_id")
             .join(silver_orders.select("order_id", "customer_id",
                                        instant_from_text("order_timestamp").alias("ordered_at")), "order_id"))
    # With time running backwards, the next order is the latest one before.
    buyer = F.when(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull(),
                   F.struct("customer_id", "product_id")).alias("buyer")

    def mirrored(time: str) -> Column:
        return F.timestamp_micros(-F.unix_micros(time)).alias("mirrored")

    found = asof_join(left.select("session_id", "product_id", "customer_id", "left_at", buyer, mirrored("left_at")),
                      sales.select("ordered_at", buyer, mirrored("ordered_at")),
                      on="buyer", left_time="mirrored", right_time="mirrored", take=["ordered_at"])
    return found.select("session_id", "product_id", "customer_id", "left_at", "ordered_at")
