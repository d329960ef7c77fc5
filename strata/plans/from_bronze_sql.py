"""What the read-only results of ``from_bronze`` hold, stated as plain SQL.

Each constant is an independent statement of one result over the bronze
tables registered as views under their own names (``order_records`` ...).
The SQL is written for DuckDB and is used by the tests to check the Spark
plans row for row; the pipeline itself never runs it.
"""

# A valid date-time text: date, 'T' or space, HH:mm:ss, optional fraction,
# optional Z or +hh:mm / -hh:mm.
_DATE_TIME = r"^\d{4}-\d{2}-\d{2}[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?$"

_ORDER_DATE = (
    f"CASE WHEN regexp_full_match(order_timestamp, '{_DATE_TIME}') "
    "THEN CAST(try_strptime(substr(order_timestamp, 1, 10), '%Y-%m-%d') AS DATE) END"
)

# Business columns of each bronze table, in table order.
COLUMNS = {
    "order_records": ["order_id", "customer_id", "order_timestamp", "order_status", "channel", "currency",
                      "shipping_address", "coupon_codes", "delivery_note", "updated_at"],
    "order_line_records": ["order_id", "product_id", "quantity", "unit_price"],
    "customer_records": ["customer_id", "customer_name", "email", "country", "customer_segment",
                         "signup_date", "updated_at"],
    "product_records": ["product_id", "product_name", "category", "subcategory", "list_price", "tags",
                        "dimensions", "updated_at"],
    "clickstream_records": ["event_id", "session_id", "customer_id", "event_type", "event_time", "page_url",
                            "product_id", "user_agent", "device"],
}


def order_by(table: str, keys, leading) -> str:
    """Leading columns, then every other column as a tie-breaker, all descending."""
    used = set(keys) | set(leading)
    cols = list(leading) + [c for c in COLUMNS[table] + ["_ingested_at", "_source_file"] if c not in used]
    return ", ".join(f"{c} DESC NULLS LAST" for c in cols)


_VERSION = ("_ingested_at", "updated_at", "_source_file")

SILVER_CTES = f"""
silver_orders AS (
  SELECT * EXCLUDE (rn), {_ORDER_DATE} AS order_date FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY {order_by("order_records", ["order_id"], _VERSION)}) AS rn
    FROM order_records WHERE order_id IS NOT NULL AND customer_id IS NOT NULL) WHERE rn = 1),
silver_lines AS (
  SELECT l.* FROM order_line_records l
  JOIN (SELECT order_id, max(_ingested_at) AS latest FROM order_line_records
        WHERE order_id IS NOT NULL GROUP BY order_id) m
    ON l.order_id = m.order_id AND l._ingested_at = m.latest),
silver_customers AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY {order_by("customer_records", ["customer_id"], _VERSION)}) AS rn
    FROM customer_records WHERE customer_id IS NOT NULL) WHERE rn = 1),
silver_products AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY {order_by("product_records", ["product_id"], _VERSION)}) AS rn
    FROM product_records WHERE product_id IS NOT NULL) WHERE rn = 1),
fact_sales AS (
  SELECT l.order_id, o.customer_id, l.product_id, o.order_date, l.quantity, l.unit_price
  FROM silver_lines l JOIN silver_orders o ON l.order_id = o.order_id),
line_totals AS (
  SELECT order_id, count(product_id) AS line_count, sum(quantity * unit_price) AS order_total
  FROM silver_lines GROUP BY order_id),
fact_orders AS (
  SELECT o.order_id, o.customer_id, o.order_date, t.line_count, t.order_total
  FROM silver_orders o LEFT JOIN line_totals t ON o.order_id = t.order_id)
"""


def _with(body: str) -> str:
    return f"WITH {SILVER_CTES}\n{body}"


DIM_CUSTOMER_SQL = _with("SELECT customer_id, customer_name, country, customer_segment FROM silver_customers")

DIM_PRODUCT_SQL = _with("SELECT product_id, product_name, category, subcategory FROM silver_products")

DIM_DATE_DATA_RANGE_SQL = _with("""
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, CAST(d AS DATE) AS calendar_date,
       CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter,
       CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day_of_month,
       dayname(d) AS day_name
FROM (SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS d
      FROM silver_orders WHERE order_date IS NOT NULL)
""")

DATE_SPINE_SQL = _with("""
SELECT CAST(unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS DATE) AS calendar_date
FROM silver_orders WHERE order_date IS NOT NULL
""")

DIM_DATE_SQL = _with("""
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, CAST(d AS DATE) AS calendar_date,
       CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter,
       CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day_of_month,
       dayname(d) AS day_name
FROM (SELECT unnest(generate_series(least(DATE '2024-01-01', coalesce(min(order_date), DATE '2024-01-01')),
                                    greatest(DATE '2027-12-31', coalesce(max(order_date), DATE '2027-12-31')),
                                    INTERVAL 1 DAY)) AS d
      FROM silver_orders)
""")

FACT_SALES_SQL = _with("SELECT * FROM fact_sales")

FACT_ORDERS_SQL = _with("SELECT * FROM fact_orders")

ORDER_LINE_TOTALS_SQL = _with("SELECT * FROM line_totals")

KPI_SUMMARY_SQL = _with("""
SELECT count(DISTINCT order_id) AS total_orders, count(DISTINCT customer_id) AS total_customers,
       sum(quantity * unit_price) AS total_revenue FROM fact_sales
""")

DAILY_SALES_SQL = _with("""
SELECT order_date, count(DISTINCT order_id) AS orders, CAST(sum(quantity) AS BIGINT) AS units,
       sum(quantity * unit_price) AS revenue
FROM fact_sales GROUP BY order_date
""")

CUSTOMER_LIFETIME_VALUE_SQL = _with("""
SELECT customer_id, count(*) AS orders, sum(order_total) AS revenue,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM fact_orders GROUP BY customer_id
""")

REVENUE_RECONCILIATION_SQL = _with("""
SELECT s.v AS sales_revenue, o.v AS orders_revenue, k.v AS kpi_revenue,
       (s.v IS NULL AND o.v IS NULL AND k.v IS NULL) OR
       (abs(s.v - o.v) <= 1e-9 * greatest(abs(s.v), abs(o.v), abs(k.v)) AND
        abs(s.v - k.v) <= 1e-9 * greatest(abs(s.v), abs(o.v), abs(k.v))) AS agree
FROM (SELECT sum(quantity * unit_price) AS v FROM fact_sales) s,
     (SELECT sum(order_total) AS v FROM fact_orders) o,
     (SELECT sum(quantity * unit_price) AS v FROM fact_sales) k
""")

ORDERS_WITHOUT_LINES_SQL = _with("""
SELECT o.order_id, o.customer_id, o.order_date, o.order_status FROM silver_orders o
WHERE NOT EXISTS (SELECT 1 FROM order_line_records l WHERE l.order_id = o.order_id)
""")

REVENUE_BY_COUNTRY_MONTH_SQL = _with("""
SELECT c.country, CAST(year(o.order_date) AS INTEGER) AS year, CAST(month(o.order_date) AS INTEGER) AS month,
       count(*) AS orders, sum(o.order_total) AS revenue
FROM fact_orders o LEFT JOIN silver_customers c ON o.customer_id = c.customer_id
GROUP BY 1, 2, 3
""")

REVENUE_BY_CATEGORY_SQL = _with("""
SELECT p.category, p.subcategory, count(DISTINCT s.order_id) AS orders,
       CAST(sum(s.quantity) AS BIGINT) AS units, sum(s.quantity * s.unit_price) AS revenue
FROM fact_sales s LEFT JOIN silver_products p ON s.product_id = p.product_id
GROUP BY 1, 2
""")

TOP_PRODUCTS_BY_REVENUE_SQL = _with("""
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, product_id) AS INTEGER) AS rank, product_id, revenue, units
FROM (SELECT product_id, sum(quantity * unit_price) AS revenue, CAST(sum(quantity) AS BIGINT) AS units
      FROM fact_sales WHERE product_id IS NOT NULL GROUP BY product_id
      HAVING sum(quantity * unit_price) IS NOT NULL)
ORDER BY rank LIMIT 20
""")

INTEGRITY_REPORT_SQL = _with("""
SELECT 'orders -> customers' AS label, 'customer_id' AS child_key, count(*) AS child_rows,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM silver_customers c WHERE c.customer_id = o.customer_id)) AS orphan_count
FROM silver_orders o
UNION ALL
SELECT 'order_lines -> orders', 'order_id', count(*),
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM silver_orders o WHERE o.order_id = l.order_id))
FROM silver_lines l
UNION ALL
SELECT 'order_lines -> products', 'product_id', count(*),
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM silver_products p WHERE p.product_id = l.product_id))
FROM silver_lines l
""")

TABLE_SCAN_SQL = "SELECT * FROM order_records"

REQUIRE_NOT_NULL_SQL = "SELECT * FROM order_records WHERE order_id IS NOT NULL AND customer_id IS NOT NULL"

ORDER_REJECTS_SQL = """
SELECT *, 'missing ' || concat_ws(', ', CASE WHEN order_id IS NULL THEN 'order_id' END,
                                        CASE WHEN customer_id IS NULL THEN 'customer_id' END) AS reason
FROM order_records WHERE order_id IS NULL OR customer_id IS NULL
"""

DEDUPE_LATEST_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY {order_by("customer_records", ["customer_id"], _VERSION)}) AS rn
  FROM customer_records) WHERE rn = 1
"""

DERIVE_ORDER_DATE_SQL = f"SELECT *, {_ORDER_DATE} AS order_date FROM order_records"

CONFORM_SCHEMA_SQL = """
SELECT customer_id, customer_name, country, customer_segment,
       CAST(try_strptime(signup_date, '%Y-%m-%d') AS DATE) AS signup_date,
       CAST(try_strptime(updated_at || '+00:00', '%Y-%m-%dT%H:%M:%S%z') AS TIMESTAMPTZ) AS updated_at,
       CAST(NULL AS VARCHAR) AS loyalty_tier, _ingested_at, _source_file
FROM customer_records
"""

SILVER_CLICKSTREAM_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id
                               ORDER BY {order_by("clickstream_records", ["event_id"], ["_ingested_at", "_source_file"])}) AS rn
  FROM clickstream_records WHERE event_id IS NOT NULL) WHERE rn = 1
"""

CLICKSTREAM_LATEST_PER_CUSTOMER_SQL = r"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY customer_id
    ORDER BY CASE WHEN regexp_full_match(event_time, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,3})?Z?')
                  THEN try_strptime(replace(event_time, 'Z', ''), ['%Y-%m-%dT%H:%M:%S.%g', '%Y-%m-%dT%H:%M:%S']) END
             DESC NULLS LAST,
             """ + order_by("clickstream_records", ["customer_id"], ["_ingested_at", "event_id"]) + """) AS rn
  FROM clickstream_records) WHERE rn = 1
"""

FIND_ORPHANS_SQL = """
SELECT * FROM order_records o
WHERE NOT EXISTS (SELECT 1 FROM customer_records c WHERE c.customer_id = o.customer_id)
"""

FIND_ORPHAN_LINES_SQL = """
SELECT * FROM order_line_records l
WHERE NOT EXISTS (SELECT 1 FROM order_records o WHERE o.order_id = l.order_id)
"""

FIND_ORPHAN_LINE_PRODUCTS_SQL = """
SELECT * FROM order_line_records l
WHERE NOT EXISTS (SELECT 1 FROM product_records p WHERE p.product_id = l.product_id)
"""

ROW_COUNT_SQL = """
SELECT 'order_records' AS table_name, count(*) AS row_count FROM order_records
UNION ALL SELECT 'order_line_records', count(*) FROM order_line_records
UNION ALL SELECT 'customer_records', count(*) FROM customer_records
UNION ALL SELECT 'product_records', count(*) FROM product_records
UNION ALL SELECT 'clickstream_records', count(*) FROM clickstream_records
"""


def _load_audit(table: str) -> str:
    return f"""
SELECT '{table}' AS table_name, _ingested_at, count(*) AS row_count,
       count(DISTINCT _source_file) AS file_count,
       bool_or(EXISTS (SELECT 1 FROM {table} e
                       WHERE e._source_file = t._source_file AND e._ingested_at < t._ingested_at)) AS reloaded
FROM {table} t GROUP BY _ingested_at"""


LOAD_AUDIT_SQL = "\nUNION ALL".join(_load_audit(t) for t in (
    "order_records", "order_line_records", "customer_records", "product_records", "clickstream_records"))


_EVENT_TIME = r"""CASE WHEN regexp_full_match(event_time, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,3})?Z?')
     THEN try_strptime(replace(event_time, 'Z', ''), ['%Y-%m-%dT%H:%M:%S.%g', '%Y-%m-%dT%H:%M:%S']) END"""

FUNNEL_BY_DAY_SQL = f"""
WITH events AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id
                                 ORDER BY _ingested_at DESC, _source_file DESC, session_id DESC NULLS LAST,
                                          event_type DESC NULLS LAST, event_time DESC NULLS LAST) AS rn
    FROM clickstream_records WHERE event_id IS NOT NULL) WHERE rn = 1),
flags AS (
  SELECT CAST({_EVENT_TIME} AS DATE) AS event_date, session_id,
         max(CASE WHEN lower(trim(event_type)) = 'product_view' THEN 1 ELSE 0 END) AS v,
         max(CASE WHEN lower(trim(event_type)) = 'add_to_cart' THEN 1 ELSE 0 END) AS c,
         max(CASE WHEN lower(trim(event_type)) = 'checkout_start' THEN 1 ELSE 0 END) AS k,
         max(CASE WHEN lower(trim(event_type)) = 'purchase' THEN 1 ELSE 0 END) AS p
  FROM events WHERE session_id IS NOT NULL GROUP BY 1, 2)
SELECT event_date, count(*) AS sessions, CAST(sum(v) AS BIGINT) AS product_view_sessions,
       CAST(sum(c) AS BIGINT) AS add_to_cart_sessions, CAST(sum(k) AS BIGINT) AS checkout_start_sessions,
       CAST(sum(p) AS BIGINT) AS purchase_sessions, sum(p) / count(*) AS purchase_rate
FROM flags GROUP BY event_date
"""



def _late(table: str, source_time: str) -> str:
    return f"""
SELECT '{table}' AS table_name, count(*) AS row_count, count(d) AS timed_rows,
       count(*) FILTER (WHERE d > 24) AS late_rows, max(d) AS max_delay_hours
FROM (SELECT (epoch_us(_ingested_at) - epoch_us({source_time})) / 3.6e9 AS d FROM {table})"""


_UPDATED = "CAST(try_strptime(updated_at || '+00:00', '%Y-%m-%dT%H:%M:%S%z') AS TIMESTAMPTZ)"

LATE_ARRIVALS_SQL = "\nUNION ALL".join([
    _late("order_records", _UPDATED), _late("customer_records", _UPDATED), _late("product_records", _UPDATED),
    _late("clickstream_records", f"CAST(({_EVENT_TIME}) || '+00:00' AS TIMESTAMPTZ)"),
])


def _instant(column: str) -> str:
    """A complete, valid date-time text as an instant; UTC without a zone."""
    day = f"try_strptime(substr({column}, 1, 10), '%Y-%m-%d')"
    zone = f"regexp_extract({column}, '[+-]\\d\\d:\\d\\d$')"
    minutes = f"coalesce(try_cast({zone}[2:3] AS BIGINT) * 60 + try_cast({zone}[5:6] AS BIGINT), 0)"
    return f"""CASE WHEN regexp_full_match({column}, '{_DATE_TIME}') AND {day} IS NOT NULL THEN make_timestamptz(
      epoch_us({day} + CAST(substr({column}, 12, 8) AS INTERVAL))
      + CAST(rpad(regexp_extract({column}, '\\.(\\d{{1,6}})', 1), 6, '0') AS BIGINT)
      - CASE WHEN {zone}[1] = '-' THEN -1 ELSE 1 END * {minutes} * 60000000) END"""


ORDER_ATTRIBUTION_SQL = _with(f"""
, placed AS (SELECT order_id, customer_id, {_instant("order_timestamp")} AS ordered_at FROM silver_orders),
events AS (SELECT customer_id, event_id, session_id, {_instant("event_time")} AS event_at FROM clickstream_records)
SELECT order_id, customer_id, ordered_at, event_id, session_id, event_at FROM (
  SELECT p.*, e.event_id, e.session_id, e.event_at, row_number() OVER (
    PARTITION BY p.order_id
    ORDER BY e.event_at DESC NULLS LAST, e.event_id DESC NULLS LAST, e.session_id DESC NULLS LAST) AS rn
  FROM placed p LEFT JOIN events e ON e.customer_id = p.customer_id AND e.event_at <= p.ordered_at) WHERE rn = 1
""")

PRODUCTS_BOUGHT_TOGETHER_SQL = _with("""
, baskets AS (SELECT DISTINCT order_id, product_id FROM fact_sales WHERE product_id IS NOT NULL),
products AS (SELECT product_id, count(*) AS orders FROM baskets GROUP BY product_id)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_both,
       any_value(pa.orders) AS orders_a, any_value(pb.orders) AS orders_b
FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN products pa ON pa.product_id = a.product_id JOIN products pb ON pb.product_id = b.product_id
GROUP BY 1, 2
""")

CUSTOMER_RETENTION_SQL = _with("""
, monthly AS (SELECT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month, order_total
             FROM fact_orders WHERE order_date IS NOT NULL),
cohorts AS (SELECT customer_id, min(month) AS cohort_month FROM monthly GROUP BY 1)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since,
       (SELECT count(*) FROM cohorts o WHERE o.cohort_month = c.cohort_month) AS cohort_customers,
       count(DISTINCT customer_id) AS active_customers, sum(order_total) AS revenue
FROM monthly m JOIN cohorts c USING (customer_id) GROUP BY 1, 2
""")

DISCOUNT_BY_PRODUCT_SQL = _with(f"""
, sales AS (
  SELECT row_number() OVER () AS sale, l.product_id, l.quantity, l.unit_price,
         {_instant("o.order_timestamp")} AS ordered_at
  FROM silver_lines l JOIN silver_orders o ON l.order_id = o.order_id
  WHERE l.product_id IS NOT NULL AND l.quantity IS NOT NULL AND l.unit_price IS NOT NULL),
prices AS (
  SELECT product_id, list_price, _ingested_at, {_instant("updated_at")} AS since FROM product_records
  WHERE list_price > 0 AND isfinite(list_price)),
priced AS (
  SELECT * FROM (
    SELECT s.*, p.list_price, row_number() OVER (
      PARTITION BY sale ORDER BY since DESC NULLS LAST, _ingested_at DESC, list_price DESC) AS rn
    FROM sales s LEFT JOIN prices p ON p.product_id = s.product_id AND p.since <= s.ordered_at) WHERE rn = 1)
SELECT product_id, count(*) FILTER (WHERE list_price IS NULL) AS unpriced_lines,
       CAST(sum(quantity) FILTER (WHERE list_price IS NOT NULL) AS BIGINT) AS units,
       sum(quantity * list_price) AS list_revenue,
       sum(quantity * unit_price) FILTER (WHERE list_price IS NOT NULL) AS paid_revenue
FROM priced GROUP BY product_id
""")

DELIVERY_TIMES_SQL = _with(f"""
, delivered AS (SELECT order_id, min({_instant("updated_at")}) AS delivered_at FROM order_records
                WHERE order_status = 'delivered' GROUP BY order_id),
timed AS (
  SELECT CAST(date_trunc('month', make_timestamp(epoch_us({_instant("order_timestamp")}))) AS DATE) AS order_month,
         lower(trim(channel)) AS channel, epoch_us(delivered_at) - epoch_us({_instant("order_timestamp")}) AS took
  FROM silver_orders LEFT JOIN delivered USING (order_id)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY order_month, channel ORDER BY took NULLS LAST) AS place,
         count(took) OVER (PARTITION BY order_month, channel) AS n FROM timed)
SELECT order_month, channel, count(*) AS orders, count(took) AS delivered,
       min(took) FILTER (WHERE 2 * place >= n) / 3600000000 AS median_hours,
       min(took) FILTER (WHERE 10 * place >= 9 * n) / 3600000000 AS p90_hours
FROM ranked GROUP BY order_month, channel
""")

ABANDONED_CARTS_SQL = _with(f"""
, events AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY _ingested_at DESC, _source_file DESC,
                                 session_id DESC NULLS LAST, customer_id DESC NULLS LAST, event_type DESC NULLS LAST,
                                 event_time DESC NULLS LAST, product_id DESC NULLS LAST) AS rn
    FROM clickstream_records WHERE event_id IS NOT NULL) WHERE rn = 1),
moves AS (
  SELECT session_id, product_id, customer_id, event_id, lower(event_type) AS move, {_instant("event_time")} AS left_at
  FROM events WHERE session_id IS NOT NULL AND product_id IS NOT NULL),
last_moves AS (
  SELECT *, row_number() OVER (PARTITION BY session_id, product_id ORDER BY left_at DESC, event_id DESC) AS rn
  FROM moves WHERE left_at IS NOT NULL AND move IN ('add_to_cart', 'remove_from_cart', 'purchase')),
sales AS (
  SELECT o.customer_id, l.product_id, {_instant("o.order_timestamp")} AS ordered_at
  FROM silver_orders o JOIN silver_lines l ON l.order_id = o.order_id)
SELECT c.session_id, c.product_id, c.customer_id, c.left_at, min(s.ordered_at) AS ordered_at
FROM last_moves c LEFT JOIN sales s
  ON s.customer_id = c.customer_id AND s.product_id = c.product_id AND s.ordered_at >= c.left_at
WHERE c.rn = 1 AND c.move = 'add_to_cart' GROUP BY ALL
""")

ERASE_INACTIVE_CUSTOMERS_SQL = """
WITH named AS (
  SELECT upper(trim(customer_id)) AS person, _ingested_at FROM customer_records
  UNION ALL SELECT upper(trim(customer_id)), _ingested_at FROM order_records
  UNION ALL SELECT upper(trim(customer_id)), _ingested_at FROM clickstream_records),
gone AS (SELECT person FROM named WHERE person IS NOT NULL GROUP BY person
         HAVING max(epoch_us(_ingested_at)) < epoch_us(TIMESTAMP '2026-01-01')),
erased AS (
  SELECT order_id FROM order_records WHERE order_id IS NOT NULL AND customer_id IS NOT NULL GROUP BY order_id
  HAVING bool_and(upper(trim(customer_id)) IN (SELECT person FROM gone))),
marked AS (
  SELECT 'customer_records' AS table_name, upper(trim(customer_id)) AS person, NULL AS order_id FROM customer_records
  UNION ALL SELECT 'order_records', upper(trim(customer_id)), order_id FROM order_records
  UNION ALL SELECT 'order_line_records', NULL, order_id FROM order_line_records
  UNION ALL SELECT 'order_item_records', NULL, order_id FROM order_item_records
  UNION ALL SELECT 'clickstream_records', upper(trim(customer_id)), NULL FROM clickstream_records),
judged AS (
  SELECT table_name, coalesce(person IN (SELECT person FROM gone), false)
                     OR coalesce(order_id IN (SELECT order_id FROM erased), false) AS goes FROM marked)
SELECT table_name, count(*) FILTER (WHERE goes) AS rows_erased, count(*) FILTER (WHERE NOT goes) AS rows_left
FROM judged GROUP BY table_name
"""

# Silver orders with sales as of the end of each load date, reckoned anew for every one.
_AS_OF_CTES = f"""
loads AS (
  SELECT DISTINCT CAST(timezone('UTC', _ingested_at) AS DATE) AS as_of_date
  FROM (SELECT _ingested_at FROM order_records UNION ALL SELECT _ingested_at FROM order_line_records)),
orders_then AS (
  SELECT d.as_of_date, o.order_id,
         arg_max(struct_pack(customer_id := customer_id, order_date := {_ORDER_DATE}),
                 (_ingested_at, coalesce(updated_at, ''), _source_file)) AS o
  FROM loads d JOIN order_records o ON CAST(timezone('UTC', o._ingested_at) AS DATE) <= d.as_of_date
  WHERE order_id IS NOT NULL AND customer_id IS NOT NULL GROUP BY 1, 2),
lines_then AS (
  SELECT * FROM (
    SELECT d.as_of_date, l.*, max(_ingested_at) OVER (PARTITION BY d.as_of_date, order_id) AS latest
    FROM loads d JOIN order_line_records l ON CAST(timezone('UTC', l._ingested_at) AS DATE) <= d.as_of_date
    WHERE order_id IS NOT NULL) WHERE _ingested_at = latest),
sales_then AS (
  SELECT as_of_date, order_id, o.customer_id, o.order_date, product_id, quantity, unit_price
  FROM lines_then JOIN orders_then USING (as_of_date, order_id))"""

KPI_HISTORY_SQL = f"""
WITH {_AS_OF_CTES}
SELECT as_of_date, count(DISTINCT order_id) AS total_orders, count(DISTINCT customer_id) AS total_customers,
       sum(quantity * unit_price) AS total_revenue
FROM loads LEFT JOIN sales_then USING (as_of_date) GROUP BY 1
"""

DAILY_SALES_CHANGES_SQL = f"""
WITH {_AS_OF_CTES},
days AS (
  SELECT as_of_date, order_date, count(DISTINCT order_id) AS orders, CAST(sum(quantity) AS BIGINT) AS units,
         sum(quantity * unit_price) AS revenue,
         list_sort(list((order_id, product_id, quantity, unit_price))) AS bag
  FROM sales_then GROUP BY 1, 2),
steps AS (SELECT as_of_date, lag(as_of_date) OVER (ORDER BY as_of_date) AS earlier FROM loads),
later AS (
  SELECT s.as_of_date, d.order_date, d.orders, d.units, d.revenue, d.bag FROM steps s JOIN days d USING (as_of_date)),
earlier AS (SELECT s.as_of_date, d.order_date, d.revenue, d.bag FROM steps s JOIN days d ON d.as_of_date = s.earlier)
SELECT coalesce(l.as_of_date, e.as_of_date) AS as_of_date, coalesce(l.order_date, e.order_date) AS order_date,
       coalesce(l.orders, 0) AS orders, l.units, l.revenue, e.revenue AS previous_revenue
FROM later l FULL JOIN earlier e ON l.as_of_date = e.as_of_date AND l.order_date IS NOT DISTINCT FROM e.order_date
WHERE l.bag IS DISTINCT FROM e.bag
"""

SILVER_ORDER_ITEMS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY order_id, line_number
    ORDER BY revision DESC NULLS LAST, _ingested_at DESC, _source_file DESC, removed DESC NULLS LAST,
             product_id DESC NULLS LAST, quantity DESC NULLS LAST, unit_price DESC NULLS LAST) AS rn
  FROM order_item_records WHERE order_id IS NOT NULL AND line_number IS NOT NULL)
WHERE rn = 1 AND removed IS NOT TRUE
"""
