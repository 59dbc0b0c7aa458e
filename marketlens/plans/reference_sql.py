"""Reference SQL (DuckDB dialect) stating what the batch jobs return.

Each query reads the five raw tables registered as views under their own
names.  The SQL is a second, independent statement of each job's contract;
tests compare the Spark jobs with it.  Jobs whose results are only bounded
(models, approximations) or that write files have no entry.
"""

from __future__ import annotations

# Clean tables: survivors by all raw columns ascending, nulls last.
CLEAN_TABLES_SQL = """
c_customers AS (
  SELECT customer_id, customer_unique_id, customer_zip_code_prefix,
         lower(trim(customer_city)) AS customer_city, upper(trim(customer_state)) AS customer_state
  FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY customer_id NULLS LAST,
          customer_unique_id NULLS LAST, customer_zip_code_prefix NULLS LAST, customer_city NULLS LAST,
          customer_state NULLS LAST) AS rn FROM raw_customers)
  WHERE rn = 1 AND customer_id IS NOT NULL),
c_products AS (
  SELECT product_id,
         CASE WHEN product_category_name IS NULL THEN 'unknown' ELSE lower(trim(product_category_name)) END AS product_category_name,
         product_name_lenght, product_description_lenght, product_photos_qty,
         CASE WHEN product_weight_g > 0 THEN product_weight_g END AS product_weight_g,
         CASE WHEN product_length_cm > 0 THEN product_length_cm END AS product_length_cm,
         CASE WHEN product_height_cm > 0 THEN product_height_cm END AS product_height_cm,
         CASE WHEN product_width_cm > 0 THEN product_width_cm END AS product_width_cm
  FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY product_id NULLS LAST,
          product_category_name NULLS LAST, product_name_lenght NULLS LAST, product_description_lenght NULLS LAST,
          product_photos_qty NULLS LAST, product_weight_g NULLS LAST, product_length_cm NULLS LAST,
          product_height_cm NULLS LAST, product_width_cm NULLS LAST) AS rn FROM raw_products)
  WHERE rn = 1 AND product_id IS NOT NULL),
c_orders AS (
  SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
         order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY order_id NULLS LAST, customer_id NULLS LAST,
          order_status NULLS LAST, order_purchase_timestamp NULLS LAST, order_approved_at NULLS LAST,
          order_delivered_carrier_date NULLS LAST, order_delivered_customer_date NULLS LAST,
          order_estimated_delivery_date NULLS LAST) AS rn FROM raw_orders)
  WHERE rn = 1 AND order_id IS NOT NULL AND customer_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL),
c_items AS (
  SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY order_id NULLS LAST,
          order_item_id NULLS LAST, product_id NULLS LAST, seller_id NULLS LAST, shipping_limit_date NULLS LAST,
          price NULLS LAST, freight_value NULLS LAST) AS rn
        FROM raw_order_items WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND price > 0)
  WHERE rn = 1),
c_payments AS (
  SELECT DISTINCT * FROM raw_order_payments WHERE order_id IS NOT NULL AND payment_value >= 0)"""

# RFM metrics, quintile scores (ties by person id), segments and home location.
RFM_SQL = """
valid AS (
  SELECT c.customer_unique_id, o.order_id, o.order_purchase_timestamp
  FROM c_orders o JOIN c_customers c ON o.customer_id = c.customer_id
  WHERE o.order_status <> 'canceled'),
spend AS (
  SELECT v.customer_unique_id, v.order_id, v.order_purchase_timestamp, p.total AS order_total_spend
  FROM valid v JOIN (SELECT order_id, sum(payment_value) AS total FROM c_payments GROUP BY order_id) p
    ON v.order_id = p.order_id),
metrics AS (
  SELECT customer_unique_id,
         CAST(date_diff('day', max(CAST(order_purchase_timestamp AS DATE)),
              (SELECT max(CAST(order_purchase_timestamp AS DATE)) FROM valid)) AS INTEGER) AS recency,
         count(*) AS frequency, sum(order_total_spend) AS monetary
  FROM spend GROUP BY customer_unique_id HAVING sum(order_total_spend) > 0),
scores AS (
  SELECT *, CAST(6 - ntile(5) OVER (ORDER BY recency, customer_unique_id) AS INTEGER) AS recency_score,
         CAST(ntile(5) OVER (ORDER BY frequency, customer_unique_id) AS INTEGER) AS frequency_score,
         CAST(ntile(5) OVER (ORDER BY monetary, customer_unique_id) AS INTEGER) AS monetary_score
  FROM metrics),
segments AS (
  SELECT *, concat(recency_score, frequency_score, monetary_score) AS RFM_SCORE,
    CASE WHEN recency_score = 5 AND frequency_score IN (4, 5) THEN 'Champions'
         WHEN recency_score IN (3, 4) AND frequency_score IN (4, 5) THEN 'Loyal Customers'
         WHEN recency_score IN (4, 5) AND frequency_score IN (2, 3) THEN 'Potential Loyalists'
         WHEN recency_score IN (1, 2) AND frequency_score IN (3, 4) THEN 'At Risk'
         WHEN recency_score = 5 AND frequency_score = 1 THEN 'New Customers'
         WHEN recency_score IN (1, 2) AND frequency_score IN (1, 2) THEN 'Hibernating'
         ELSE 'Others' END AS Segment
  FROM scores),
home AS (
  SELECT customer_unique_id, customer_city, customer_state
  FROM (SELECT *, row_number() OVER (PARTITION BY customer_unique_id ORDER BY customer_id) AS rn FROM c_customers)
  WHERE rn = 1)"""

# Warehouse tables: price versions, product and customer dimensions, calendar and fact.
STAR_SQL = """
obs AS (
  SELECT DISTINCT i.product_id, CAST(o.order_purchase_timestamp AS DATE) AS d, i.price AS p
  FROM c_items i JOIN c_orders o ON i.order_id = o.order_id),
changes AS (
  SELECT *, lag(p) OVER w AS prev, row_number() OVER w AS rn
  FROM obs WINDOW w AS (PARTITION BY product_id ORDER BY d, p)),
scd AS (
  SELECT product_id, p AS product_price, d AS dw_start_date,
         COALESCE(lead(d) OVER (PARTITION BY product_id ORDER BY d, p) - 1, DATE '9999-12-31') AS dw_end_date
  FROM changes WHERE rn = 1 OR p <> prev),
dim_product AS (
  SELECT row_number() OVER (ORDER BY s.product_id, s.dw_start_date, s.product_price) AS product_key,
         s.product_id, p.product_category_name, p.product_weight_g, p.product_length_cm, p.product_height_cm,
         p.product_width_cm, CAST(s.product_price AS DOUBLE) AS product_price, s.dw_start_date, s.dw_end_date
  FROM scd s LEFT JOIN c_products p ON s.product_id = p.product_id),
dim_customer AS (
  SELECT CAST(row_number() OVER (ORDER BY s.customer_unique_id) AS INTEGER) AS cust_key, s.customer_unique_id,
         h.customer_city, h.customer_state, s.recency, s.frequency, CAST(s.monetary AS DOUBLE) AS monetary,
         s.recency_score, s.frequency_score, s.monetary_score, s.RFM_SCORE, s.Segment
  FROM segments s JOIN home h ON s.customer_unique_id = h.customer_unique_id),
fact_rows AS (
  SELECT i.order_id, i.order_item_id, dc.cust_key, dp.product_key, CAST(o.order_purchase_timestamp AS DATE) AS pd,
         o.order_purchase_timestamp, o.order_status, i.price AS price_dec, i.freight_value AS freight_dec,
         pay.payment_value AS payment_dec, pay.payment_type
  FROM c_items i
  JOIN c_orders o ON i.order_id = o.order_id
  JOIN c_customers c ON o.customer_id = c.customer_id
  JOIN dim_customer dc ON c.customer_unique_id = dc.customer_unique_id
  JOIN dim_product dp ON dp.product_id = i.product_id
   AND CAST(o.order_purchase_timestamp AS DATE) BETWEEN dp.dw_start_date AND dp.dw_end_date
  LEFT JOIN (SELECT order_id, payment_value, payment_type FROM c_payments WHERE payment_sequential = 1) pay
    ON i.order_id = pay.order_id),
fact AS (
  SELECT row_number() OVER (ORDER BY order_id, order_item_id NULLS LAST, payment_dec NULLS LAST,
           payment_type NULLS LAST) AS sales_key,
         order_id, cust_key, product_key, CAST(strftime(pd, '%Y%m%d') AS INTEGER) AS order_purchase_date_key,
         order_status, CAST(price_dec AS DOUBLE) AS price, CAST(freight_dec AS DOUBLE) AS freight_value,
         CAST(payment_dec AS DOUBLE) AS payment_value, payment_type,
         CAST(year(pd) AS INTEGER) AS order_year, CAST(month(pd) AS INTEGER) AS order_month,
         pd, order_purchase_timestamp, price_dec, freight_dec, payment_dec
  FROM fact_rows),
order_revenue AS (
  SELECT order_id, sum(payment_value) AS paid FROM c_payments GROUP BY order_id)"""

# Delivery labels and features.
DELIVERY_SQL = """
labels AS (
  SELECT order_id, CAST(order_delivered_customer_date > order_estimated_delivery_date AS INTEGER) AS is_late
  FROM c_orders WHERE order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL),
totals AS (
  SELECT i.order_id, sum(i.freight_value) AS total_freight, sum(p.product_weight_g) AS total_weight_g
  FROM c_items i LEFT JOIN c_products p ON i.product_id = p.product_id GROUP BY i.order_id),
features AS (
  SELECT o.order_id, c.customer_state,
         COALESCE(t.total_freight, 0) AS total_freight, CAST(COALESCE(t.total_weight_g, 0) AS BIGINT) AS total_weight_g,
         CAST(COALESCE(date_diff('day', CAST(o.order_purchase_timestamp AS DATE), CAST(o.order_approved_at AS DATE)), 0) AS INTEGER) AS approval_delay_days,
         CAST(dayofweek(o.order_purchase_timestamp) + 1 AS INTEGER) AS purchase_day_of_week, l.is_late
  FROM c_orders o JOIN labels l ON o.order_id = l.order_id
  LEFT JOIN c_customers c ON o.customer_id = c.customer_id
  LEFT JOIN totals t ON o.order_id = t.order_id),
classes AS (
  SELECT is_late, count(*) AS rows, min(count(*)) OVER () * 1.0 / count(*) AS keep_fraction
  FROM features GROUP BY is_late)"""

QUERY_SQL = {
    "valid_orders": "SELECT * FROM valid",
    "customer_home_location": "SELECT * FROM home",
    "order_spend": "SELECT * FROM spend",
    "rfm_metrics": "SELECT * FROM metrics",
    "rfm_scores": """SELECT customer_unique_id, recency, frequency, monetary, recency_score, frequency_score,
                            monetary_score, concat(recency_score, frequency_score, monetary_score) AS RFM_SCORE FROM scores""",
    "rfm_segments": "SELECT customer_unique_id, recency_score, frequency_score, monetary_score, RFM_SCORE, Segment FROM segments",
    "segment_counts": "SELECT Segment, count(*) AS customers FROM segments GROUP BY Segment",
    "price_scd2": "SELECT product_id, product_price, dw_start_date, dw_end_date FROM scd",
    "dim_product_build": "SELECT * FROM dim_product",
    "dim_customer_build": "SELECT * FROM dim_customer",
    "dim_date_build": """
      SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, CAST(d AS DATE) AS full_date, CAST(year(d) AS INTEGER) AS year,
             CAST(quarter(d) AS INTEGER) AS quarter, CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day
      FROM (SELECT unnest(generate_series(make_date(min(year(order_purchase_timestamp)), 1, 1),
                                          make_date(max(year(order_purchase_timestamp)), 12, 31), INTERVAL 1 DAY)) AS d
            FROM c_orders)""",
    "fact_sales_build": """
      SELECT sales_key, order_id, cust_key, product_key, order_purchase_date_key, order_status, price, freight_value,
             payment_value, payment_type, order_year, order_month FROM fact""",
    "total_customers": "SELECT count(DISTINCT customer_unique_id) AS total_customers FROM dim_customer",
    "total_orders": "SELECT count(DISTINCT order_id) AS total_orders FROM fact",
    "avg_orders_per_customer": """
      SELECT round(count(DISTINCT order_id) * 1.0 / NULLIF(count(DISTINCT cust_key), 0), 2) AS avg_orders_per_customer FROM fact""",
    "top_states": """
      SELECT customer_state, count(DISTINCT customer_unique_id) AS total_customers FROM dim_customer
      GROUP BY customer_state ORDER BY total_customers DESC, customer_state NULLS LAST LIMIT 5""",
    "quarterly_orders": """
      SELECT concat(year(pd), '-Q', quarter(pd)) AS quarter_year, count(DISTINCT order_id) AS total_orders
      FROM fact GROUP BY 1 ORDER BY 1""",
    "top_categories": """
      SELECT p.product_category_name, count(*) AS total_products_sold
      FROM fact f JOIN dim_product p ON f.product_key = p.product_key WHERE p.product_category_name IS NOT NULL
      GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 5""",
    "busiest_hours": """
      SELECT CAST(hour(order_purchase_timestamp) AS INTEGER) AS purchase_hour, count(DISTINCT order_id) AS total_orders
      FROM fact GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 5""",
    "status_breakdown": """
      SELECT order_status, count(DISTINCT order_id) AS total_orders FROM fact GROUP BY 1 ORDER BY 2 DESC, 1 NULLS LAST""",
    "total_revenue": """
      SELECT (SELECT CAST(sum(paid) AS DOUBLE) FROM order_revenue WHERE order_id IN (SELECT order_id FROM fact)) AS revenue,
             (SELECT CAST(sum(payment_dec) AS DOUBLE) FROM fact) AS fact_payment_sum""",
    "buyer_count": "SELECT count(DISTINCT cust_key) AS buyers FROM fact",
    "avg_product_price": """
      SELECT avg(product_price) AS avg_product_price FROM dim_product WHERE product_key IN (SELECT product_key FROM fact)""",
    "avg_freight": """
      SELECT avg(freight_value) AS avg_freight_per_item,
             CAST(sum(freight_dec) AS DOUBLE) / count(DISTINCT order_id) AS avg_freight_per_order FROM fact""",
    "avg_price_by_category": """
      SELECT product_category_name, avg(product_price) AS avg_product_price, count(*) AS versions
      FROM dim_product WHERE product_key IN (SELECT product_key FROM fact)
      GROUP BY 1 ORDER BY 2 DESC, 1 NULLS LAST""",
    "segment_share": """
      SELECT d.Segment, count(*) AS customers, count(*) * 1.0 / sum(count(*)) OVER () AS share
      FROM (SELECT DISTINCT cust_key FROM fact) f JOIN dim_customer d ON f.cust_key = d.cust_key GROUP BY 1""",
    "quarterly_revenue": """
      SELECT concat(y, '-Q', q) AS quarter_year, y AS year, q AS quarter,
             (SELECT CAST(sum(r.paid) AS DOUBLE) FROM order_revenue r WHERE r.order_id IN
                (SELECT order_id FROM fact f2 WHERE year(f2.pd) = y AND quarter(f2.pd) = q)) AS revenue,
             fact_payment_sum
      FROM (SELECT CAST(year(pd) AS INTEGER) AS y, CAST(quarter(pd) AS INTEGER) AS q,
                   CAST(sum(payment_dec) AS DOUBLE) AS fact_payment_sum FROM fact GROUP BY 1, 2)
      ORDER BY 1""",
    "customers_by_state": """
      SELECT d.customer_state, count(DISTINCT f.cust_key) AS buyers
      FROM fact f JOIN dim_customer d ON f.cust_key = d.cust_key GROUP BY 1 ORDER BY 2 DESC, 1 NULLS LAST""",
    "sliced_dashboard": """
      WITH kept AS (SELECT f.* FROM fact f JOIN dim_customer d ON f.cust_key = d.cust_key
                    WHERE f.order_year IN (2018) AND f.order_month IN (1, 2, 3, 4, 5, 6)
                      AND d.Segment IN ('Champions', 'Loyal Customers', 'Others'))
      SELECT (SELECT CAST(sum(paid) AS DOUBLE) FROM order_revenue WHERE order_id IN (SELECT order_id FROM kept)) AS revenue,
             (SELECT CAST(sum(payment_dec) AS DOUBLE) FROM kept) AS fact_payment_sum,
             (SELECT count(DISTINCT cust_key) FROM kept) AS buyers,
             (SELECT count(DISTINCT order_id) FROM kept) AS orders,
             (SELECT avg(product_price) FROM dim_product WHERE product_key IN (SELECT product_key FROM kept)) AS avg_product_price,
             (SELECT avg(freight_value) FROM kept) AS avg_freight_per_item""",
    "segment_revenue": """
      WITH per_order AS (SELECT DISTINCT f.order_id, d.Segment FROM fact f JOIN dim_customer d ON f.cust_key = d.cust_key),
           rev AS (SELECT p.Segment, CAST(sum(r.paid) AS DOUBLE) AS revenue FROM per_order p JOIN order_revenue r
                   ON p.order_id = r.order_id GROUP BY 1),
           cnt AS (SELECT d.Segment, count(DISTINCT f.cust_key) AS buyers, count(DISTINCT f.order_id) AS orders
                   FROM fact f JOIN dim_customer d ON f.cust_key = d.cust_key GROUP BY 1)
      SELECT c.Segment, c.buyers, c.orders, r.revenue, r.revenue / c.buyers AS revenue_per_buyer
      FROM cnt c LEFT JOIN rev r ON c.Segment = r.Segment""",
    "monthly_revenue_by_state": """
      WITH rows AS (SELECT f.order_year, f.order_month, d.customer_state, f.order_id, f.cust_key
                    FROM fact f JOIN dim_customer d ON f.cust_key = d.cust_key),
           rev AS (SELECT o.order_year, o.order_month, o.customer_state, CAST(sum(r.paid) AS DOUBLE) AS revenue
                   FROM (SELECT DISTINCT order_year, order_month, customer_state, order_id FROM rows) o
                   JOIN order_revenue r ON o.order_id = r.order_id GROUP BY 1, 2, 3),
           cnt AS (SELECT order_year, order_month, customer_state, count(DISTINCT order_id) AS orders,
                          count(DISTINCT cust_key) AS buyers FROM rows GROUP BY 1, 2, 3)
      SELECT c.order_year, c.order_month, c.customer_state, c.orders, c.buyers, r.revenue
      FROM cnt c LEFT JOIN rev r ON c.order_year = r.order_year AND c.order_month = r.order_month
       AND c.customer_state IS NOT DISTINCT FROM r.customer_state""",
    "dashboard_cube": """
      WITH rows AS (SELECT DISTINCT f.order_year, f.order_month, d."Segment", d.customer_state, f.order_id, f.cust_key, r.paid
                    FROM fact f JOIN dim_customer d ON f.cust_key = d.cust_key LEFT JOIN order_revenue r ON f.order_id = r.order_id)
      SELECT concat_ws(',', CASE WHEN grouping(order_year) = 0 THEN 'order_year' END,
                       CASE WHEN grouping(order_month) = 0 THEN 'order_month' END,
                       CASE WHEN grouping("Segment") = 0 THEN 'Segment' END,
                       CASE WHEN grouping(customer_state) = 0 THEN 'customer_state' END) AS sliced_by,
             order_year, order_month, "Segment", customer_state,
             count(DISTINCT cust_key) AS buyers, count(DISTINCT order_id) AS orders, CAST(sum(paid) AS DOUBLE) AS revenue
      FROM rows GROUP BY CUBE (order_year, order_month, "Segment", customer_state)""",
    "category_quarterly_sales": """
      SELECT concat(year(f.pd), '-Q', quarter(f.pd)) AS quarter_year, p.product_category_name,
             count(*) AS items_sold, count(DISTINCT f.order_id) AS orders, CAST(sum(f.price_dec) AS DOUBLE) AS item_revenue
      FROM fact f JOIN dim_product p ON f.product_key = p.product_key GROUP BY 1, 2""",
    "price_change_summary": """
      SELECT product_category_name, count(*) AS products, CAST(sum(v) AS BIGINT) AS versions,
             count(*) FILTER (WHERE v > 1) AS changed_products
      FROM (SELECT product_category_name, product_id, count(*) AS v FROM dim_product GROUP BY 1, 2) GROUP BY 1""",
    "late_label": "SELECT * FROM labels",
    "delivery_features": "SELECT * FROM features",
    "class_balance": "SELECT is_late, rows, CAST(keep_fraction AS DOUBLE) AS keep_fraction FROM classes",
    "balanced_split": """
      SELECT f.order_id, f.is_late,
             CAST('0x' || substr(md5('split:42:' || f.order_id), 1, 8) AS BIGINT) / 4294967296.0 < 0.8 AS in_train
      FROM features f JOIN classes c ON f.is_late = c.is_late
      WHERE CAST('0x' || substr(md5('sample:42:' || f.order_id), 1, 8) AS BIGINT) / 4294967296.0 < c.keep_fraction""",
    "late_rate_by_state": """
      SELECT customer_state, count(*) AS orders, CAST(sum(is_late) AS BIGINT) AS late_orders,
             sum(is_late) * 1.0 / count(*) AS late_rate FROM features GROUP BY 1""",
    "order_payment_reconciliation": """
      WITH sold AS (SELECT order_id, sum(price + COALESCE(freight_value, 0)) AS s FROM c_items GROUP BY 1),
           paid AS (SELECT order_id, sum(payment_value) AS p FROM c_payments GROUP BY 1),
           ids AS (SELECT order_id FROM sold UNION SELECT order_id FROM paid)
      SELECT i.order_id, o.order_status, s.s, p.p, COALESCE(p.p, 0) - COALESCE(s.s, 0)
      FROM ids i LEFT JOIN sold s ON s.order_id = i.order_id LEFT JOIN paid p ON p.order_id = i.order_id
      LEFT JOIN c_orders o ON o.order_id = i.order_id""",
    "fact_sales_coverage": """
      WITH lines AS (
        SELECT i.order_id, i.price, CASE WHEN o.order_id IS NULL THEN 'order_missing'
               WHEN c.customer_id IS NULL THEN 'customer_missing'
               WHEN d.customer_unique_id IS NULL THEN 'person_not_scored' ELSE 'in_fact' END AS outcome
        FROM c_items i LEFT JOIN c_orders o ON i.order_id = o.order_id
        LEFT JOIN c_customers c ON o.customer_id = c.customer_id
        LEFT JOIN dim_customer d ON c.customer_unique_id = d.customer_unique_id)
      SELECT v.outcome, count(l.order_id), count(DISTINCT l.order_id), COALESCE(sum(l.price), 0)
      FROM (VALUES ('order_missing'), ('customer_missing'), ('person_not_scored'), ('in_fact')) v(outcome)
      LEFT JOIN lines l ON l.outcome = v.outcome GROUP BY 1""",
    "products_bought_together": """
      WITH baskets AS (SELECT DISTINCT order_id, product_id FROM c_items),
           sold AS (SELECT product_id, count(*) AS n FROM baskets GROUP BY 1)
      SELECT t.a, t.b, t.n, a.n, b.n, t.n * (SELECT count(DISTINCT order_id) FROM c_items) / (a.n * b.n)
      FROM (SELECT x.product_id AS a, y.product_id AS b, count(*) AS n
            FROM baskets x JOIN baskets y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY 1, 2) t
      JOIN sold a ON a.product_id = t.a JOIN sold b ON b.product_id = t.b""",
    "segment_migration": """
      WITH days AS (SELECT *, CAST(order_purchase_timestamp AS DATE) AS d,
                           concat(year(order_purchase_timestamp), '-Q', quarter(order_purchase_timestamp)) AS q FROM valid),
           ends AS (SELECT q, max(d) AS anchor, row_number() OVER (ORDER BY q) AS nr FROM days GROUP BY q),
           m AS (SELECT e.q, e.nr, s.customer_unique_id AS person, count(*) AS f,
                        date_diff('day', max(CAST(s.order_purchase_timestamp AS DATE)), e.anchor) AS r
                 FROM ends e JOIN spend s ON CAST(s.order_purchase_timestamp AS DATE) <= e.anchor
                 GROUP BY e.q, e.nr, e.anchor, s.customer_unique_id HAVING sum(s.order_total_spend) > 0),
           t AS (SELECT q, nr, person, 6 - ntile(5) OVER (PARTITION BY q ORDER BY r, person) AS r,
                        ntile(5) OVER (PARTITION BY q ORDER BY f, person) AS f FROM m),
           g AS (SELECT q, nr, person, CASE WHEN r = 5 AND f >= 4 THEN 'Champions' WHEN r IN (3, 4) AND f >= 4 THEN 'Loyal Customers'
                        WHEN r >= 4 AND f IN (2, 3) THEN 'Potential Loyalists' WHEN r <= 2 AND f IN (3, 4) THEN 'At Risk'
                        WHEN r = 5 AND f = 1 THEN 'New Customers' WHEN r <= 2 AND f <= 2 THEN 'Hibernating'
                        ELSE 'Others' END AS segment FROM t WHERE person IS NOT NULL)
      SELECT b.q, a.segment, b.segment, count(*) FROM g b LEFT JOIN g a ON a.person = b.person AND a.nr = b.nr - 1
      GROUP BY 1, 2, 3""",
}


def reference_sql() -> dict[str, str]:
    """Complete DuckDB statements, one per query with a fixed result."""
    ctes = ",".join([CLEAN_TABLES_SQL, RFM_SQL, STAR_SQL, DELIVERY_SQL])
    out = {}
    for name, body in QUERY_SQL.items():
        body = body.strip()
        if body.upper().startswith("WITH "):
            out[name] = f"WITH {ctes},\n{body[5:]}"
        else:
            out[name] = f"WITH {ctes}\n{body}"
    return out
