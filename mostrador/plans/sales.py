"""Sales, purchasing and ledger reports over the tables under a location, with the same reports in SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.operators import payments, sales
from mostrador.plans import checkout
from mostrador.sources.tables import read_table, read_tables, write_table


def product_sales_job(spark: SparkSession, location: str) -> DataFrame:
    return sales.product_sales(*read_tables(spark, location, "shop_orders", "order_items", "products", "categories"))


def restock_list_job(spark: SparkSession, location: str) -> DataFrame:
    return sales.restock_list(*read_tables(spark, location, "shop_orders", "order_items", "products"))


def stock_movements_job(spark: SparkSession, location: str) -> DataFrame:
    """Movements of the allocation of stock to pending orders."""
    orders, items, products = read_tables(spark, location, "shop_orders", "order_items", "products")
    allocation, _ = payments.allocate_stock(orders, items, products)
    return sales.stock_movements(allocation, payments.order_lines_for_stock(items, products), products)


def bought_together_job(spark: SparkSession, location: str) -> DataFrame:
    return sales.bought_together(*read_tables(spark, location, "shop_orders", "order_items", "products"))


def customer_retention_job(spark: SparkSession, location: str) -> DataFrame:
    return sales.customer_retention(*read_tables(spark, location, "shop_orders", "order_items"))


def cart_conversion_job(spark: SparkSession, location: str) -> DataFrame:
    done = checkout.run(spark, location)
    return sales.cart_conversion(done.versions, done.judged, read_table(spark, location, "products"))


def demand_forecast_job(spark: SparkSession, location: str) -> DataFrame:
    return sales.demand_forecast(*read_tables(spark, location, "shop_orders", "order_items", "products"))


def audit_provider_payments_job(spark: SparkSession, location: str) -> DataFrame:
    return sales.audit_provider_payments(*read_tables(spark, location, "provider_payments", "shop_orders", "payments"))


def write_provider_audit(spark: SparkSession, location: str, out: str) -> None:
    """Write the findings, and the provider payments whose reference names no order."""
    write_table(audit_provider_payments_job(spark, location), out, "provider_audit")
    unnamed = sales.current_provider_payments(read_table(spark, location, "provider_payments")).filter(F.col("order_id").isNull())
    write_table(unnamed.select("id", "external_reference", "status"), out, "unnamed_provider_payments")


PRODUCT_SALES_SQL = """
SELECT CAST(date_trunc('month', o.created_at) AS DATE) AS month, i.product_id, any_value(p.name) AS product_name,
       any_value(c.name) AS category_name, CAST(sum(i.quantity) AS BIGINT) AS units, count(DISTINCT o.id) AS orders,
       count(DISTINCT o.user_id) AS buyers, CAST(sum(i.quantity * i.unit_price) AS DECIMAL(31, 2)) AS revenue
FROM order_items i JOIN shop_orders o ON o.id = i.order_id AND o.payment_status IN ('approved', 'paid')
LEFT JOIN products p ON p.id = i.product_id LEFT JOIN categories c ON c.id = p.category_id
GROUP BY 1, 2
"""

RESTOCK_LIST_SQL = """
SELECT i.product_id, any_value(p.name) AS product_name, count(DISTINCT o.id) AS held_orders,
       CAST(sum(i.quantity) AS BIGINT) AS units_owed, coalesce(any_value(p.stock), 0) AS stock,
       greatest(CAST(sum(i.quantity) AS BIGINT) - coalesce(any_value(p.stock), 0), 0) AS units_missing, min(o.created_at) AS waiting_since
FROM order_items i JOIN shop_orders o ON o.id = i.order_id AND o.status = 'manual_review' AND o.payment_status = 'approved'
JOIN products p ON p.id = i.product_id
GROUP BY 1
"""

BOUGHT_TOGETHER_SQL = """
WITH l AS (
  SELECT DISTINCT i.order_id, i.product_id FROM order_items i
  JOIN shop_orders o ON o.id = i.order_id AND o.payment_status IN ('approved', 'paid') JOIN products p ON p.id = i.product_id
), n AS (SELECT product_id, count(*) AS orders FROM l GROUP BY 1),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together
  FROM l a JOIN l b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2
)
SELECT product_a, product_b, orders_together, a.orders AS orders_a, b.orders AS orders_b,
       orders_together * (SELECT CAST(count(DISTINCT order_id) AS DOUBLE) FROM l) / (a.orders * b.orders) AS lift
FROM pairs JOIN n a ON a.product_id = product_a JOIN n b ON b.product_id = product_b
"""

CUSTOMER_RETENTION_SQL = """
WITH o AS (
  SELECT id, user_id, CAST(date_trunc('month', created_at) AS DATE) AS month,
         CAST(date_trunc('month', min(created_at) OVER (PARTITION BY user_id)) AS DATE) AS cohort
  FROM shop_orders WHERE payment_status IN ('approved', 'paid') AND user_id IS NOT NULL AND created_at IS NOT NULL
), c AS (SELECT cohort, count(DISTINCT user_id) AS customers FROM o GROUP BY 1),
m AS (SELECT cohort, customers, CAST(unnest(generate_series(cohort, (SELECT max(month) FROM o), INTERVAL 1 MONTH)) AS DATE) AS month FROM c),
s AS (SELECT order_id, sum(quantity * unit_price) AS revenue FROM order_items GROUP BY 1)
SELECT m.cohort, m.month, CAST(date_diff('month', m.cohort, m.month) AS INT) AS months_since, any_value(customers) AS customers,
       count(DISTINCT user_id) AS active, count(o.id) AS orders, CAST(coalesce(sum(revenue), 0) AS DECIMAL(31, 2)) AS revenue,
       count(DISTINCT user_id) / any_value(customers) AS retention
FROM m LEFT JOIN o ON o.cohort = m.cohort AND o.month = m.month LEFT JOIN s ON s.order_id = o.id
GROUP BY 1, 2
"""

AUDIT_PROVIDER_PAYMENTS_SQL = r"""
WITH v AS (
  SELECT id, arg_max(struct_pack(r := external_reference, s := status, p := payload), valid_from) AS v FROM provider_payments GROUP BY 1
), named AS (
  SELECT v.s AS status, trim(v.r, E' \t\n\r') AS ref,
         CASE WHEN json_valid(v.p) AND json_type(v.p, '$.transaction_amount') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
              THEN round(CAST(json_extract_string(v.p, '$.transaction_amount') AS DECIMAL(28, 10)), 2) END AS amount
  FROM v
), paid AS (
  SELECT CAST(CAST(ref AS DECIMAL(38, 10)) AS BIGINT) AS order_id, count(*) FILTER (status = 'approved') AS paid_count,
         CAST(coalesce(sum(amount) FILTER (status = 'approved'), 0) AS DECIMAL(20, 2)) AS paid_amount
  FROM named WHERE regexp_full_match(ref, '[0-9]+(\.0*)?') AND CAST(ref AS DECIMAL(38, 10)) > 0 GROUP BY 1
), taken AS (
  SELECT order_id, count(*) AS n, sum(amount) AS amount FROM payments WHERE status = 'approved' AND method = 'mercadopago' GROUP BY 1
)
SELECT order_id, paid_count, paid_amount, coalesce(n, 0) AS recorded_count, CAST(coalesce(amount, 0) AS DECIMAL(20, 2)) AS recorded_amount,
       CASE WHEN order_id NOT IN (SELECT id FROM shop_orders) THEN 'unknown_order' WHEN paid_count > 1 THEN 'paid_twice'
            WHEN paid_count = 1 AND coalesce(n, 0) = 0 THEN 'paid_not_recorded' WHEN paid_count = 0 AND n > 0 THEN 'recorded_not_paid'
            WHEN paid_amount <> coalesce(amount, 0) THEN 'amount_differs' ELSE 'ok' END AS finding
FROM paid LEFT JOIN taken USING (order_id)
"""
