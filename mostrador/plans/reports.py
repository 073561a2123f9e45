"""Report jobs over the stored tables under a location.

Each ``*_job(spark, location)`` reads what it needs and returns the report as
a DataFrame; the ``*_SQL`` constants state the same reports in plain SQL over
tables registered under their names, as an independent statement of what the
jobs compute.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mostrador.operators import catalog, customers, reports
from mostrador.sources.tables import read_table


def order_history_job(spark: SparkSession, location: str) -> DataFrame:
    return reports.order_history(
        read_table(spark, location, "shop_orders"),
        read_table(spark, location, "order_items"),
        read_table(spark, location, "payments"),
    )


def open_orders_job(spark: SparkSession, location: str) -> DataFrame:
    return reports.open_orders(
        read_table(spark, location, "shop_orders"),
        read_table(spark, location, "order_items"),
        read_table(spark, location, "payments"),
    )


def all_orders_job(spark: SparkSession, location: str) -> DataFrame:
    return reports.all_orders(
        read_table(spark, location, "shop_orders"),
        read_table(spark, location, "order_items"),
        read_table(spark, location, "payments"),
        read_table(spark, location, "shop_users"),
    )


def order_ledger_job(spark: SparkSession, location: str) -> DataFrame:
    return reports.order_ledger(
        read_table(spark, location, "shop_orders"),
        read_table(spark, location, "shop_users"),
        read_table(spark, location, "payments"),
    )


def order_dossiers_job(spark: SparkSession, location: str) -> DataFrame:
    return reports.order_dossiers(
        read_table(spark, location, "shop_orders"),
        read_table(spark, location, "shop_users"),
        read_table(spark, location, "payments"),
        read_table(spark, location, "order_items"),
        read_table(spark, location, "products"),
    )


def first_payment_job(spark: SparkSession, location: str) -> DataFrame:
    return reports.first_payment(read_table(spark, location, "payments"))


def paginate_order_history_job(spark: SparkSession, location: str, page: object = None, limit: object = None) -> DataFrame:
    rows = order_history_job(spark, location)
    return reports.paginate_per_key(rows, reports.normalise_page(page, limit)).select(
        "user_id", "id", "payment_id", "status", "total", "created_at", "items_count",
        "payment_local_status", "position",
    )


def paginate_all_orders_job(spark: SparkSession, location: str, page: object = None, limit: object = None) -> DataFrame:
    rows = reports._order_payment_rows(
        read_table(spark, location, "shop_orders"),
        read_table(spark, location, "order_items"),
        read_table(spark, location, "payments"),
    )
    rows = reports._with_buyer(rows, read_table(spark, location, "shop_users"), "name").select("id", "payment_id", "user_id", "status", "total", "created_at", "user_name", "items_count")
    return reports.paginate_global(rows, reports.newest_first(), reports.normalise_page(page, limit))


def storefront_catalog_job(spark: SparkSession, location: str) -> DataFrame:
    return catalog.storefront_catalog(read_table(spark, location, "products"), read_table(spark, location, "categories"))


def admin_catalog_job(spark: SparkSession, location: str) -> DataFrame:
    return catalog.admin_catalog(read_table(spark, location, "products"), read_table(spark, location, "categories"))


def list_categories_job(spark: SparkSession, location: str) -> DataFrame:
    return catalog.list_categories(read_table(spark, location, "categories"))


def user_directory_job(spark: SparkSession, location: str) -> DataFrame:
    return customers.user_directory(read_table(spark, location, "shop_users"))


def user_profiles_job(spark: SparkSession, location: str) -> DataFrame:
    return customers.user_profiles(read_table(spark, location, "shop_users"))


_ORDER_PAYMENT_ROWS_SQL = """
  SELECT o.*, CAST(COALESCE(i.items_count, 0) AS BIGINT) AS items_count,
         p.id AS payment_id, p.method AS payment_method, p.status AS payment_local_status,
         p.provider_id, p.provider_reference, p.provider_status, p.provider_status_detail,
         p.amount AS payment_amount
  FROM shop_orders o
  LEFT JOIN (SELECT order_id, SUM(quantity) AS items_count FROM order_items GROUP BY order_id) i
         ON i.order_id = o.id
  LEFT JOIN payments p ON p.order_id = o.id
"""

ORDER_HISTORY_SQL = f"""
WITH r AS ({_ORDER_PAYMENT_ROWS_SQL})
SELECT user_id, id, status, payment_status, channel, currency, subtotal, discount, shipping_cost, tax,
       total, created_at, updated_at, items_count, payment_id, payment_method, payment_local_status,
       provider_id, provider_reference, provider_status, provider_status_detail, payment_amount,
       CAST(ROW_NUMBER() OVER (PARTITION BY user_id
            ORDER BY created_at DESC NULLS LAST, id DESC, payment_id ASC NULLS FIRST) AS BIGINT) AS position
FROM r WHERE user_id IS NOT NULL
"""

OPEN_ORDERS_SQL = f"""
WITH r AS ({_ORDER_PAYMENT_ROWS_SQL})
SELECT user_id, id, status, payment_status, channel, total, created_at, items_count, payment_id,
       payment_local_status, provider_status,
       CAST(ROW_NUMBER() OVER (PARTITION BY user_id
            ORDER BY created_at DESC NULLS LAST, id DESC, payment_id ASC NULLS FIRST) AS BIGINT) AS position
FROM r WHERE user_id IS NOT NULL AND status IS NOT NULL AND status NOT IN ('delivered', 'cancelled')
"""

ALL_ORDERS_SQL = f"""
WITH r AS ({_ORDER_PAYMENT_ROWS_SQL})
SELECT r.id, r.user_id, r.status, r.payment_status, r.channel, r.total, r.created_at,
       u.name AS user_name, u.email AS user_email, u.phone AS user_phone, r.payment_id, r.payment_method,
       r.payment_local_status, r.payment_amount, r.items_count,
       CAST(ROW_NUMBER() OVER (ORDER BY r.created_at DESC NULLS LAST, r.id DESC, r.payment_id ASC NULLS FIRST)
            AS BIGINT) AS position
FROM r LEFT JOIN shop_users u ON u.id = r.user_id
"""

ORDER_LEDGER_SQL = """
SELECT o.id, o.user_id, u.name AS user_name, u.email AS user_email, o.status, o.payment_status, o.channel,
       o.currency, o.subtotal, o.discount, o.shipping_cost, o.tax, o.total, o.created_at, o.updated_at,
       p.id AS payment_id, p.method AS payment_method, p.status AS payment_record_status, p.provider_id,
       p.provider_reference, p.provider_status, p.provider_status_detail, p.amount AS payment_amount,
       CAST(ROW_NUMBER() OVER (ORDER BY o.created_at DESC NULLS LAST, o.id DESC, p.id ASC NULLS FIRST)
            AS BIGINT) AS position
FROM shop_orders o
LEFT JOIN payments p ON p.order_id = o.id
LEFT JOIN shop_users u ON u.id = o.user_id
"""

FIRST_PAYMENT_SQL = """
SELECT order_id, id AS payment_id, status, method, provider_id
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY id) AS rn
      FROM payments WHERE order_id IS NOT NULL) WHERE rn = 1
"""

PAGINATE_ORDER_HISTORY_SQL = f"""
SELECT user_id, id, payment_id, status, total, created_at, items_count, payment_local_status, position
FROM ({ORDER_HISTORY_SQL}) WHERE position BETWEEN 1 AND 20
"""

PAGINATE_ALL_ORDERS_SQL = f"""
SELECT id, payment_id, user_id, status, total, created_at, user_name, items_count, position
FROM ({ALL_ORDERS_SQL}) WHERE position BETWEEN 1 AND 20
"""

STOREFRONT_CATALOG_SQL = """
SELECT p.id, p.name, p.description, p.image_url AS imageUrl, p.price, p.original_price AS originalPrice,
       p.discount_percentage AS discount, p.rating, p.review_count AS reviewCount, p.stock, p.brand, p.tags,
       p.unit, p.weight_grams AS weightGrams, p.discount_expiration AS discountExpiration, c.name AS category,
       CAST(ROW_NUMBER() OVER (ORDER BY p.name COLLATE "binary", p.id) AS BIGINT) AS position
FROM products p LEFT JOIN categories c ON c.id = p.category_id
WHERE p.visible
"""

ADMIN_CATALOG_SQL = """
SELECT p.*, c.name AS category_name,
       CAST(ROW_NUMBER() OVER (ORDER BY p.name COLLATE "binary", p.id) AS BIGINT) AS position
FROM products p LEFT JOIN categories c ON c.id = p.category_id
"""

LIST_CATEGORIES_SQL = "SELECT id, name FROM categories"

USER_DIRECTORY_SQL = """
SELECT id, name, email, role, CAST(ROW_NUMBER() OVER (ORDER BY id) AS BIGINT) AS position FROM shop_users
"""

USER_PROFILES_SQL = """
SELECT id, name, email, role, created_at, phone, document_number, address, city, postal_code, country,
       verificado, google_id, avatar_url
FROM shop_users
"""
