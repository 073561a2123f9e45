"""Order reports: customer order lists, the staff ledger and order documents.

Every report aggregates order lines per order *before* joining, so the joins
do not fan out, and all joins share the order id as key, letting Spark keep a
single hash partitioning of orders, line totals and payments.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mostrador.functions.ordering import global_position, position_in_group

CLOSED_STATUSES = ("delivered", "cancelled")
DEFAULT_PAGE_SIZE = 20
MAX_PAGE_SIZE = 50


def newest_first(order_id: str = "id", payment_id: str = "payment_id") -> list[Column]:
    """Order-list sort: newest order first, then higher order id, then payment id (NULL first)."""
    return [
        F.col("created_at").desc_nulls_last(),
        F.col(order_id).desc_nulls_last(),
        F.col(payment_id).asc_nulls_first(),
    ]


def items_per_order(items: DataFrame) -> DataFrame:
    """order_id and items_count, the sum of line quantities (lines without product count)."""
    return items.groupBy("order_id").agg(F.sum("quantity").cast("bigint").alias("items_count"))


def first_payment(payments: DataFrame) -> DataFrame:
    """Each order's first payment, the one with the lowest id, which all payment updates touch.

    A plain grouped minimum: it combines map-side, so no order's payments are
    ever gathered in one place.
    """
    first = (
        payments.filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.min(F.struct("id", "status", "method", "provider_id")).alias("p"))
    )
    return first.select(
        "order_id",
        F.col("p.id").alias("payment_id"),
        F.col("p.status").alias("status"),
        F.col("p.method").alias("method"),
        F.col("p.provider_id").alias("provider_id"),
    )


def _order_payment_rows(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """One row per (order, payment), an order without payments giving one row of NULL payment columns."""
    pays = payments.filter(F.col("order_id").isNotNull()).select(
        F.col("order_id").alias("__pay_order"),
        F.col("id").alias("payment_id"),
        F.col("method").alias("payment_method"),
        F.col("status").alias("payment_local_status"),
        "provider_id",
        "provider_reference",
        "provider_status",
        "provider_status_detail",
        F.col("amount").alias("payment_amount"),
    )
    counts = items_per_order(items).withColumnRenamed("order_id", "__item_order")
    return (
        orders.join(counts, orders["id"] == counts["__item_order"], "left")
        .join(pays, orders["id"] == pays["__pay_order"], "left")
        .withColumn("items_count", F.coalesce("items_count", F.lit(0).cast("bigint")))
        .drop("__item_order", "__pay_order")
    )


def order_history(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Every user's order list, newest first, one row per (order, payment)."""
    rows = _order_payment_rows(orders.filter(F.col("user_id").isNotNull()), items, payments)
    rows = rows.select(
        "user_id", "id", "status", "payment_status", "channel", "currency", "subtotal", "discount",
        "shipping_cost", "tax", "total", "created_at", "updated_at", "items_count", "payment_id",
        "payment_method", "payment_local_status", "provider_id", "provider_reference", "provider_status",
        "provider_status_detail", "payment_amount",
    )
    # Days from the newest back; orders without a time come last.
    day = F.coalesce(-F.unix_date(F.col("created_at").cast("date")), F.lit(2**31 - 1))
    return position_in_group(rows, "user_id", day, newest_first())


def open_orders(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """The tracking list: order history without delivered, cancelled or status-less orders."""
    kept = orders.filter(F.col("status").isNotNull() & ~F.col("status").isin(*CLOSED_STATUSES))
    return order_history(kept, items, payments).select(
        "user_id", "id", "status", "payment_status", "channel", "total", "created_at", "items_count",
        "payment_id", "payment_local_status", "provider_status", "position",
    )


def _with_buyer(rows: DataFrame, users: DataFrame, *fields: str) -> DataFrame:
    buyer = users.select(F.col("id").alias("__uid"), *[F.col(f).alias(f"user_{f}") for f in fields])
    return rows.join(buyer, rows["user_id"] == buyer["__uid"], "left").drop("__uid")


def all_orders(orders: DataFrame, items: DataFrame, payments: DataFrame, users: DataFrame) -> DataFrame:
    """The staff order list over every order, with the buyer's name, email and phone."""
    rows = _with_buyer(_order_payment_rows(orders, items, payments), users, "name", "email", "phone")
    rows = rows.select(
        "id", "user_id", "status", "payment_status", "channel", "total", "created_at", "user_name",
        "user_email", "user_phone", "payment_id", "payment_method", "payment_local_status",
        "payment_amount", "items_count",
    )
    return global_position(rows, newest_first())


def order_ledger(orders: DataFrame, users: DataFrame, payments: DataFrame) -> DataFrame:
    """The flat staff ledger: orders with buyer and payment record, no item counts."""
    pays = payments.filter(F.col("order_id").isNotNull()).select(
        F.col("order_id").alias("__pay_order"),
        F.col("id").alias("payment_id"),
        F.col("method").alias("payment_method"),
        F.col("status").alias("payment_record_status"),
        "provider_id", "provider_reference", "provider_status", "provider_status_detail",
        F.col("amount").alias("payment_amount"),
    )
    rows = orders.join(pays, orders["id"] == pays["__pay_order"], "left")
    rows = _with_buyer(rows, users, "name", "email").select(
        "id", "user_id", "user_name", "user_email", "status", "payment_status", "channel", "currency",
        "subtotal", "discount", "shipping_cost", "tax", "total", "created_at", "updated_at", "payment_id",
        "payment_method", "payment_record_status", "provider_id", "provider_reference", "provider_status",
        "provider_status_detail", "payment_amount",
    )
    return global_position(rows, newest_first())


def _lines_by_order(items: DataFrame, products: DataFrame) -> DataFrame:
    """order_id and ``items``: every line with the product's current name and image.

    Lines are ordered by product id (NULL last) then line id; an order's lines
    form one document, so they are collected per order.
    """
    prods = products.select(
        F.col("id").alias("__pid"), F.col("name").alias("product_name"), F.col("image_url")
    )
    lines = items.join(prods, items["product_id"] == prods["__pid"], "left")
    entry = F.struct(
        F.col("product_id").isNull().alias("k0"),
        F.col("product_id").alias("k1"),
        F.col("id").alias("k2"),
        F.struct(
            F.col("id"), F.col("product_id"), F.col("quantity"), F.col("unit_price"),
            F.col("product_name"), F.col("image_url"),
        ).alias("line"),
    )
    return lines.groupBy("order_id").agg(
        F.transform(F.array_sort(F.collect_list(entry)), lambda e: e["line"]).alias("items")
    )


def order_dossiers(
    orders: DataFrame, users: DataFrame, payments: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Staff dossier per order: order columns, first payment flat, and every line."""
    first = (
        payments.filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.min(F.struct("id", "method", "status", "provider_id", "provider_status", "provider_payload")).alias("p"))
        .select(
            F.col("order_id").alias("__pay_order"),
            F.col("p.id").alias("payment_id"),
            F.col("p.method").alias("payment_method"),
            F.col("p.status").alias("payment_record_status"),
            F.col("p.provider_id").alias("provider_id"),
            F.col("p.provider_status").alias("provider_status"),
            F.col("p.provider_payload").alias("provider_payload"),
        )
    )
    lines = _lines_by_order(items, products).withColumnRenamed("order_id", "__line_order")
    rows = (
        orders.join(first, orders["id"] == first["__pay_order"], "left")
        .join(lines, orders["id"] == lines["__line_order"], "left")
    )
    rows = _with_buyer(rows, users, "name", "email")
    empty = F.array().cast(lines.schema["items"].dataType)
    return rows.select(
        "id", "user_id", "status", "payment_status", "total", "notes", "user_name", "user_email",
        "payment_id", "payment_method", "payment_record_status", "provider_id", "provider_status",
        "provider_payload", F.coalesce("items", empty).alias("items"),
    )


_PAYMENT_FIELDS = (
    "id", "order_id", "amount", "method", "status", "created_at", "provider_id", "provider_reference",
    "provider_status", "provider_status_detail",
)


def order_documents(
    orders: DataFrame, items: DataFrame, products: DataFrame, payments: DataFrame, users: DataFrame | None = None
) -> DataFrame:
    """Nested order documents: one per (order, payment), with ``payment`` and ``items[]``.

    ``items`` lists lines that name a product, by line id, with the product's
    name; no lines give ``[]`` and no payment gives a ``payment`` object of
    NULLs.  With ``users``, a ``user_info`` object (name, email, phone) is added
    as the staff view shows it.
    """
    prods = products.select(F.col("id").alias("__pid"), F.col("name").alias("__pname"))
    lines = items.filter(F.col("product_id").isNotNull()).join(prods, F.col("product_id") == F.col("__pid"), "left")
    entry = F.struct(
        F.col("id").alias("k"),
        F.struct(
            F.col("product_id"), F.col("__pname").alias("name"), F.col("quantity"), F.col("unit_price")
        ).alias("line"),
    )
    per_order = lines.groupBy(F.col("order_id").alias("__line_order")).agg(
        F.transform(F.array_sort(F.collect_list(entry)), lambda e: e["line"]).alias("items")
    )
    pays = payments.filter(F.col("order_id").isNotNull()).select(
        F.col("order_id").alias("__pay_order"),
        F.col("id").alias("payment_id"),
        F.struct(*[F.col(c) for c in _PAYMENT_FIELDS]).alias("payment"),
    )
    rows = (
        orders.join(per_order, orders["id"] == per_order["__line_order"], "left")
        .join(pays, orders["id"] == pays["__pay_order"], "left")
    )
    empty = F.array().cast(per_order.schema["items"].dataType)
    payment_type = pays.schema["payment"].dataType
    null_payment = F.struct(*[F.lit(None).cast(f.dataType).alias(f.name) for f in payment_type.fields])
    cols = [
        "id", "user_id", "status", "payment_status", "channel", "currency", "subtotal", "discount",
        "shipping_cost", "tax", "total", "shipping_address", "billing_info", "notes", "created_at",
        "updated_at", "payment_id",
        F.coalesce("payment", null_payment).alias("payment"),
        F.coalesce("items", empty).alias("items"),
    ]
    if users is not None:
        info = users.select(
            F.col("id").alias("__uid"),
            F.struct(F.col("id"), F.col("name"), F.col("email"), F.col("phone")).alias("__info"),
        )
        rows = rows.join(info, rows["user_id"] == info["__uid"], "left")
        null_info = F.struct(*[F.lit(None).cast(f.dataType).alias(f.name) for f in info.schema["__info"].dataType.fields])
        cols.append(F.coalesce("__info", null_info).alias("user_info"))
    return rows.select(*cols)


@dataclass(frozen=True)
class Page:
    """A page request normalised as the order lists do it."""

    page: int
    limit: int

    @property
    def offset(self) -> int:
        return (self.page - 1) * self.limit


def normalise_page(page: object = None, limit: object = None) -> Page:
    """Page below 1 or not an integer becomes 1; limit is clamped to 1..50, default 20."""

    def as_int(x: object) -> int | None:
        if isinstance(x, bool) or x is None:
            return None
        text = str(x).strip()
        whole = re.fullmatch(r"([+-]?[0-9]+)(\.0+)?", text)
        return int(whole[1]) if whole else None

    p = as_int(page)
    n = as_int(limit)
    return Page(page=p if p is not None and p >= 1 else 1, limit=min(max(n if n is not None else DEFAULT_PAGE_SIZE, 1), MAX_PAGE_SIZE))


def paginate_per_key(rows: DataFrame, page: Page, position: str = "position") -> DataFrame:
    """Keep rows whose per-key ``position`` falls on the page."""
    return rows.filter((F.col(position) > page.offset) & (F.col(position) <= page.offset + page.limit))


def paginate_global(rows: DataFrame, order: list[Column], page: Page, position: str = "position") -> DataFrame:
    """One page of ``rows`` in ``order``, with the global position of each row.

    Positions come from a distributed sort, so a far page costs no more than
    the first and a page past the end is empty.
    """
    ranked = global_position(rows, order, position)
    return ranked.filter(F.col(position).between(page.offset + 1, page.offset + page.limit))
