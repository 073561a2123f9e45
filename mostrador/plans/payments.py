"""Payment webhook and stock jobs over the tables under a location."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mostrador.operators import baskets, payments
from mostrador.sources import notifications as notes
from mostrador.sources.tables import read_table, write_table


def _fields(spark: SparkSession, location: str) -> DataFrame:
    return notes.notification_fields(notes.read_raw(spark, location))


def read_notifications_job(spark: SparkSession, location: str) -> DataFrame:
    return notes.read_notifications(notes.read_raw(spark, location))


def verify_notifications_job(spark: SparkSession, location: str) -> DataFrame:
    return payments.verify_notifications(_fields(spark, location)).select("seq", "authentic", "reason")


def _extracted(spark: SparkSession, location: str) -> DataFrame:
    return payments.extract_payment_events(payments.verify_notifications(_fields(spark, location)))


def extract_payment_events_job(spark: SparkSession, location: str) -> DataFrame:
    return _extracted(spark, location).select("seq", "received_at", "topic", "payment_id", "outcome")


def _resolved(spark: SparkSession, location: str) -> DataFrame:
    return payments.resolve_events(
        _extracted(spark, location),
        read_table(spark, location, "provider_payments"),
        read_table(spark, location, "shop_orders"),
        read_table(spark, location, "payments"),
    )


def resolve_events_job(spark: SparkSession, location: str) -> DataFrame:
    return _resolved(spark, location).select(
        "seq", "payment_id", "provider_status", "provider_status_detail", "provider_payload", "order_id",
        "local_payment_id", "reason",
    )


def flag_replays_job(spark: SparkSession, location: str) -> DataFrame:
    return payments.flag_replays(
        _resolved(spark, location), read_table(spark, location, "shop_orders"), read_table(spark, location, "payments")
    )


def map_provider_status_job(spark: SparkSession, location: str) -> DataFrame:
    return payments.map_provider_status(_resolved(spark, location))


def allocate_stock_job(spark: SparkSession, location: str) -> DataFrame:
    alloc, _ = payments.allocate_stock(
        read_table(spark, location, "shop_orders"), read_table(spark, location, "order_items"),
        read_table(spark, location, "products"),
    )
    return alloc


def settle_approvals_job(spark: SparkSession, location: str) -> DataFrame:
    """Stock changes of the allocation; the settled tables come from :func:`settle_tables`."""
    return settle_tables(spark, location)["stock_changes"]


def settle_tables(spark: SparkSession, location: str) -> dict[str, DataFrame]:
    """Apply allocation outcomes: stock, carts, orders and payments with merged metadata."""
    orders = read_table(spark, location, "shop_orders")
    items = read_table(spark, location, "order_items")
    products = read_table(spark, location, "products")
    pays = read_table(spark, location, "payments")
    alloc, _ = payments.allocate_stock(orders, items, products)
    cart, _ = baskets.replay_carts(read_table(spark, location, "cart_commands"), products)
    return payments.settle_approvals(alloc, orders, items, products, pays, cart)


def write_settlement(spark: SparkSession, location: str, out: str) -> None:
    """Whole stock job: write the stock changes and the settled products, carts, orders and payments."""
    settled = settle_tables(spark, location)
    for name, table in (("stock_changes", "stock_changes"), ("products", "products"), ("carts", "carts"),
                        ("orders", "shop_orders"), ("payments", "payments")):
        write_table(settled[name], out, table)


def reconciliation(spark: SparkSession, location: str) -> payments.Reconciliation:
    return payments.reconcile(
        _fields(spark, location),
        read_table(spark, location, "provider_payments"),
        read_table(spark, location, "shop_orders"),
        read_table(spark, location, "payments"),
        read_table(spark, location, "order_items"),
        read_table(spark, location, "products"),
    )


def reconcile_payments_job(spark: SparkSession, location: str) -> DataFrame:
    return reconciliation(spark, location).outcomes


def write_reconciliation(spark: SparkSession, location: str, out: str) -> None:
    """Whole payment job: write outcomes and the final orders, payments, products and carts."""
    rec = reconciliation(spark, location)
    cart, _ = baskets.replay_carts(read_table(spark, location, "cart_commands"), read_table(spark, location, "products"))
    write_table(rec.outcomes, out, "payment_outcomes")
    write_table(rec.orders, out, "shop_orders")
    write_table(rec.payments, out, "payments")
    write_table(rec.products, out, "products")
    write_table(cart.join(rec.cleared_users, "user_id", "left_anti"), out, "carts")
