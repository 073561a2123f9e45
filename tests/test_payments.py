"""Webhook verification, allocation and reconciliation against sequential models."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from mostrador.operators import payments
from mostrador.plans import payments as plans
from mostrador.sources.tables import read_table
from tests import models

SECRET = b"shop-webhook-secret-2f9c"


@pytest.fixture(params=["mid", "odd"])
def location(request, sf_mid, odd_dir):
    return sf_mid if request.param == "mid" else odd_dir


def test_hmac_matches_known_digest(spark):
    # The documented example signature for key "test-secret".
    df = spark.createDataFrame([("id:123;request-id:req-1;ts:1700000000;",)], "m string")
    inner, outer = payments._hmac_pads(b"test-secret")
    got = df.select(
        payments.hmac_sha256_hex(F.col("m"), F.lit(bytearray(inner)), F.lit(bytearray(outer))).alias("h")
    ).first().h
    assert got == "b9bc62ee030e2d22213a992a99cb9d7540222a726dddc32efc3c7681f9de42b0"


def test_secret_stays_out_of_plans(spark, sf_mid):
    df = plans.verify_notifications_job(spark, sf_mid)
    inner, outer = payments._hmac_pads(SECRET)
    plan = df._jdf.queryExecution().toString()
    assert inner.hex() not in plan.lower() and outer.hex() not in plan.lower()
    assert "shop-webhook-secret" not in plan


def test_verification_matches_model(spark, location):
    expected = {n["seq"]: models.verify(n, SECRET) for n in models.notification_rows(location)}
    got = {r.seq: r.reason for r in plans.verify_notifications_job(spark, location).collect()}
    assert got == expected


def test_allocation_matches_sequential_rule(spark, location):
    expected, final_stock, order = models.allocate_pending_orders(location)
    rows = plans.allocate_stock_job(spark, location).collect()
    got = {r.order_id: (r.accepted, r.short_product_id) for r in rows}
    assert got == expected
    assert [r.order_id for r in sorted(rows, key=lambda r: r.rank)] == order
    changes = {r.product_id: r.stock_after for r in plans.settle_approvals_job(spark, location).collect()}
    stored = {r.id: r.stock or 0 for r in read_table(spark, location, "products").collect()}
    assert changes == {pid: left for pid, left in final_stock.items() if left != stored[pid]}


def test_reconciliation_matches_sequential_handler(spark, location):
    expected, final_stock = models.reconcile_sequential(location, SECRET)
    rec = plans.reconciliation(spark, location)
    got = {r.seq: (r.outcome, r.order_id, r.order_status, r.order_payment_status) for r in rec.outcomes.collect()}
    assert set(got) == set(expected)
    wrong = {s: (got[s], expected[s]) for s in expected if got[s] != expected[s]}
    assert not wrong, list(wrong.items())[:5]
    stock = {r.id: r.stock for r in rec.products.collect()}
    for pid, value in final_stock.items():
        assert (stock[pid] if stock[pid] is not None else 0) == value


def test_stock_never_negative_after_allocation(spark, sf_mid):
    rec = plans.reconciliation(spark, sf_mid)
    assert rec.products.filter(F.col("stock") < 0).count() == 0


def test_small_blocks_match_sequential_handler(spark, sf_mid, monkeypatch):
    # Tiny blocks make each order's events span many blocks of the running aggregates.
    monkeypatch.setattr(payments, "ORDER_LOG_BLOCK", 3)
    test_reconciliation_matches_sequential_handler(spark, sf_mid)
