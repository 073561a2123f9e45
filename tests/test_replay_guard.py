"""The replay guard on small made-up order histories."""

from __future__ import annotations

import datetime

from mostrador.operators import payments

T = datetime.datetime(2025, 1, 1)


def _effects(spark, events, honor=False):
    orders = spark.createDataFrame(
        [(1, "preparing", "approved")], "id bigint, status string, payment_status string"
    )
    pays = spark.createDataFrame([(10, 1, "pay-A", "approved")], "id bigint, order_id bigint, provider_id string, status string")
    resolved = spark.createDataFrame(
        [(seq, T, 1, pid, 10, status, None, None, None) for seq, pid, status in events],
        "seq bigint, received_at timestamp_ntz, order_id bigint, payment_id string, local_payment_id bigint, "
        "provider_status string, provider_status_detail string, provider_payload string, reason string",
    )
    rows = payments.event_effects(resolved, orders, pays, honor_reversals=honor).collect()
    return {r.seq: r.skipped for r in rows}


def test_replays_and_reversals_of_an_applied_payment_are_skipped(spark):
    got = _effects(spark, [(1, "pay-A", "approved"), (2, "pay-A", "refunded"), (3, "pay-B", "pending"), (4, "pay-B", "pending")])
    assert got == {1: True, 2: True, 3: False, 4: False}


def test_honoring_reversals_lets_a_refund_through(spark):
    got = _effects(spark, [(1, "pay-A", "refunded"), (2, "pay-A", "approved"), (3, "pay-A", "approved")], honor=True)
    # The refund unlocks the order, so the next approval applies and locks it again.
    assert got == {1: False, 2: False, 3: True}


def test_unmapped_event_moves_the_lock_to_its_payment(spark):
    got = _effects(spark, [(1, "pay-B", "authorized"), (2, "pay-B", "approved"), (3, "pay-A", "approved")])
    assert got == {1: False, 2: True, 3: False}


def test_small_blocks_give_the_same_skips(spark, monkeypatch):
    events = [(1, "pay-A", "approved"), (2, "pay-A", "refunded"), (3, "pay-B", "authorized"), (4, "pay-B", "approved"),
              (5, "pay-B", "pending"), (6, "pay-C", "pending"), (7, "pay-C", "approved"), (8, "pay-C", "approved")]
    whole = _effects(spark, events)
    monkeypatch.setattr(payments, "ORDER_LOG_BLOCK", 2)
    assert _effects(spark, events) == whole
