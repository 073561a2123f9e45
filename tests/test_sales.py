"""Sales, purchasing and ledger reports against SQL, and stock movements against a sequential allocation."""

from __future__ import annotations

import pytest

from mostrador.plans import sales as plans
from tests import models
from tests.helpers import assert_same_rows

REPORTS = {
    "product_sales": (plans.product_sales_job, plans.PRODUCT_SALES_SQL),
    "restock_list": (plans.restock_list_job, plans.RESTOCK_LIST_SQL),
    "bought_together": (plans.bought_together_job, plans.BOUGHT_TOGETHER_SQL),
    "customer_retention": (plans.customer_retention_job, plans.CUSTOMER_RETENTION_SQL),
    "audit_provider_payments": (plans.audit_provider_payments_job, plans.AUDIT_PROVIDER_PAYMENTS_SQL),
}


@pytest.mark.parametrize("which", ["mid", "odd"])
@pytest.mark.parametrize("name", REPORTS)
def test_matches_sql(spark, sf_mid, odd_dir, name, which):
    loc = sf_mid if which == "mid" else odd_dir
    job, sql = REPORTS[name]
    assert_same_rows(job(spark, loc), sql, loc)


def test_movements_follow_the_sequential_allocation(spark, sf_mid):
    result, left, ids = models.allocate_pending_orders(sf_mid)
    stock, lines = models.stock_lines(sf_mid)
    want, number = set(), {}
    for rank, order in enumerate(ids, 1):
        taken = {}
        for product, q in lines[order] if result[order][0] else []:
            taken[product] = taken.get(product, 0) + q
        for product, q in taken.items():
            number[product] = number.get(product, 0) + 1
            want.add((product, number[product], order, rank, q, stock[product], stock[product] - q))
            stock[product] -= q
    assert stock == left
    assert {tuple(r) for r in plans.stock_movements_job(spark, sf_mid).collect()} == want


def test_every_difference_between_the_ledgers_is_named(spark):
    """Orders 1 to 6 and their payments are made up for the test."""
    from decimal import Decimal as D

    from mostrador.operators.sales import audit_provider_payments

    paid = lambda i, order, amount, status="approved": (f"p{i}", str(order), status, f'{{"transaction_amount":{amount}}}', None)
    provider = [paid(1, 1, 5), paid(2, 2, 5), paid(3, 2, 5), paid(4, 3, 5), paid(5, 4, 5, "rejected"), paid(6, 5, "5.005"), paid(7, 9, 5), paid(8, 6, '"5"')]
    provider = spark.createDataFrame(provider, "id string, external_reference string, status string, payload string, valid_from timestamp_ntz").fillna("x")
    provider = provider.selectExpr("* except (valid_from)", "timestamp_ntz'2025-01-01' as valid_from")
    orders = spark.createDataFrame([(i,) for i in range(1, 7)], "id bigint")
    stored = [(i, D(5), "approved", "mercadopago") for i in (1, 2, 4, 5, 6)] + [(3, D(5), "approved", "manual")]
    got = audit_provider_payments(provider, orders, spark.createDataFrame(stored, "order_id bigint, amount decimal(10,2), status string, method string"))
    assert {r.order_id: r.finding for r in got.collect()} == {
        1: "ok", 2: "paid_twice", 3: "paid_not_recorded", 4: "recorded_not_paid", 5: "amount_differs", 6: "amount_differs", 9: "unknown_order",
    }
