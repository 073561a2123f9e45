"""Cart conversion, wishlist alerts and demand forecasts against one-command-at-a-time models."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from mostrador.operators import sales
from mostrador.plans import sales as plans
from mostrador.sources.tables import read_tables
from tests import models


def stays(loc):
    """[product, user, first seq, end or None] of every stay in a cart."""
    ids = {int(i) for i in models.table(loc, "products")["id"]}
    there, done = {}, []
    for r in models.table(loc, "cart_commands").drop_duplicates("seq").sort_values("seq").itertuples():
        product, q = models.none(r.product_id), models.none(r.quantity)
        line = (r.user_id, product)
        if r.op == "add" and product in ids and q is not None and q > 0:
            there.setdefault(line, [product, r.user_id, r.seq, None])
        leaving = [k for k in there if k[0] == r.user_id] if r.op == "clear" else [line] * (r.op == "remove" or r.op == "set" and q == 0)
        for k in leaving:
            if k in there:
                done.append([*there.pop(k)[:3], r.seq])
    return done + list(there.values())


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_conversion_equals_a_replay(spark, which, request):
    loc = request.getfixturevalue(which)
    ordered = defaultdict(list)
    reasons = models.checkouts_sequential(loc)
    for r in models.table(loc, "order_requests").itertuples():
        if r.seq in reasons and reasons[r.seq][-1] is None:
            ordered[r.user_id].append(r.seq)
    want = defaultdict(lambda: [set(), 0, 0, 0, 0])
    for product, user, begin, end in stays(loc):
        row = want[product]
        row[0].add(user)
        row[1] += 1
        row[2 if any(begin < s and (end is None or s < end) for s in ordered[user]) else 4 if end is None else 3] += 1
    got = plans.cart_conversion_job(spark, loc).collect()
    assert {r.product_id: [r.users, r.stays, r.ordered, r.dropped, r.open] for r in got} == {k: [len(v[0]), *v[1:]] for k, v in want.items()}
    assert len(got) == len(want) and all(r.conversion == r.ordered / r.stays for r in got)


def test_forecasts_beat_or_near_the_plain_mean(spark, sf_mid):
    orders, items, products = read_tables(spark, sf_mid, "shop_orders", "order_items", "products")
    got = sales.demand_forecast(orders, items, products).collect()
    assert len(got) == 6 * products.count() == len({(r.product_id, r.month) for r in got})
    paid = models.table(sf_mid, "shop_orders")
    paid = paid[paid.payment_status.isin(["approved", "paid"]) & paid.created_at.notna()]
    month = (paid.created_at.dt.year * 12 + paid.created_at.dt.month - 1).rename("month")
    lines = models.table(sf_mid, "order_items").merge(paid.assign(month=month), left_on="order_id", right_on="id")
    units = lines.groupby(["product_id", "month"]).quantity.sum().to_dict()
    now, first = month.max(), month.min()
    ours = plain = 0.0
    for r in got:
        m = r.month.year * 12 + r.month.month - 1
        assert r.backtest == (m < now) and r.forecast >= 0 and now - 3 <= m <= now + 2
        assert r.units == (units.get((r.product_id, m), 0) if r.backtest else None)
        if r.backtest:
            mean = sum(units.get((r.product_id, k), 0) for k in range(first, now - 3)) / (now - 3 - first)
            ours, plain = ours + (r.forecast - r.units) ** 2, plain + (mean - r.units) ** 2
    assert ours <= 1.1 * plain
    # What was sold in the tested months does not change their forecasts.
    tested = [int(i) for i in paid[month >= now - 3].id]
    doubled = items.withColumn("quantity", F.when(F.col("order_id").isin(tested), F.col("quantity") * 2).otherwise(F.col("quantity")))
    again = sales.demand_forecast(orders, doubled, products).where("backtest").collect()
    assert {(r.product_id, r.month, r.forecast) for r in again} == {(r.product_id, r.month, r.forecast) for r in got if r.backtest}


def test_no_paid_orders_no_forecast(spark, sf_small):
    orders, items, products = read_tables(spark, sf_small, "shop_orders", "order_items", "products")
    none = sales.demand_forecast(orders.limit(0), items, products)
    assert none.count() == 0 and none.dtypes == sales.demand_forecast(orders, items, products).dtypes
