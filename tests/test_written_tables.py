"""What whole jobs write, read back."""

from __future__ import annotations

import json

from mostrador.plans import payments, quality
from mostrador.sources.tables import read_table


def test_settled_tables_agree_with_each_other(spark, sf_small, tmp_path):
    out = str(tmp_path)
    payments.write_settlement(spark, sf_small, out)
    changes = {r.product_id: r for r in spark.read.parquet(f"{out}/stock_changes.parquet").collect()}
    stored = {r.id: r.stock for r in read_table(spark, sf_small, "products").collect()}
    settled = {r.id: r.stock for r in read_table(spark, out, "products").collect()}
    assert changes and settled == {p: changes[p].stock_after if p in changes else s for p, s in stored.items()}
    pending = {r.id for r in read_table(spark, sf_small, "shop_orders").where("status = 'pending_payment'").collect()}
    orders = {r.id: r for r in read_table(spark, out, "shop_orders").collect()}
    done = {o for o in pending if orders[o].status != "pending_payment"}
    assert done and {(orders[o].status, orders[o].payment_status) for o in done} <= {("preparing", "approved"), ("manual_review", "approved")}
    buyers = {orders[o].user_id for o in done if orders[o].status == "preparing"}
    assert not buyers & {r.user_id for r in spark.read.parquet(f"{out}/carts.parquet").collect()}


def test_written_order_documents_keep_their_times(spark, sf_small, tmp_path):
    quality.write_order_documents(spark, sf_small, str(tmp_path))
    folder = next(p for p in tmp_path.rglob("part-*")).parent
    docs = [json.loads(line) for (line,) in spark.read.text(str(folder)).collect()]
    times = {r.id: r.created_at for r in read_table(spark, sf_small, "shop_orders").collect()}
    assert docs
    for doc in docs[:200]:
        at = times[doc["id"]]
        assert (at.isoformat(timespec="microseconds") if at else None) == (doc["created_at"] or "").rstrip("Z").replace(" ", "T") or (at is None and doc["created_at"] is None)
