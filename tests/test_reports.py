"""Order reports, catalog reads and user lists against their SQL statements."""

from __future__ import annotations

import pytest

from mostrador.operators.reports import normalise_page
from mostrador.plans import reports as plans
from tests.helpers import assert_same_rows

CASES = [
    (plans.order_history_job, plans.ORDER_HISTORY_SQL),
    (plans.open_orders_job, plans.OPEN_ORDERS_SQL),
    (plans.all_orders_job, plans.ALL_ORDERS_SQL),
    (plans.order_ledger_job, plans.ORDER_LEDGER_SQL),
    (plans.first_payment_job, plans.FIRST_PAYMENT_SQL),
    (plans.paginate_order_history_job, plans.PAGINATE_ORDER_HISTORY_SQL),
    (plans.paginate_all_orders_job, plans.PAGINATE_ALL_ORDERS_SQL),
    (plans.storefront_catalog_job, plans.STOREFRONT_CATALOG_SQL),
    (plans.admin_catalog_job, plans.ADMIN_CATALOG_SQL),
    (plans.list_categories_job, plans.LIST_CATEGORIES_SQL),
    (plans.user_directory_job, plans.USER_DIRECTORY_SQL),
    (plans.user_profiles_job, plans.USER_PROFILES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_mid, job, sql):
    assert_same_rows(job(spark, sf_mid), sql, sf_mid)


def test_page_normalisation():
    assert normalise_page(0, 500) == normalise_page(1, 50)
    assert normalise_page(None, None).limit == 20
    assert normalise_page("abc", "x").page == 1
    assert normalise_page(3, 0).limit == 1
    assert normalise_page(2, 10).offset == 10


def test_dossier_lines_and_empty_orders(spark, sf_mid):
    df = plans.order_dossiers_job(spark, sf_mid)
    rows = {r["id"]: r for r in df.collect()}
    import duckdb, os
    con = duckdb.connect()
    n_orders = con.execute(f"select count(*) from '{os.path.join(sf_mid, 'shop_orders.parquet')}'").fetchone()[0]
    assert len(rows) == n_orders
    lines = con.execute(
        f"select order_id, count(*) from '{os.path.join(sf_mid, 'order_items.parquet')}' group by 1"
    ).fetchall()
    counts = dict(lines)
    for oid, r in rows.items():
        assert len(r["items"]) == counts.get(oid, 0)
        pids = [(e["product_id"] is None, e["product_id"] or 0, e["id"]) for e in r["items"]]
        assert pids == sorted(pids)
