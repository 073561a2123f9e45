"""Request-log parsing, the audit and document exports."""

from __future__ import annotations

import json

import pytest

from mostrador.plans import quality as plans
from mostrador.sources import requests
from tests.helpers import assert_same_rows


@pytest.mark.parametrize("which", ["mid", "odd"])
@pytest.mark.parametrize(
    "job,sql",
    [(plans.parse_api_requests_job, plans.PARSE_API_REQUESTS_SQL), (plans.audit_constraints_job, plans.AUDIT_CONSTRAINTS_SQL)],
    ids=["parse", "audit"],
)
def test_matches_sql(spark, sf_mid, odd_dir, which, job, sql):
    loc = sf_mid if which == "mid" else odd_dir
    assert_same_rows(job(spark, loc), sql, loc)


def test_strict_object_bodies(spark):
    # Made-up request bodies, some deliberately broken.
    bodies = ['{"a":1}', '{"a":1} x', '{"a":', "[1,2]", '"s"', "3", None, ' {"b": null} ', "{}",
              '{"a":1} {"b":2}', '{"a":1}}', '{"a":1} ,{}', '{"b":0,"a":1,"a":[2]}', '{"a":1,"a":2} x', '{"a":1,"a":2},{}', "{'a':1,'a':2}",
              '{"a":1,"x":{"b":1,"b":2}}', '{"a":1}, "end of body"', '{"a":[{"b":1,"b":2}],"a":3}']
    df = spark.createDataFrame(
        [(i, None, "signup", None, None, b) for i, b in enumerate(bodies)],
        "seq bigint, ts timestamp_ntz, route string, user_id bigint, target_id bigint, body string",
    )
    got = {r.seq: (r.parsed, r.fields) for r in requests.parse_api_requests(df).collect()}
    assert got == {
        0: (True, ["a"]), 1: (False, None), 2: (False, None), 3: (False, None), 4: (False, None),
        5: (False, None), 6: (False, None), 7: (True, ["b"]), 8: (True, []),
        9: (False, None), 10: (False, None), 11: (False, None), 12: (True, ["a", "b"]), 13: (False, None),
        14: (False, None), 15: (False, None),
        16: (True, ["a", "x"]), 17: (False, None), 18: (True, ["a"]),
    }


def test_documents_keep_nulls_and_round_trip(spark, sf_mid):
    rows = plans.export_order_documents_job(spark, sf_mid).collect()
    docs = plans.admin_order_documents(spark, sf_mid)
    keys = set(docs.columns)
    for r in rows[:300]:
        doc = json.loads(r.doc)
        assert set(doc) == keys and doc["id"] == r.id and doc["payment_id"] == r.payment_id
        assert isinstance(doc["items"], list)
        assert set(doc["payment"]) >= {"id", "status", "amount"}
        assert set(doc["user_info"]) == {"id", "name", "email", "phone"}


def test_audit_names_every_rule_a_row_breaks(spark):
    """Rows made up for the test."""
    from mostrador.operators.audit import audit_constraints

    make = lambda rows, schema: spark.createDataFrame(rows, schema)
    tables = {
        "categories": make([(1, "c" * 101), (2, None)], "id bigint, name string"),
        "products": make([(1, None, None, 9), (2, "p", 1, None)], "id bigint, name string, price int, category_id bigint"),
        "shop_users": make([(1, None, "e" * 101, "r" * 21), (2, "n", "e" * 101, None), (2, "n", None, "r")], "id bigint, name string, email string, role string"),
        "shop_orders": make([(1, 1, "s" * 20)], "id bigint, user_id bigint, status string"),
        "order_items": make([(1, None, 7, None, 1)], "id bigint, quantity int, order_id bigint, product_id bigint, unit_price int"),
        "payments": make([(1, None, "m" * 21, "s" * 21, 1)], "id bigint, amount int, method string, status string, order_id bigint"),
    }
    assert sorted(tuple(r) for r in audit_constraints(tables).collect()) == sorted([
        ("categories", "too_long", "name", "1"), ("categories", "not_null", "name", "2"),
        ("products", "not_null", "name", "1"), ("products", "not_null", "price", "1"), ("products", "fk_missing", "category_id", "1"),
        ("shop_users", "not_null", "name", "1"), ("shop_users", "too_long", "email", "1"), ("shop_users", "too_long", "role", "1"),
        ("shop_users", "too_long", "email", "2"), ("shop_users", "not_null", "email", "2"), ("shop_users", "pk_duplicate", "id", "2"),
        ("shop_users", "unique_email", "email", "1"), ("shop_users", "unique_email", "email", "2"),
        ("order_items", "not_null", "quantity", "1"), ("order_items", "fk_missing", "order_id", "1"),
        ("payments", "not_null", "amount", "1"), ("payments", "too_long", "method", "1"), ("payments", "too_long", "status", "1"),
    ])
