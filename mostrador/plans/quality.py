"""Request-log parsing, the data-quality audit and document exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.operators import audit, reports
from mostrador.sources import requests
from mostrador.sources.tables import read_table, write_table

AUDITED = ("categories", "products", "shop_users", "shop_orders", "order_items", "payments")


def parse_api_requests_job(spark: SparkSession, location: str) -> DataFrame:
    return requests.parse_api_requests(read_table(spark, location, "api_requests"))


def write_parsed_requests(spark: SparkSession, location: str, out: str) -> None:
    """Quarantine malformed and unknown-route requests, and write one typed view per route."""
    parsed = requests.parse_requests(read_table(spark, location, "api_requests"))
    write_table(parsed.filter(F.col("reason").isNotNull()).select("seq", "route", "body", "reason"), out, "request_quarantine")
    for route in requests.ROUTES:
        view = requests.route_view(parsed, route)
        fields = [c for c in view.columns if c.startswith("f_")]
        write_table(view.select("seq", "ts", "user_id", "target_id", *[F.to_json(c).alias(c[2:]) for c in fields]), out, f"requests_{route}")


def audit_constraints_job(spark: SparkSession, location: str) -> DataFrame:
    return audit.audit_constraints({name: read_table(spark, location, name) for name in AUDITED})


def write_audit(spark: SparkSession, location: str, out: str) -> None:
    write_table(audit_constraints_job(spark, location), out, "constraint_violations")


def admin_order_documents(spark: SparkSession, location: str) -> DataFrame:
    """Staff order documents: one per (order, payment), with payment, items and user_info objects."""
    return reports.order_documents(
        read_table(spark, location, "shop_orders"), read_table(spark, location, "order_items"),
        read_table(spark, location, "products"), read_table(spark, location, "payments"),
        read_table(spark, location, "shop_users"),
    )


# Times keep their microseconds.
_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
_JSON = {"ignoreNullFields": "false", "timestampFormat": _MICROS, "timestampNTZFormat": _MICROS}


def order_document_rows(spark: SparkSession, location: str) -> DataFrame:
    """id, payment_id and doc: each staff order document as JSON text, NULL fields kept."""
    docs = admin_order_documents(spark, location)
    doc = F.to_json(F.struct(*[F.col(c) for c in docs.columns]), _JSON)
    return docs.select("id", "payment_id", doc.alias("doc"))


def export_order_documents_job(spark: SparkSession, location: str) -> DataFrame:
    return order_document_rows(spark, location)


def write_order_documents(spark: SparkSession, location: str, out: str) -> DataFrame:
    """Write the staff order documents as JSON lines under ``out``; returns the written rows."""
    rows = order_document_rows(spark, location)
    rows.select("doc").write.mode("overwrite").text(out)
    return rows


_OBJECT = "CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END"

PARSE_API_REQUESTS_SQL = f"""
SELECT seq, ts, route, user_id, target_id,
       coalesce({_OBJECT}, false) AS parsed,
       CASE WHEN coalesce({_OBJECT}, false) THEN list_sort(json_keys(body)) END AS fields,
       CASE WHEN NOT coalesce({_OBJECT}, false) THEN 'malformed_body'
            WHEN route IS NULL OR route NOT IN ({", ".join(f"'{r}'" for r in requests.ROUTES)}) THEN 'unknown_route'
       END AS reason
FROM api_requests
"""


def _audit_sql() -> str:
    parts = [
        f"SELECT '{t}', 'pk_duplicate', 'id', CAST(id AS VARCHAR) FROM {t} GROUP BY id HAVING count(*) > 1"
        for t in AUDITED
    ]
    parts += [
        f"SELECT '{t}', 'not_null', '{c}', CAST(id AS VARCHAR) FROM {t} WHERE {c} IS NULL"
        for t, cols in audit.NOT_NULL.items() for c in cols
    ]
    parts.append(
        "SELECT 'shop_users', 'unique_email', 'email', CAST(id AS VARCHAR) FROM shop_users "
        "WHERE email IN (SELECT email FROM shop_users GROUP BY email HAVING count(*) > 1)"
    )
    parts += [
        f"SELECT '{t}', 'too_long', '{c}', CAST(id AS VARCHAR) FROM {t} WHERE length({c}) > {n}"
        for (t, c), n in audit.MAX_LENGTH.items()
    ]
    parts += [
        f"SELECT '{t}', 'fk_missing', '{c}', CAST(id AS VARCHAR) FROM {t} "
        f"WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT id FROM {target} WHERE id IS NOT NULL)"
        for (t, c), target in audit.REFERENCES.items()
    ]
    body = "\nUNION\n".join(parts)
    return f"SELECT col0 AS table_name, col1 AS rule, col2 AS \"column\", col3 AS row_key FROM ({body}) v(col0, col1, col2, col3)"


AUDIT_CONSTRAINTS_SQL = _audit_sql()


def order_documents_job(spark: SparkSession, location: str) -> DataFrame:
    """Customer order documents: one per (order, payment) with a payment object and item list."""
    return reports.order_documents(
        read_table(spark, location, "shop_orders"), read_table(spark, location, "order_items"),
        read_table(spark, location, "products"), read_table(spark, location, "payments"),
    )


def admin_order_documents_job(spark: SparkSession, location: str) -> DataFrame:
    """Staff order documents: the customer document plus a user_info object."""
    return admin_order_documents(spark, location)
