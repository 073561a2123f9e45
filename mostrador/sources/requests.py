"""The API request log: strict body parsing, quarantine, and typed per-route views.

Each request's JSON body is parsed once into a VARIANT.  A body that is
missing, truncated, invalid or not a single JSON object is quarantined as
``malformed_body``; a parsed body on a route the shop does not know is
``unknown_route``.  The per-route views read each route's fields with their
JSON kinds, so a rule can tell an absent field from a JSON null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mostrador.functions import jsonbody as J
from mostrador.functions.lineage import cut_lineage

ROUTES = (
    "signup", "resend_verification", "verify_email", "update_profile", "set_role", "google_login",
    "google_sync", "contact_quote", "product_create", "product_update",
)

# Fields each route reads from its body.
ROUTE_FIELDS = {
    "signup": ("id", "name", "email", "token_id", "token"),
    "resend_verification": ("id", "email", "token"),
    "verify_email": ("token",),
    "update_profile": ("name", "phone", "document_number", "address", "city", "postal_code", "country"),
    "set_role": ("role",),
    "google_login": ("email", "given_name", "family_name", "picture", "sub"),
    "google_sync": ("email", "given_name", "family_name", "picture", "sub"),
    "contact_quote": ("email", "productIds", "quantity"),
    "product_create": (
        "id", "name", "description", "image_url", "price", "original_price", "stock", "category_id", "brand",
        "tags", "unit", "visible", "discount_expiration", "weight_grams", "dimensions", "organic", "senasa",
        "rendimiento",
    ),
    "product_update": (
        "name", "description", "image_url", "price", "original_price", "stock", "category_id", "brand", "tags",
        "unit", "visible", "discount_expiration", "weight_grams", "dimensions", "organic", "senasa", "rendimiento",
    ),
}


def parse_requests(log: DataFrame) -> DataFrame:
    """The log with ``body_v`` (the body as a VARIANT object, or NULL), ``parsed``,
    ``fields`` (sorted top-level keys) and ``reason``."""
    J.keep_last_of_repeated_keys(log.sparkSession)
    v = J.parse_object(F.col("body"))
    rows = log.withColumn("body_v", v)
    parsed = F.col("body_v").isNotNull()
    return rows.select(
        "seq", "ts", "route", "user_id", "target_id", "body", "body_v",
        parsed.alias("parsed"),
        F.when(parsed, J.object_keys(F.col("body_v"))).alias("fields"),
        F.when(~parsed, "malformed_body").when(~F.col("route").isin(*ROUTES) | F.col("route").isNull(), "unknown_route").alias("reason"),
    )


def parse_once(log: DataFrame, *routes: str) -> DataFrame:
    """The parsed requests of ``routes`` (every route if none is named), materialised for jobs that take several views of them."""
    return cut_lineage(parse_requests(log.filter(F.col("route").isin(*routes)) if routes else log).drop("body", "fields"))


def parse_api_requests(log: DataFrame) -> DataFrame:
    """One row per request: parsed, fields and quarantine reason; other columns as logged."""
    return parse_requests(log).select("seq", "ts", "route", "user_id", "target_id", "parsed", "fields", "reason")


def route_view(parsed: DataFrame, route: str) -> DataFrame:
    """Parsed requests of ``route`` with one VARIANT column per field the route reads.

    Field columns are named ``f_<field>``: SQL NULL when absent, a VARIANT
    (possibly JSON null) when present.
    """
    rows = parsed.filter((F.col("route") == route) & F.col("parsed"))
    return rows.select(
        "seq", "ts", "route", "user_id", "target_id", "body_v",
        *[J.field(F.col("body_v"), f).alias(f"f_{f}") for f in ROUTE_FIELDS[route]],
    )
