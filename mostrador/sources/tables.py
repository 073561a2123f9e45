"""Declared schemas of the shop's tables and logs, and typed scans and writes.

Every table is read with its declared schema, so the Parquet scan prunes
columns and receives pushed-down filters, and a column missing from an older
file comes back as NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)

SHIPPING_ADDRESS = T.StructType(
    [T.StructField(n, T.StringType()) for n in ("name", "phone", "address", "city", "postal_code", "country")]
)
BILLING_INFO = T.StructType([T.StructField(n, T.StringType()) for n in ("name", "email", "document_number")])

# Stored snapshots and logs, by table name, in Spark DDL.
SCHEMAS: dict[str, str] = {
    "categories": "id bigint, name string",
    "products": (
        "id bigint, name string, description string, image_url string, price decimal(10,2), stock int, "
        "category_id bigint, created_at timestamp_ntz, original_price decimal(10,2), discount_percentage int, "
        "discount_expiration timestamp_ntz, visible boolean, brand string, tags array<string>, unit string, "
        "weight_grams int, dimensions string, organic boolean, senasa string, rendimiento string, rating double, "
        "review_count int, updated_at timestamp_ntz"
    ),
    "shop_users": (
        "id bigint, name string, email string, role string, created_at timestamp_ntz, status string, "
        "verificado boolean, phone string, document_number string, address string, city string, "
        "postal_code string, country string, google_id string, avatar_url string, updated_at timestamp_ntz"
    ),
    "shop_orders": (
        "id bigint, user_id bigint, status string, created_at timestamp_ntz, payment_status string, "
        "channel string, currency string, subtotal decimal(10,2), discount decimal(10,2), "
        "shipping_cost decimal(10,2), tax decimal(10,2), total decimal(10,2), "
        "shipping_address struct<name:string,phone:string,address:string,city:string,postal_code:string,"
        "country:string>, billing_info struct<name:string,email:string,document_number:string>, "
        "idempotency_key string, notes string, updated_at timestamp_ntz"
    ),
    "order_items": "id bigint, order_id bigint, product_id bigint, quantity int, unit_price decimal(10,2)",
    "payments": (
        "id bigint, order_id bigint, amount decimal(10,2), method string, status string, "
        "created_at timestamp_ntz, currency string, idempotency_key string, provider_id string, "
        "provider_reference string, provider_status string, provider_status_detail string, "
        "provider_payload string, metadata string, updated_at timestamp_ntz"
    ),
    "cart_commands": "seq bigint, ts timestamp_ntz, user_id bigint, product_id bigint, op string, quantity int",
    "wishlist_commands": "seq bigint, ts timestamp_ntz, user_id bigint, product_id bigint, op string",
    "order_requests": (
        "seq bigint, ts timestamp_ntz, op string, order_id bigint, payment_id bigint, user_id bigint, "
        "channel string, admin_id bigint"
    ),
    "api_requests": "seq bigint, ts timestamp_ntz, route string, user_id bigint, target_id bigint, body string",
    "notifications": (
        "seq bigint, received_at timestamp_ntz, x_signature string, x_request_id string, "
        "query map<string,string>, body string"
    ),
    "provider_payments": (
        "id string, external_reference string, status string, status_detail string, payload string, "
        "valid_from timestamp_ntz"
    ),
    "email_verifications": "id bigint, user_id bigint, token string, expires_at timestamp_ntz, used boolean",
}


def schema_of(name: str) -> T.StructType:
    """The declared schema of table ``name``."""
    return T._parse_datatype_string(SCHEMAS[name])


def table_path(location: str, name: str, fmt: str = "parquet") -> str:
    return f"{location.rstrip('/')}/{name}.{fmt}"


def stream_path(location: str, name: str) -> str:
    """Where a stream reads table ``name``: as a pattern, which file streams take for folders and single files alike."""
    return table_path(location, name)[:-1] + "[t]"


def read_table(spark: SparkSession, location: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Scan table ``name`` under ``location`` with its declared schema.

    ``fmt`` is any file source Spark knows (parquet, orc, json); the file or
    folder is ``<location>/<name>.<fmt>``.  Columns absent from the files read
    as NULL.
    """
    return spark.read.schema(schema_of(name)).format(fmt).load(table_path(location, name, fmt))


def read_tables(spark: SparkSession, location: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, location, n) for n in names]


def write_table(df: DataFrame, location: str, name: str, mode: str = "overwrite") -> str:
    """Write ``df`` as Parquet table ``name`` under ``location``; returns its path.

    Tables are written whole to a fresh folder, so a rerun replaces the result
    rather than appending to it.
    """
    path = table_path(location, name)
    df.write.mode(mode).parquet(path)
    return path


def export_json(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write rows as JSON lines, keeping NULL fields as explicit ``null`` keys."""
    df.write.mode(mode).option("ignoreNullFields", "false").json(path)
