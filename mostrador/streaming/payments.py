"""Payment reconciliation kept current from the webhook log read as a stream.

Each micro-batch appends its notifications to the stream's log (one folder per
batch, rewritten whole on retry) and reconciles the whole log so far against
the stored tables, writing a new committed version of the outcome table and
the final orders, payments, products and carts together.  A redelivered or
repeated notification (same seq) counts once; late events are never dropped,
and no event is deduplicated by payment id, since one payment moves from
pending to approved.  Once the log is consumed, the latest version equals the
batch reconciliation whatever the split into micro-batches.

Re-reconciling the whole log per batch is the price of exact results without
a table format that supports in-place merges; the per-batch cost grows with
the log, not with the batch.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.functions.lineage import checkpoint_dir
from mostrador.operators import baskets, payments
from mostrador.sources import notifications as notes
from mostrador.sources.tables import read_table, schema_of, stream_path
from mostrador.streaming.versions import VersionedTables

TABLES = ("payment_outcomes", "shop_orders", "payments", "products", "carts")


def apply_payment_batch(batch: DataFrame, batch_id: int, root: str, location: str) -> None:
    """Reconcile the log up to this micro-batch and commit a new version of the tables."""
    spark = batch.sparkSession
    batch.select(*schema_of("notifications").fieldNames()).write.mode("overwrite").parquet(f"{root}/log/batch={batch_id}")
    logged = spark.read.schema(schema_of("notifications").add("batch", "long")).parquet(f"{root}/log")
    log = logged.filter(F.col("batch") <= batch_id).drop("batch")
    products = read_table(spark, location, "products")
    rec = payments.reconcile(
        notes.notification_fields(log),
        read_table(spark, location, "provider_payments"),
        read_table(spark, location, "shop_orders"),
        read_table(spark, location, "payments"),
        read_table(spark, location, "order_items"),
        products,
    )
    carts, _ = baskets.replay_carts(read_table(spark, location, "cart_commands"), products)
    state = VersionedTables(spark, f"{root}/state")
    state.write(batch_id, "payment_outcomes", rec.outcomes)
    state.write(batch_id, "shop_orders", rec.orders)
    state.write(batch_id, "payments", rec.payments)
    state.write(batch_id, "products", rec.products)
    state.write(batch_id, "carts", carts.join(rec.cleared_users, "user_id", "left_anti"))
    state.commit(batch_id)


def start_payment_stream(
    spark: SparkSession, source: str, root: str, location: str, files_per_batch: int | None = None,
    available_now: bool = True,
):
    """Start reconciling the notification files in folder ``source`` against the tables at ``location``."""
    reader = spark.readStream.schema(schema_of("notifications"))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    writer = (
        reader.parquet(source).writeStream
        .foreachBatch(lambda df, bid: apply_payment_batch(df, bid, root, location))
        .option("checkpointLocation", f"{root}/_progress")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_table(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    state = VersionedTables(spark, f"{root}/state")
    latest = state.latest()
    return None if latest is None else state.read(latest, name)


def reconcile_payments_stream_job(spark: SparkSession, location: str) -> DataFrame:
    """Run the payment stream over the whole webhook log once and return the outcome rows."""
    root = f"{checkpoint_dir(spark.range(0)).rstrip('/')}/mostrador-streams/payments-{uuid.uuid4().hex}"
    query = start_payment_stream(spark, stream_path(location, "notifications"), root, location)
    query.awaitTermination()
    outcomes = current_table(spark, root, "payment_outcomes")
    if outcomes is None:
        return spark.createDataFrame([], "seq bigint, outcome string, order_id bigint, order_status string, order_payment_status string")
    return outcomes
