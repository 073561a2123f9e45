"""Carts kept current from the cart command log read as a stream.

Each micro-batch

1. appends its rows to the stream's command log (one folder per batch,
   rewritten whole if the batch is retried);
2. rebuilds the carts of the users it touches from their whole log -- repeated
   rows, replayed batches and commands arriving out of seq order are all
   absorbed by the replay, which orders by seq and counts each seq once;
3. writes a new committed version of the carts table: untouched users' lines
   are carried over from the previous version.

After the whole log has been consumed, the carts equal the batch replay, for
any split into micro-batches and across restarts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.functions.lineage import checkpoint_dir
from mostrador.operators import baskets
from mostrador.sources.tables import read_table, schema_of, stream_path
from mostrador.streaming.versions import VersionedTables

CART_SCHEMA = "user_id bigint, product_id bigint, quantity int, created_at timestamp_ntz, line_id bigint"


def _log(spark: SparkSession, root: str, upto: int) -> DataFrame:
    logged = spark.read.schema(schema_of("cart_commands").add("batch", "long")).parquet(f"{root}/log")
    return logged.filter(F.col("batch") <= upto).drop("batch")


def apply_cart_batch(batch: DataFrame, batch_id: int, root: str, products: DataFrame) -> None:
    """Fold one micro-batch of cart commands into the versioned carts table under ``root``."""
    spark = batch.sparkSession
    state = VersionedTables(spark, f"{root}/carts")
    rows = batch.select(*schema_of("cart_commands").fieldNames())
    rows.write.mode("overwrite").parquet(f"{root}/log/batch={batch_id}")
    rows = spark.read.parquet(f"{root}/log/batch={batch_id}")
    previous = state.latest_before(batch_id)
    touched = rows.select("user_id").distinct()
    log = _log(spark, root, batch_id)
    lines, refused = baskets.replay_carts(log.join(touched, "user_id", "left_semi"), products)
    if previous is None:
        carts = lines
        seen = spark.createDataFrame([], "seq bigint")
    else:
        carts = state.read(previous, "carts").join(touched, "user_id", "left_anti").unionByName(lines)
        seen = _log(spark, root, batch_id - 1).select("seq")
    state.write(batch_id, "carts", carts.select(*[c.split()[0] for c in CART_SCHEMA.split(", ")]))
    new_refusals = refused.join(rows.select("seq").distinct(), "seq", "left_semi").join(seen, "seq", "left_anti")
    new_refusals.write.mode("overwrite").parquet(f"{root}/rejections/batch={batch_id}")
    state.commit(batch_id)


def start_cart_stream(
    spark: SparkSession, source: str, root: str, products: DataFrame, files_per_batch: int | None = None,
    available_now: bool = True,
):
    """Start the stream over the cart command files in folder ``source``, or a single
    file; state and progress live under ``root``."""
    reader = spark.readStream.schema(schema_of("cart_commands"))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(source)
    writer = (
        stream.writeStream.foreachBatch(lambda df, bid: apply_cart_batch(df, bid, root, products))
        .option("checkpointLocation", f"{root}/_progress")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_carts(spark: SparkSession, root: str) -> DataFrame:
    state = VersionedTables(spark, f"{root}/carts")
    latest = state.latest()
    if latest is None:
        return spark.createDataFrame([], CART_SCHEMA)
    return state.read(latest, "carts")


def replay_carts_stream_job(spark: SparkSession, location: str) -> DataFrame:
    """Run the cart stream over the whole command log once and return the resulting carts.

    Stream state is kept in a fresh folder under the session's checkpoint folder.
    """
    root = f"{checkpoint_dir(spark.range(0)).rstrip('/')}/mostrador-streams/carts-{uuid.uuid4().hex}"
    query = start_cart_stream(
        spark, stream_path(location, "cart_commands"), root, read_table(spark, location, "products")
    )
    query.awaitTermination()
    return current_carts(spark, root)
