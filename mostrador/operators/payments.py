"""Payment reconciliation: from the webhook log to orders, payments, stock and carts.

The pipeline is

1. ``verify_notifications``   HMAC-SHA256 check of each notification;
2. ``extract_payment_events``  payment topic and provider payment id;
3. ``resolve_events``          the provider's payment version at receipt time (an
   as-of lookup), the local order and its first payment;
4. ``event_effects``           which events the replay guard skips, by a fold per
   order written as window functions over the order's events;
5. ``allocate_stock``          which approvals get their stock, all or nothing, in
   arrival order across orders;
6. ``reconcile``               outcomes and the final tables.

The replay guard only looks at statuses that both stock outcomes of an
approval satisfy, so which events take effect is settled per order before any
stock is allocated; the allocation then couples orders only through products.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mostrador.functions import jsonbody as J
from mostrador.functions.lineage import cut_lineage
from mostrador.functions.ordering import global_position, running
from mostrador.functions.text import iso_utc, trim_ws

# The shop's webhook signing secret; a deployment setting that callers override.
DEFAULT_WEBHOOK_SECRET = b"shop-webhook-secret-2f9c"
SECRET_CONF = "mostrador.webhook.secret"

# Order states in which an approved, applied payment makes the handler skip a
# repeated notification for the same provider payment.
SETTLED_ORDER_STATUSES = ("preparing", "manual_review", "shipped", "delivered")
REVERSAL_STATUSES = ("refunded", "charged_back")

# Provider status -> (payment status, order status, order payment_status).
# "approved" moves the order to manual_review instead of preparing when the
# order's stock cannot be taken.
STATUS_MAP = {
    "approved": ("approved", "preparing", "approved"),
    "pending": ("pending", "pending_payment", "pending"),
    "in_process": ("pending", "pending_payment", "pending"),
    "in_mediation": ("pending", "pending_payment", "pending"),
    "rejected": ("failed", "payment_failed", "rejected"),
    "cancelled": ("failed", "payment_failed", "cancelled"),
    "refunded": ("refunded", "cancelled", "refunded"),
    "charged_back": ("chargeback", "manual_review", "cancelled"),
}


def _hmac_pads(secret: bytes) -> tuple[bytes, bytes]:
    """The inner and outer HMAC-SHA256 key pads of ``secret``."""
    import hashlib

    key = hashlib.sha256(secret).digest() if len(secret) > 64 else secret
    key = key.ljust(64, b"\0")
    return bytes(b ^ 0x36 for b in key), bytes(b ^ 0x5C for b in key)


def webhook_secret(spark: SparkSession) -> bytes:
    configured = spark.conf.get(SECRET_CONF, None)
    return configured.encode("utf-8") if configured else DEFAULT_WEBHOOK_SECRET


def _key_table(spark: SparkSession, secret: bytes) -> DataFrame:
    """The HMAC pads as a one-row table, read through scalar subqueries so they never
    appear as literals in query plans."""
    inner, outer = _hmac_pads(secret)
    return spark.createDataFrame([(bytearray(inner), bytearray(outer))], "__ipad binary, __opad binary")


def hmac_sha256_hex(message: Column, ipad: Column, opad: Column) -> Column:
    """Lower-case hex HMAC-SHA256 of UTF-8 ``message`` from precomputed key pads."""
    inner = F.unhex(F.sha2(F.concat(ipad, F.encode(message, "UTF-8")), 256))
    return F.sha2(F.concat(opad, inner), 256)


def first_non_empty(*cols: str) -> Column:
    return F.coalesce(*[F.nullif(F.col(c), F.lit("")) for c in cols])


def verify_notifications(parsed: DataFrame, secret: bytes | None = None) -> DataFrame:
    """``parsed`` (from read_notifications) with ``authentic`` and ``reason``.

    Checks in order: malformed_body, missing_headers, missing_ts_or_v1,
    bad_signature.  The signed text is ``id:<id>;request-id:<x-request-id>;ts:<ts>;``
    and its signature must equal ``v1`` exactly.  The signed time's age is not
    checked.
    """
    spark = parsed.sparkSession
    keys = _key_table(spark, secret if secret is not None else webhook_secret(spark))
    data_id = F.coalesce(first_non_empty("q_data_id", "b_data_id", "q_id", "b_id"), F.lit(""))
    signed = F.concat(F.lit("id:"), data_id, F.lit(";request-id:"), F.col("x_request_id"), F.lit(";ts:"), F.col("sig_ts"), F.lit(";"))
    expected = hmac_sha256_hex(signed, keys.select("__ipad").scalar(), keys.select("__opad").scalar())
    missing_headers = (
        F.col("x_request_id").isNull() | (F.col("x_request_id") == "")
        | F.col("x_signature").isNull() | (F.col("x_signature") == "")
    )
    reason = (
        F.when(~F.col("body_ok"), "malformed_body")
        .when(missing_headers, "missing_headers")
        .when(F.col("sig_ts").isNull() | F.col("sig_v1").isNull(), "missing_ts_or_v1")
        .when(F.col("sig_v1") != expected, "bad_signature")
    )
    return parsed.withColumn("reason", reason).withColumn("authentic", F.col("reason").isNull())


def extract_payment_events(verified: DataFrame) -> DataFrame:
    """Authentic notifications with topic, provider payment id and outcome.

    outcome is ignored_topic (topic not exactly 'payment'), missing_id, or event.
    """
    topic = first_non_empty("q_type", "b_type", "q_topic", "b_topic")
    payment_id = first_non_empty("q_data_id", "b_data_id", "q_id", "b_id")
    rows = verified.filter(F.col("authentic")).select("seq", "received_at", topic.alias("topic"), payment_id.alias("payment_id"))
    outcome = (
        F.when(F.col("topic").isNull() | (F.col("topic") != "payment"), "ignored_topic")
        .when(F.col("payment_id").isNull(), "missing_id")
        .otherwise("event")
    )
    return rows.withColumn("outcome", outcome)


def provider_version_at(events: DataFrame, provider: DataFrame) -> DataFrame:
    """For each event, the provider payment version valid at ``received_at``.

    An as-of join written as one sort: versions and events of a payment id are
    interleaved by time (a version at the same instant comes first) and each
    event takes the last version seen.  No event is paired with more than one
    version, whatever the number of versions.
    """
    versions = provider.dropDuplicates(["id", "valid_from"]).select(
        F.col("id").alias("payment_id"),
        F.col("valid_from").alias("__t"),
        F.lit(0).alias("__kind"),
        F.lit(None).cast("bigint").alias("seq"),
        F.struct(
            F.col("status").alias("provider_status"),
            F.col("status_detail").alias("provider_status_detail"),
            F.col("payload").alias("provider_payload"),
            F.col("external_reference"),
        ).alias("__v"),
    )
    evs = events.select(
        "payment_id",
        F.col("received_at").alias("__t"),
        F.lit(1).alias("__kind"),
        "seq",
        F.lit(None).cast(versions.schema["__v"].dataType).alias("__v"),
    )
    w = Window.partitionBy("payment_id").orderBy("__t", "__kind").rowsBetween(Window.unboundedPreceding, 0)
    both = versions.unionByName(evs).withColumn("__asof", F.last("__v", ignorenulls=True).over(w))
    return both.filter(F.col("__kind") == 1).select("seq", "payment_id", "__asof")


def positive_integer_text(c: Column) -> Column:
    """A text holding a positive integer ('12', ' 12', '12.0') as bigint, else NULL."""
    t = trim_ws(c)
    d = F.when(t.rlike(r"^[0-9]+(\.[0-9]+)?$"), t).try_cast("decimal(38,10)")
    return F.when((d > 0) & (d == F.floor(d)), d.try_cast("bigint"))


def resolve_events(events: DataFrame, provider: DataFrame, orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Payment events with provider state at receipt, order id, first local payment and reason.

    Checks in order: provider_not_found, bad_external_reference,
    no_local_payment, order_not_found.
    """
    evs = events.filter(F.col("outcome") == "event").select("seq", "received_at", "payment_id")
    asof = provider_version_at(evs, provider)
    first_pay = (
        payments.filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.min("id").alias("local_payment_id"))
    )
    known_orders = orders.select(F.col("id").alias("order_id")).withColumn("__order_known", F.lit(True))
    rows = (
        evs.join(asof.drop("payment_id"), "seq", "left")
        .withColumn("order_id", positive_integer_text(F.col("__asof.external_reference")))
        .join(first_pay, "order_id", "left")
        .join(known_orders, "order_id", "left")
    )
    reason = (
        F.when(F.col("__asof").isNull(), "provider_not_found")
        .when(F.col("order_id").isNull(), "bad_external_reference")
        .when(F.col("local_payment_id").isNull(), "no_local_payment")
        .when(F.col("__order_known").isNull(), "order_not_found")
    )
    return rows.select(
        "seq", "received_at", "payment_id",
        F.col("__asof.provider_status").alias("provider_status"),
        F.col("__asof.provider_status_detail").alias("provider_status_detail"),
        F.col("__asof.provider_payload").alias("provider_payload"),
        "order_id",
        F.when(F.col("__asof").isNotNull() & F.col("order_id").isNotNull(), F.col("local_payment_id")).alias("local_payment_id"),
        reason.alias("reason"),
    )


def order_guard_state(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Per order: the first payment's provider_id and whether the stored state is settled-approved."""
    first = (
        payments.filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.min(F.struct("id", "provider_id", "status")).alias("__p"))
    )
    o = orders.select(F.col("id").alias("order_id"), F.col("status").alias("__status"), F.col("payment_status").alias("__pstatus"))
    locked = (
        (F.col("__p.status") == "approved")
        & (F.col("__pstatus") == "approved")
        & F.col("__status").isin(*SETTLED_ORDER_STATUSES)
    )
    return o.join(first, "order_id").select(
        "order_id",
        F.col("__p.provider_id").alias("stored_provider_id"),
        F.coalesce(locked, F.lit(False)).alias("stored_locked"),
        F.col("__status").alias("stored_status"),
        F.col("__pstatus").alias("stored_payment_status"),
    )


def flag_replays(resolved: DataFrame, orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Resolved events flagged ``replay`` against the stored tables alone."""
    state = order_guard_state(orders, payments)
    rows = resolved.filter(F.col("reason").isNull()).join(state, "order_id", "left")
    replay = F.coalesce(
        F.col("stored_locked") & F.col("stored_provider_id").isNotNull() & (F.col("stored_provider_id") == F.col("payment_id")),
        F.lit(False),
    )
    return rows.select("seq", "order_id", "payment_id", "provider_status", replay.alias("replay"))


def _mapped(index: int, status: Column) -> Column:
    out = F.lit(None).cast("string")
    for provider_status, target in STATUS_MAP.items():
        out = F.when(status == provider_status, F.lit(target[index])).otherwise(out)
    return out


def map_provider_status(resolved: DataFrame) -> DataFrame:
    """New payment status, order status and order payment status for each resolved event."""
    s = F.col("provider_status")
    return resolved.filter(F.col("reason").isNull()).select(
        "seq", "provider_status",
        _mapped(0, s).alias("payment_status"),
        _mapped(1, s).alias("order_status"),
        _mapped(2, s).alias("order_payment_status"),
    )


def event_effects(
    resolved: DataFrame, orders: DataFrame, payments: DataFrame, honor_reversals: bool = False
) -> DataFrame:
    """Which resolved events take effect, folding each order's events in seq order.

    By default the replay guard skips a refund or chargeback of a payment it
    already applied, as the shop does; ``honor_reversals`` lets such
    reversals through instead.

    State that matters to the replay guard is (provider_id, locked), where
    locked means payment approved, order payment approved and order settled.
    Every applied event sets provider_id to its own id; an approval locks, any
    other mapped status unlocks, and an unmapped status leaves the lock.  A
    skipped event always carries the current provider_id, so the provider_id
    before an event is the id of the previous event.  The lock before an event
    is therefore: locked at the start of its stretch since the last approval,
    and no unlocking event in that stretch that was applied.  All of it is
    computed with windows over (order_id, seq), which sort and spill instead of
    holding an order's events in memory.
    """
    state = order_guard_state(orders, payments)
    ev = resolved.filter(F.col("reason").isNull()).join(state, "order_id", "left")
    s = F.col("provider_status")
    cls = F.when(s == "approved", "L").when(s.isin(*[k for k in STATUS_MAP if k != "approved"]), "N").otherwise("U")
    ev = ev.withColumn("__cls", cls)
    reversal = F.lit(honor_reversals) & s.isin(*REVERSAL_STATUSES)
    # Read six times below, so computed once.
    ev = cut_lineage(ev)
    ev = running(ev, "order_id", "seq", ORDER_LOG_BLOCK, {"__prev": ("max", F.struct("seq", "payment_id"))})
    ev = ev.withColumn(
        "__prev_pid", F.when(F.col("__prev").isNotNull(), F.col("__prev.payment_id")).otherwise(F.col("stored_provider_id"))
    )
    ev = ev.withColumn(
        "__same_pid", F.coalesce(F.col("__prev_pid") == F.col("payment_id"), F.lit(False))
    )
    breaking = (F.col("__cls") == "N") & (~F.col("__same_pid") | reversal)
    approval = F.when(F.col("__cls") == "L", 1).otherwise(0)
    ev = running(ev, "order_id", "seq", ORDER_LOG_BLOCK, {
        "__approvals_before": ("sum", approval), "__breaks_before": ("sum", F.when(breaking, 1).otherwise(0)),
    })
    # Breaks only accumulate, so their count at the last approval is the largest seen at an approval.
    ev = running(ev, "order_id", "seq", ORDER_LOG_BLOCK, {
        "__at_approval": ("max", F.when(F.col("__cls") == "L", F.col("__breaks_before"))),
    }).withColumn("__breaks_at_last_approval", F.coalesce(F.col("__at_approval"), F.lit(0)))
    locked_before = ((F.col("__approvals_before") > 0) | F.col("stored_locked")) & (
        F.col("__breaks_before") == F.col("__breaks_at_last_approval")
    )
    skipped = F.coalesce(locked_before, F.lit(False)) & F.col("__same_pid") & ~reversal
    return ev.withColumn("skipped", skipped).select(
        "seq", "received_at", "order_id", "payment_id", "local_payment_id", "provider_status",
        "provider_status_detail", "provider_payload", F.col("__cls").alias("kind"), "skipped",
        "stored_status", "stored_payment_status",
    )


ALLOCATION_BLOCK = 4096  # ranks per block of the running stock sums
ORDER_LOG_BLOCK = 65536  # seq numbers per block of the per-order running aggregates


def allocate(candidates: DataFrame, lines: DataFrame, stock: DataFrame) -> DataFrame:
    """All-or-nothing stock allocation in rank order.

    ``candidates(cand, rank)``, ``lines(cand, product_id, quantity)`` and
    ``stock(product_id, stock)``.  Going through candidates by rank with a
    running stock, a candidate is accepted when each of its lines fits the
    stock left before it (lines repeating a product are checked separately),
    and then takes all its lines; otherwise it takes nothing.

    Computed in rounds without a sequential loop over candidates.  Per line,
    over earlier candidates on the same product, ``lo`` sums accepted lines and
    ``hi`` sums accepted or undecided lines.  A candidate whose lines all fit
    under ``hi`` is accepted; one with a line that fails even under ``lo`` is
    short.  The earliest undecided candidate is always decided, so the rounds
    end; in practice a handful suffice.  Products whose total demand fits their
    stock never constrain anyone and are settled in the first round.  The
    running sums are two-level (:func:`running`) over blocks of
    candidates, so a best-selling product is spread over many tasks, and each
    round is checkpointed to keep the plan short.

    Returns ``(cand, rank, accepted, short_product_id)``.
    """
    st = stock.select("product_id", F.coalesce(F.col("stock"), F.lit(0)).cast("bigint").alias("__stock"))
    ln = lines.join(candidates.select("cand", "rank"), "cand").join(st, "product_id").select(
        "cand", "rank", "product_id", F.col("quantity").cast("bigint").alias("q"), "__stock"
    )
    demand = ln.groupBy("product_id").agg(F.sum("q").alias("__demand"))
    # Lines on products that never run short fit whatever happens before them.
    ln = cut_lineage(ln.join(demand, "product_id").withColumn("__free", F.col("__demand") <= F.col("__stock")).drop("__demand"))
    status = cut_lineage(candidates.select("cand", "rank", F.lit("U").alias("status")))
    contended_lines = ln.filter(~F.col("__free"))
    while True:  # every round decides a candidate at least
        cur = contended_lines.join(status.select("cand", "status"), "cand")
        sums = running(
            cur, "product_id", "rank", ALLOCATION_BLOCK,
            {
                "__lo": ("sum", F.when(F.col("status") == "A", F.col("q")).otherwise(0)),
                "__hi": ("sum", F.when(F.col("status") != "R", F.col("q")).otherwise(0)),
            },
        ).filter(F.col("status") == "U")
        verdict = sums.groupBy("cand").agg(
            F.min(F.col("q") <= F.col("__stock") - F.col("__hi")).alias("__all_fit"),
            F.max(F.col("q") > F.col("__stock") - F.col("__lo")).alias("__any_fails"),
        )
        new_status = (
            status.join(verdict, "cand", "left")
            .select(
                "cand", "rank",
                F.when(F.col("status") != "U", F.col("status"))
                .when(F.col("__any_fails"), "R")
                .when(F.coalesce(F.col("__all_fit"), F.lit(True)), "A")
                .otherwise("U")
                .alias("status"),
            )
        )
        status = cut_lineage(new_status)
        if status.filter(F.col("status") == "U").limit(1).count() == 0:
            break
    # The short line named is the lowest product id failing against the exact stock left.
    final = contended_lines.join(status.select("cand", "status"), "cand")
    taken = running(
        final, "product_id", "rank", ALLOCATION_BLOCK, {"__before": ("sum", F.when(F.col("status") == "A", F.col("q")).otherwise(0))}
    )
    short = (
        taken.filter((F.col("status") == "R") & (F.col("q") > F.col("__stock") - F.col("__before")))
        .groupBy("cand")
        .agg(F.min("product_id").alias("short_product_id"))
    )
    return status.join(short, "cand", "left").select(
        "cand", "rank", (F.col("status") == "A").alias("accepted"), "short_product_id"
    )


def stock_after(allocation: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """product_id, stock_before (NULL as 0) and stock_after for products whose stock changed."""
    taken = (
        lines.join(allocation.filter("accepted").select("cand"), "cand")
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("__taken"))
    )
    prods = products.select(F.col("id").alias("product_id"), F.coalesce(F.col("stock"), F.lit(0)).alias("stock_before"))
    return prods.join(taken, "product_id").filter(F.col("__taken") != 0).select(
        "product_id", "stock_before", (F.col("stock_before") - F.col("__taken")).cast("int").alias("stock_after")
    )


def order_lines_for_stock(items: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines whose product exists: (order_id, product_id, quantity)."""
    ids = products.select(F.col("id").alias("product_id"))
    return items.filter(F.col("product_id").isNotNull()).join(ids, "product_id", "left_semi").select(
        "order_id", "product_id", "quantity"
    )


def pending_candidates(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """pending_payment orders with at least one stock line, ranked by created_at then id."""
    has_lines = lines.select("order_id").distinct()
    pending = orders.filter(F.col("status") == "pending_payment").select(F.col("id").alias("order_id"), "created_at")
    pending = pending.join(has_lines, "order_id", "left_semi")
    ranked = global_position(pending, [F.col("created_at").asc_nulls_first(), F.col("order_id")], "rank")
    return ranked.select(F.col("order_id").alias("cand"), "rank")


def allocate_stock(orders: DataFrame, items: DataFrame, products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pending orders filled whole from current stock in arrival order.

    Returns (allocation rows ``order_id, rank, accepted, short_product_id``,
    final stock per product ``product_id, stock``).
    """
    lines = order_lines_for_stock(items, products)
    cands = pending_candidates(orders, lines)
    cand_lines = lines.select(F.col("order_id").alias("cand"), "product_id", "quantity")
    stock = products.select(F.col("id").alias("product_id"), "stock")
    alloc = allocate(cands, cand_lines, stock)
    changed = stock_after(alloc, cand_lines, products)
    final_stock = (
        products.select(F.col("id").alias("product_id"), F.col("stock"))
        .join(changed.select("product_id", "stock_after"), "product_id", "left")
        .select("product_id", F.coalesce("stock_after", "stock").alias("stock"))
    )
    return (
        alloc.select(F.col("cand").alias("order_id"), "rank", "accepted", "short_product_id"),
        final_stock,
    )


def settle_approvals(
    allocation: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    payments: DataFrame,
    carts: DataFrame,
    settled_at: Column | None = None,
) -> dict[str, DataFrame]:
    """Apply allocation outcomes (``order_id, accepted, short_product_id``) to the tables.

    Accepted orders take their lines' stock, empty their buyer's whole cart and
    become preparing / approved; their first payment becomes approved with
    stock_discounted and cart_cleared flags merged into its metadata.  Short
    orders become manual_review / approved, and their first payment approved
    with detail approved_but_no_stock and stock_error flags.  ``settled_at``
    (default: each order's updated_at, else created_at) stamps the flags.

    Returns stock_changes, products, carts, orders and payments.
    """
    lines = order_lines_for_stock(items, products).select(F.col("order_id").alias("cand"), "product_id", "quantity")
    alloc = allocation.select(F.col("order_id").alias("cand"), "accepted", "short_product_id")
    changes = stock_after(alloc, lines, products)
    new_products = (
        products.join(changes.select(F.col("product_id").alias("__pid"), "stock_after"), F.col("id") == F.col("__pid"), "left")
        .withColumn("stock", F.coalesce(F.col("stock_after"), F.col("stock")))
        .select(*products.columns)
    )
    decided = alloc.join(
        orders.select(
            F.col("id").alias("cand"), "user_id",
            (settled_at if settled_at is not None else F.coalesce("updated_at", "created_at")).alias("__at"),
        ),
        "cand",
    )
    cleared = decided.filter("accepted").select("user_id").filter(F.col("user_id").isNotNull()).distinct()
    new_carts = carts.join(cleared, "user_id", "left_anti")
    o = orders.join(decided.select(F.col("cand").alias("__oid"), "accepted"), F.col("id") == F.col("__oid"), "left")
    new_orders = (
        o.withColumn("status", F.when(F.col("accepted"), "preparing").when(~F.col("accepted"), "manual_review").otherwise(F.col("status")))
        .withColumn("payment_status", F.when(F.col("accepted").isNotNull(), "approved").otherwise(F.col("payment_status")))
        .select(*orders.columns)
    )
    first = payments.filter(F.col("order_id").isNotNull()).groupBy("order_id").agg(F.min("id").alias("__first"))
    touched = first.join(decided.select(F.col("cand").alias("order_id"), "accepted", "short_product_id", "__at"), "order_id")
    at = iso_utc(F.col("__at"))
    ok_flags = variant_map(stock_discounted=F.lit(True), stock_discounted_at=at, cart_cleared=F.lit(True), cart_cleared_at=at)
    short_flags = variant_map(
        stock_error=F.lit(True), stock_error_at=at,
        stock_error_reason=F.concat(F.lit("insufficient stock for product "), F.col("short_product_id").cast("string")),
    )
    p = payments.join(touched.drop("order_id"), F.col("id") == F.col("__first"), "left")
    new_payments = (
        p.withColumn("status", F.when(F.col("accepted").isNotNull(), "approved").otherwise(F.col("status")))
        .withColumn(
            "provider_status_detail",
            F.when(~F.col("accepted"), "approved_but_no_stock").otherwise(F.col("provider_status_detail")),
        )
        .withColumn(
            "metadata",
            F.when(F.col("accepted"), merge_json(F.col("metadata"), ok_flags))
            .when(~F.col("accepted"), merge_json(F.col("metadata"), short_flags))
            .otherwise(F.col("metadata")),
        )
        .select(*payments.columns)
    )
    return {
        "stock_changes": changes,
        "products": new_products,
        "carts": new_carts,
        "orders": new_orders,
        "payments": new_payments,
    }


def merge_json(metadata: Column, additions: Column) -> Column:
    """Shallow JSON merge: ``additions`` (a map of variants) over the object text ``metadata``.

    NULL or non-object metadata reads as ``{}``; keys of ``additions`` win.
    """
    base = F.coalesce(F.try_variant_get(F.try_parse_json(metadata), "$", "map<string,variant>"), F.create_map().cast("map<string,variant>"))
    kept = F.map_filter(base, lambda k, _: ~F.array_contains(F.map_keys(additions), k))
    return F.to_json(F.map_concat(kept, additions))


def variant_map(**entries: Column) -> Column:
    """A map<string,variant> from named scalar columns."""
    parts = []
    for k, v in entries.items():
        parts.extend([F.lit(k), v.cast("variant")])
    return F.create_map(*parts)


@dataclass
class Reconciliation:
    """Outcome rows and final tables of a reconciliation run."""

    outcomes: DataFrame
    orders: DataFrame
    payments: DataFrame
    products: DataFrame
    cleared_users: DataFrame


def reconcile(
    parsed: DataFrame,
    provider: DataFrame,
    orders: DataFrame,
    payments: DataFrame,
    items: DataFrame,
    products: DataFrame,
    secret: bytes | None = None,
    honor_reversals: bool = False,
) -> Reconciliation:
    """Verify, resolve and apply the webhook log to orders, payments and stock."""
    # Parsed and verified once: the log feeds the events and the refusal rows.
    verified = cut_lineage(verify_notifications(parsed, secret))
    extracted = extract_payment_events(verified)
    resolved = resolve_events(extracted, provider, orders, payments)
    effects = cut_lineage(event_effects(resolved, orders, payments, honor_reversals))

    # Stock: applied approvals, in arrival order across all orders.
    stock_lines = order_lines_for_stock(items, products)
    approvals = effects.filter((F.col("kind") == "L") & ~F.col("skipped"))
    cands = approvals.select(F.col("seq").alias("cand"), F.col("seq").alias("rank"))
    cand_lines = approvals.select(F.col("seq").alias("cand"), "order_id").join(stock_lines, "order_id").drop("order_id")
    stock = products.select(F.col("id").alias("product_id"), "stock")
    alloc = allocate(cands, cand_lines, stock).select(
        F.col("cand").alias("seq"), F.col("accepted").alias("__stock_ok"), "short_product_id"
    )
    fx = effects.join(alloc, "seq", "left")

    applied = ~F.col("skipped")
    k = F.col("kind")
    s = F.col("provider_status")
    new_order_status = (
        F.when(applied & (k == "L") & F.col("__stock_ok"), "preparing")
        .when(applied & (k == "L"), "manual_review")
        .when(applied & (k == "N"), _mapped(1, s))
    )
    new_order_pstatus = F.when(applied & (k != "U"), _mapped(2, s))
    new_pay_status = F.when(applied & (k != "U"), _mapped(0, s))
    fx = fx.withColumn("__new_status", new_order_status).withColumn("__new_pstatus", new_order_pstatus)
    # The latest status set up to each event.
    latest = {
        f"__prev_{c}": ("max", F.when(F.col(c).isNotNull(), F.struct(F.col("seq"), F.col(c).alias("v"))))
        for c in ("__new_status", "__new_pstatus")
    }
    fx = running(fx, "order_id", "seq", ORDER_LOG_BLOCK, latest)
    status_upto = F.coalesce(F.col("__new_status"), F.col("__prev___new_status.v"))
    pstatus_upto = F.coalesce(F.col("__new_pstatus"), F.col("__prev___new_pstatus.v"))
    fx = fx.withColumn("order_status", F.coalesce(status_upto, F.col("stored_status"))).withColumn(
        "order_payment_status", F.coalesce(pstatus_upto, F.col("stored_payment_status"))
    )
    outcome = (
        F.when(F.col("skipped") & s.isin(*REVERSAL_STATUSES), "ignored_reversal")
        .when(F.col("skipped"), "replay")
        .when(k == "L", F.when(F.col("__stock_ok"), "approved").otherwise("short"))
        .when(k == "N", "applied")
        .otherwise("unmapped")
    )
    fx = cut_lineage(fx.withColumn("outcome", outcome).withColumn("__new_pay_status", new_pay_status))

    # Outcome rows for every distinct notification.
    refused = verified.filter(~F.col("authentic")).select("seq", F.col("reason").alias("outcome"))
    ignored = extracted.filter(F.col("outcome") != "event").select("seq", "outcome")
    # An unresolved event naming an order reports the order's stored state: such an
    # order has no payment (or does not exist), so no event ever changes it.
    stored = orders.select(F.col("id").alias("order_id"), F.col("status").alias("order_status"),
                           F.col("payment_status").alias("order_payment_status"))
    unresolved_rows = (
        resolved.filter(F.col("reason").isNotNull())
        .select("seq", F.col("reason").alias("outcome"), "order_id")
        .join(stored, "order_id", "left")
        .select("seq", "outcome", "order_id", "order_status", "order_payment_status")
    )
    nulls = [F.lit(None).cast("bigint").alias("order_id"), F.lit(None).cast("string").alias("order_status"),
             F.lit(None).cast("string").alias("order_payment_status")]
    outcomes = (
        refused.select("seq", "outcome", *nulls)
        .unionByName(ignored.select("seq", "outcome", *nulls))
        .unionByName(unresolved_rows)
        .unionByName(fx.select("seq", "outcome", "order_id", "order_status", "order_payment_status"))
    )

    # Final orders: the last applied mapped event decides status and payment_status.
    last_change = (
        fx.filter(F.col("__new_status").isNotNull() | F.col("__new_pstatus").isNotNull())
        .groupBy("order_id")
        .agg(F.max(F.struct("seq", "__new_status", "__new_pstatus", "received_at")).alias("__last"))
    )
    new_orders = (
        orders.join(last_change, orders["id"] == last_change["order_id"], "left")
        .withColumn("status", F.coalesce(F.col("__last.__new_status"), F.col("status")))
        .withColumn("payment_status", F.coalesce(F.col("__last.__new_pstatus"), F.col("payment_status")))
        .withColumn("updated_at", F.coalesce(F.col("__last.received_at"), F.col("updated_at")))
        .select(*orders.columns)
    )

    # Final payments: every applied event rewrites the provider columns of the first payment.
    applied_fx = fx.filter(~F.col("skipped"))
    last_applied = applied_fx.groupBy("local_payment_id").agg(
        F.max(F.struct(
            "seq", "payment_id", "provider_status", "provider_status_detail", "provider_payload", "received_at",
            F.col("kind"), F.col("__stock_ok"),
        )).alias("__a"),
        F.max(F.when(F.col("__new_pay_status").isNotNull(), F.struct("seq", "__new_pay_status"))).alias("__st"),
        F.max(F.when((F.col("kind") == "L") & F.col("__stock_ok"), F.struct("seq", "received_at"))).alias("__ok"),
        F.max(F.when((F.col("kind") == "L") & ~F.col("__stock_ok"), F.struct("seq", "received_at", "short_product_id"))).alias("__short"),
    )
    detail = F.when(
        (F.col("__a.kind") == "L") & ~F.col("__a.__stock_ok"), F.lit("approved_but_no_stock")
    ).otherwise(F.col("__a.provider_status_detail"))
    ok_at = iso_utc(F.col("__ok.received_at"))
    short_at = iso_utc(F.col("__short.received_at"))
    success_flags = variant_map(stock_discounted=F.lit(True), stock_discounted_at=ok_at, cart_cleared=F.lit(True), cart_cleared_at=ok_at)
    short_flags = variant_map(
        stock_error=F.lit(True), stock_error_at=short_at,
        stock_error_reason=F.concat(F.lit("insufficient stock for product "), F.col("__short.short_product_id").cast("string")),
    )
    meta = F.col("metadata")
    meta = F.when(F.col("__ok").isNotNull(), merge_json(meta, success_flags)).otherwise(meta)
    meta = F.when(F.col("__short").isNotNull(), merge_json(meta, short_flags)).otherwise(meta)
    touched = F.col("__a").isNotNull()
    new_payments = (
        payments.join(last_applied, payments["id"] == last_applied["local_payment_id"], "left")
        .withColumn("status", F.coalesce(F.col("__st.__new_pay_status"), F.col("status")))
        .withColumn("provider_id", F.when(touched, F.col("__a.payment_id")).otherwise(F.col("provider_id")))
        .withColumn("provider_status", F.when(touched, F.col("__a.provider_status")).otherwise(F.col("provider_status")))
        .withColumn("provider_status_detail", F.when(touched, detail).otherwise(F.col("provider_status_detail")))
        .withColumn("provider_payload", F.when(touched, F.col("__a.provider_payload")).otherwise(F.col("provider_payload")))
        .withColumn("updated_at", F.when(touched, F.col("__a.received_at")).otherwise(F.col("updated_at")))
        .withColumn("method", F.when(touched, F.coalesce(F.col("method"), F.lit("mercadopago"))).otherwise(F.col("method")))
        .withColumn("metadata", meta)
        .select(*payments.columns)
    )

    # Stock and carts: accepted approvals take their lines and clear the buyer's cart.
    accepted = alloc.filter("__stock_ok").select(F.col("seq").alias("cand"))
    taken = cand_lines.join(accepted, "cand").groupBy("product_id").agg(F.sum("quantity").alias("__taken"))
    new_products = (
        products.join(taken, products["id"] == taken["product_id"], "left")
        .withColumn("stock", F.when(F.col("__taken").isNotNull(), (F.coalesce(F.col("stock"), F.lit(0)) - F.col("__taken")).cast("int")).otherwise(F.col("stock")))
        .select(*products.columns)
    )
    cleared = (
        fx.filter(F.col("outcome") == "approved")
        .join(orders.select(F.col("id").alias("order_id"), "user_id"), "order_id")
        .select("user_id")
        .filter(F.col("user_id").isNotNull())
        .distinct()
    )
    return Reconciliation(outcomes, new_orders, new_payments, new_products, cleared)
