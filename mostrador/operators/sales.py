"""What was sold, to whom and together, what is missing to ship, and whether the money arrived.

Best sellers and heavy buyers are spread over many tasks: distinct orders and
buyers are counted in steps (one row per order, then per buyer, then per
product), each of which combines rows before they are dealt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mostrador.functions import jsonbody as J
from mostrador.functions.lineage import cut_lineage
from mostrador.functions.ordering import running
from mostrador.operators.payments import ALLOCATION_BLOCK, positive_integer_text

PAID_STATUSES = ("approved", "paid")
USER_LOG_BLOCK = 65536  # seq numbers per block when a user's stays meet their orders
HALF_LIVES = (float("inf"), 12.0, 6.0)  # months after which a month counts half in a forecast


def month_of(ts: str) -> Column:
    return F.trunc(ts, "month")


def paid_orders(orders: DataFrame) -> DataFrame:
    """Orders that were paid, whatever became of them: order_id, user_id, created_at."""
    return orders.filter(F.col("payment_status").isin(*PAID_STATUSES)).select(F.col("id").alias("order_id"), "user_id", "created_at")


def product_sales(orders: DataFrame, items: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Units, orders, buyers and revenue per month and product, at the prices charged.

    Lines of deleted products form one row per month without a product.
    """
    sold = items.join(paid_orders(orders).withColumn("month", month_of("created_at")), "order_id")
    money = F.sum(F.col("quantity") * F.col("unit_price")).cast("decimal(31,2)").alias("revenue")
    per_order = sold.groupBy("month", "product_id", "user_id", "order_id").agg(F.sum("quantity").alias("units"), money)
    totals = [F.sum("units").alias("units"), F.sum("revenue").cast("decimal(31,2)").alias("revenue")]
    per_buyer = per_order.groupBy("month", "product_id", "user_id").agg(F.count("*").alias("orders"), *totals)
    per_product = per_buyer.groupBy("month", "product_id").agg(F.sum("orders").alias("orders"), F.count("user_id").alias("buyers"), *totals)
    named = products.join(categories.select(F.col("id").alias("category_id"), F.col("name").alias("category_name")), "category_id", "left")
    named = named.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"), "category_name")
    return per_product.join(named, "product_id", "left").select(
        "month", "product_id", "product_name", "category_name", "units", "orders", "buyers", "revenue"
    )


def restock_list(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """What to buy so that paid orders held back for lack of stock can ship."""
    held = orders.filter((F.col("status") == "manual_review") & (F.col("payment_status") == "approved"))
    owed = items.join(held.select(F.col("id").alias("order_id"), "created_at"), "order_id")
    owed = owed.groupBy("product_id", "order_id").agg(F.sum("quantity").alias("units"), F.min("created_at").alias("since"))
    owed = owed.groupBy("product_id").agg(F.count("*").alias("held_orders"), F.sum("units").alias("units_owed"), F.min("since").alias("waiting_since"))
    stocked = products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"), F.coalesce("stock", F.lit(0)).alias("stock"))
    return owed.join(stocked, "product_id").select(
        "product_id", "product_name", "held_orders", "units_owed", "stock",
        F.greatest(F.col("units_owed") - F.col("stock"), F.lit(0)).alias("units_missing"), "waiting_since",
    )


def stock_movements(allocation: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """The stock each accepted order took (order_id, rank, accepted), with the product's stock before and after."""
    took = lines.join(allocation.filter("accepted").select("order_id", "rank"), "order_id")
    took = took.groupBy("product_id", "order_id", "rank").agg(F.sum("quantity").alias("quantity"))
    took = running(took, "product_id", "rank", ALLOCATION_BLOCK, {"earlier": ("sum", F.lit(1)), "gone": ("sum", F.col("quantity"))})
    stored = products.select(F.col("id").alias("product_id"), F.coalesce("stock", F.lit(0)).cast("bigint").alias("stock"))
    before = F.col("stock") - F.col("gone")
    return took.join(stored, "product_id").select(
        "product_id", (F.col("earlier") + 1).cast("bigint").alias("movement_no"), "order_id", "rank", "quantity",
        before.alias("stock_before"), (before - F.col("quantity")).alias("stock_after"),
    )


def bought_together(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Pairs of products in the same paid orders, and how much more often than by chance.

    Every order gives the pairs of its own products only.
    """
    known = products.select(F.col("id").alias("product_id"))
    inside = items.join(paid_orders(orders).select("order_id"), "order_id", "left_semi").join(known, "product_id", "left_semi")
    inside = inside.select("order_id", "product_id").distinct()
    n = inside.agg(F.countDistinct("order_id").cast("double").alias("n"))
    having = inside.groupBy("product_id").agg(F.count("*").alias("orders"))
    first, second = inside.withColumnRenamed("product_id", "product_a"), inside.withColumnRenamed("product_id", "product_b")
    pairs = first.join(second, "order_id").filter("product_a < product_b").groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together"))
    for side in ("a", "b"):
        pairs = pairs.join(having.select(F.col("product_id").alias(f"product_{side}"), F.col("orders").alias(f"orders_{side}")), f"product_{side}")
    lift = F.col("orders_together") * n.scalar() / (F.col("orders_a") * F.col("orders_b"))
    return pairs.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


def customer_retention(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Buyers grouped by the month of their first paid order, followed month by month to the latest one."""
    paid = paid_orders(orders).filter(F.col("user_id").isNotNull() & F.col("created_at").isNotNull()).withColumn("month", month_of("created_at"))
    spent = items.groupBy("order_id").agg(F.sum(F.col("quantity") * F.col("unit_price")).alias("revenue"))
    monthly = paid.join(spent, "order_id", "left").groupBy("user_id", "month").agg(F.count("*").alias("orders"), F.sum("revenue").alias("revenue"))
    monthly = monthly.withColumn("cohort", F.min("month").over(Window.partitionBy("user_id")))
    found = monthly.groupBy("cohort", "month").agg(F.count("*").alias("active"), F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"))
    latest = paid.agg(F.max("month").alias("latest"))
    months = F.explode(F.sequence("cohort", latest.scalar(), F.expr("INTERVAL 1 MONTH"))).alias("month")
    cohorts = found.filter("cohort = month").select("cohort", F.col("active").alias("customers"))
    zero = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    return cohorts.select("cohort", "customers", months).join(found, ["cohort", "month"], "left").select(
        "cohort", "month", F.months_between("month", "cohort").cast("int").alias("months_since"), "customers",
        zero("active"), zero("orders"), F.coalesce("revenue", F.lit(0)).cast("decimal(31,2)").alias("revenue"),
        (F.coalesce("active", F.lit(0)) / F.col("customers")).alias("retention"),
    )


def current_provider_payments(provider: DataFrame) -> DataFrame:
    """The latest version of each provider payment, with the ``order_id`` it names (NULL if it names none)."""
    latest = provider.groupBy("id").agg(F.max_by(F.struct("external_reference", "status", "payload"), "valid_from").alias("v"))
    return latest.select("id", "v.*", positive_integer_text(F.col("v.external_reference")).alias("order_id"))


def audit_provider_payments(provider: DataFrame, orders: DataFrame, payments: DataFrame) -> DataFrame:
    """The provider's ledger against the shop's, one row and finding per order that the provider names."""
    amount = J.field(F.try_parse_json("payload"), "transaction_amount")
    amount = F.when(J.kind(amount) == "number", F.round(F.try_variant_get(amount, "$", "decimal(38,10)"), 2))
    approved = F.col("status") == "approved"
    total = lambda value, when: F.coalesce(F.sum(F.when(when, value)), F.lit(0)).cast("decimal(20,2)")
    paid = current_provider_payments(provider).filter(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.count_if(approved).alias("paid_count"), total(amount, approved).alias("paid_amount")
    )
    taken = payments.filter(approved & (F.col("method") == "mercadopago")).groupBy("order_id").agg(
        F.count("*").alias("recorded_count"), total(F.col("amount"), F.lit(True)).alias("recorded_amount")
    )
    known = orders.select(F.col("id").alias("order_id"), F.lit(True).alias("known"))
    rows = paid.join(taken, "order_id", "left").join(known, "order_id", "left").fillna(0, ["recorded_count"])
    rows = rows.withColumn("recorded_amount", F.coalesce("recorded_amount", F.lit(0)).cast("decimal(20,2)"))
    finding = (
        F.when(F.col("known").isNull(), "unknown_order")
        .when(F.col("paid_count") > 1, "paid_twice")
        .when((F.col("paid_count") == 1) & (F.col("recorded_count") == 0), "paid_not_recorded")
        .when((F.col("paid_count") == 0) & (F.col("recorded_count") > 0), "recorded_not_paid")
        .when(F.col("paid_amount") != F.col("recorded_amount"), "amount_differs")
        .otherwise("ok")
    )
    return rows.select("order_id", "paid_count", "paid_amount", "recorded_count", "recorded_amount", finding.alias("finding"))


def cart_conversion(versions: DataFrame, judged: DataFrame, products: DataFrame) -> DataFrame:
    """Per product, how many stays in a cart ended in an order, were dropped, or are still open.

    ``versions`` are the states of all cart lines, ``judged`` the checkout
    requests with ``accepted``.  A stay lasts from the add that creates a line
    to its deletion; it is ordered if its user checks out in between.
    """
    ends = F.when(F.count_if(F.col("to_seq").isNull()) == 0, F.max("to_seq"))
    stays = versions.groupBy("user_id", "product_id", F.col("line_id").alias("seq")).agg(ends.alias("end"))
    orders = judged.filter("accepted").select("user_id", "seq", F.lit(True).alias("order"))
    log = stays.unionByName(orders, allowMissingColumns=True)
    log = running(log, "user_id", "seq", USER_LOG_BLOCK, {}, {"next_order": ("min", F.when(F.col("order"), F.col("seq")))})
    ordered = F.col("next_order").isNotNull() & (F.col("end").isNull() | (F.col("next_order") < F.col("end")))
    stays = log.filter(F.col("order").isNull()).withColumn("ordered", ordered)
    per_user = stays.groupBy("product_id", "user_id").agg(
        F.count("*").alias("stays"), F.count_if("ordered").alias("ordered"), F.count_if(~F.col("ordered") & F.col("end").isNull()).alias("open")
    )
    counts = [F.sum(name).alias(name) for name in ("stays", "ordered", "open")]
    names = products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"))
    return per_user.groupBy("product_id").agg(F.count("*").alias("users"), *counts).join(names, "product_id").select(
        "product_id", "product_name", "users", "stays", "ordered", (F.col("stays") - F.col("ordered") - F.col("open")).alias("dropped"), "open",
        (F.col("ordered") / F.col("stays")).alias("conversion"),
    )


def demand_forecast(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Units per product and month: three past months forecast as a test, then the running month and the next two.

    A forecast is the mean of all earlier months, recent ones weighing more by
    one of ``HALF_LIVES``: the one that would have forecast the three months
    before best.  The running month is that of the latest paid order; nothing is
    learned from it.  Without any paid order there is nothing to return.
    """
    paid = paid_orders(orders).filter(F.col("created_at").isNotNull()).withColumn("month", month_of("created_at"))
    first, last = paid.agg(F.min("month"), F.max("month")).first()
    if last is None:
        return products.limit(0).select(
            F.col("id").alias("product_id"), F.lit(None).cast("date").alias("month"), F.lit(None).cast("boolean").alias("backtest"),
            F.lit(None).cast("bigint").alias("units"), F.lit(None).cast("double").alias("forecast"),
        )
    # Months are numbered from the first one with a paid order.
    now = 12 * (last.year - first.year) + last.month - first.month
    number = F.months_between("month", F.lit(first)).cast("int").alias("number")
    sold = items.join(paid.select("order_id", number), "order_id").groupBy("product_id", "number").agg(F.sum("quantity").alias("units"))

    def mean(until: int, half_life: float) -> Column:
        """Weighted mean of the months before number ``until``."""
        total = sum(0.5 ** ((until - m) / half_life) for m in range(until)) or 1.0
        weight = F.pow(F.lit(0.5), (F.lit(until) - F.col("number")) / F.lit(half_life))
        return F.sum(F.when(F.col("number") < until, F.col("units") * weight)) / total

    means = [mean(until, h).alias(f"mean_{until}_{i}") for until in (now - 6, now - 3, now) for i, h in enumerate(HALF_LIVES)]
    units = [F.sum(F.when(F.col("number") == m, F.col("units"))).alias(f"units_{m}") for m in range(now - 6, now)]
    known = products.select(F.col("id").alias("product_id"))
    history = cut_lineage(known.join(sold.groupBy("product_id").agg(*means, *units), "product_id", "left").fillna(0))

    def best(until: int) -> int:
        """The half-life whose forecast of the three months before ``until`` was closest."""
        error = lambda i: sum(F.pow(F.col(f"mean_{until - 3}_{i}") - F.col(f"units_{m}"), 2) for m in range(until - 3, until))
        errors = history.agg(*[F.coalesce(F.sum(error(i)), F.lit(0.0)) for i in range(len(HALF_LIVES))]).first()
        return min(range(len(HALF_LIVES)), key=lambda i: errors[i])

    tested, coming = F.col(f"mean_{now - 3}_{best(now - 3)}"), F.col(f"mean_{now}_{best(now)}")
    row = lambda m: F.struct(
        F.add_months(F.lit(last), m - now).alias("month"), F.lit(m < now).alias("backtest"),
        (F.col(f"units_{m}") if m < now else F.lit(None)).cast("bigint").alias("units"), (tested if m < now else coming).alias("forecast"),
    )
    return history.select("product_id", F.inline(F.array(*map(row, range(now - 3, now + 3)))))
