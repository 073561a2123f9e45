"""Carts and wishlists rebuilt from their command logs.

A cart line's final state follows from its own commands plus the user's
clear-cart commands, so the replay is a per-line computation rather than a
sequential loop:

* the last delete of the line (a remove, a set to 0, or a clear of the user's
  whole cart) wipes everything before it;
* the first add after it creates the line and dates it;
* the last set after that add overwrites the quantity, and later adds sum on.

Commands are hash-partitioned once by (user_id, product_id); every later step
(deduplication, validation, the per-line aggregates) reuses that partitioning.
Product existence is checked on the distinct (user, product) pairs, not on
each command, so a best-selling product does not pile up in one join task.
A user's clears are reduced to one row per user before they meet the lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mostrador.functions.lineage import cut_lineage
from mostrador.functions.ordering import position_within, spans_around
from mostrador.functions.text import MOST

CART_OPS = ("add", "set", "remove", "clear")
WISHLIST_OPS = ("add", "remove")
CART_COLUMNS = ("user_id", "product_id", "quantity", "created_at", "line_id")
_NO_SEQ = -(2**63)  # below every seq
PRODUCT_LOG_BLOCK = 65536  # seq numbers per block when a product's wishes meet its changes


def dedupe_commands(log: DataFrame, *keys: str) -> DataFrame:
    """Keep one row per seq (repeated rows of one seq are copies), partitioned by ``keys``."""
    return log.repartition(*keys).dropDuplicates([*keys, "seq"])


def _known_pairs(pairs: DataFrame, products: DataFrame) -> DataFrame:
    """The (user_id, product_id) pairs whose product exists, flagged ``__known``."""
    ids = products.select(F.col("id").alias("product_id"))
    return pairs.join(ids, "product_id", "left_semi").withColumn("__known", F.lit(True))


def check_cart_commands(commands: DataFrame, products: DataFrame) -> DataFrame:
    """Deduplicated cart commands with ``reason``: NULL when valid, else why it is refused.

    Checks in order: bad_op (op not exactly add, set, remove or clear),
    missing_product, bad_quantity (add needs > 0, set needs >= 0),
    unknown_product (an add naming no product; hidden products are fine).
    """
    c = dedupe_commands(commands, "user_id", "product_id")
    op, qty = F.col("op"), F.col("quantity")
    reason = (
        F.when(op.isNull() | ~op.isin(*CART_OPS), "bad_op")
        .when((op != "clear") & F.col("product_id").isNull(), "missing_product")
        .when((op == "add") & (qty.isNull() | (qty <= 0)), "bad_quantity")
        .when((op == "set") & (qty.isNull() | (qty < 0)), "bad_quantity")
    )
    c = c.withColumn("reason", reason)
    adds = c.filter((F.col("op") == "add") & F.col("reason").isNull()).select("user_id", "product_id").distinct()
    c = c.join(_known_pairs(adds, products), ["user_id", "product_id"], "left")
    missing = (F.col("op") == "add") & F.col("__known").isNull()
    return c.withColumn("reason", F.coalesce("reason", F.when(missing, "unknown_product"))).drop("__known")


def rejected(checked: DataFrame) -> DataFrame:
    """seq and reason of every refused command."""
    return checked.filter(F.col("reason").isNotNull()).select("seq", "reason")


def carts_from_checked(checked: DataFrame) -> DataFrame:
    """Final carts from validated cart commands, starting from empty carts."""
    valid = checked.filter(F.col("reason").isNull())
    op, qty = F.col("op"), F.col("quantity")
    last_clear = (
        valid.filter(op == "clear").groupBy("user_id").agg(F.max("seq").alias("__last_clear"))
    )
    pairs = valid.filter(op != "clear")
    is_delete = (op == "remove") | ((op == "set") & (qty == 0))
    cut = (
        pairs.groupBy("user_id", "product_id")
        .agg(F.max(F.when(is_delete, F.col("seq"))).alias("__last_delete"))
        .join(last_clear, "user_id", "left")
        .select(
            "user_id", "product_id",
            F.coalesce(F.greatest("__last_delete", "__last_clear"), F.lit(_NO_SEQ).cast("bigint")).alias("__cut"),
        )
    )
    live = pairs.join(cut, ["user_id", "product_id"]).filter(F.col("seq") > F.col("__cut"))
    line = Window.partitionBy("user_id", "product_id")
    live = live.withColumn("__last_set", F.max(F.when(op == "set", F.struct("seq", "quantity"))).over(line))
    first_add = F.min(F.when(op == "add", F.struct("seq", "ts", "quantity")))
    after_set = (op == "add") & (F.col("seq") > F.col("__last_set.seq"))
    agg = live.groupBy("user_id", "product_id").agg(
        first_add.alias("first"),
        F.first("__last_set").alias("last_set"),
        F.sum(F.when(op == "add", qty)).alias("all_adds"),
        F.sum(F.when(after_set, qty)).alias("adds_after_set"),
    )
    agg = agg.filter(F.col("first").isNotNull())
    set_counts = F.col("last_set").isNotNull() & (F.col("last_set.seq") > F.col("first.seq"))
    quantity = F.when(
        set_counts, F.col("last_set.quantity") + F.coalesce("adds_after_set", F.lit(0))
    ).otherwise(F.col("all_adds"))
    return agg.select(
        "user_id", "product_id",
        F.least(quantity, F.lit(MOST)).cast("int").alias("quantity"),
        F.col("first.ts").alias("created_at"),
        F.col("first.seq").alias("line_id"),
    )


def replay_carts(commands: DataFrame, products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rebuild every cart from the ordered cart command log; returns (carts, rejected).

    The validated log feeds several branches (clears, deletes, adds, refusals);
    it is materialised once, keeping its (user, product) partitioning, so the
    command log is scanned and shuffled a single time.
    """
    checked = cut_lineage(check_cart_commands(commands, products))
    return carts_from_checked(checked), rejected(checked)


def cart_add(commands: DataFrame, products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fold the valid add commands into carts (sum per line, first add dates it)."""
    return replay_carts(commands.filter(F.col("op") == "add"), products)


def cart_set(cart: DataFrame, commands: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply set-quantity commands to existing lines: overwrite, delete at zero, never insert.

    On a snapshot without adds in between, a line with any zero set is gone,
    otherwise it takes its last set's quantity.
    """
    sets = dedupe_commands(commands.filter(F.col("op") == "set"), "user_id", "product_id")
    qty = F.col("quantity")
    sets = sets.withColumn(
        "reason",
        F.when(F.col("product_id").isNull(), "missing_product").when(qty.isNull() | (qty < 0), "bad_quantity"),
    )
    per_line = (
        sets.filter(F.col("reason").isNull())
        .groupBy("user_id", "product_id")
        .agg(F.max(F.struct("seq", "quantity")).alias("__last"), F.max(F.when(qty == 0, True)).alias("__zero"))
    )
    out = cart.join(per_line, ["user_id", "product_id"], "left").filter(F.col("__zero").isNull())
    return (
        out.select(
            "user_id", "product_id",
            F.coalesce(F.col("__last.quantity"), F.col("quantity")).alias("quantity"),
            "created_at", "line_id",
        ),
        rejected(sets),
    )


def cart_remove(cart: DataFrame, commands: DataFrame) -> DataFrame:
    """Drop the lines named by remove commands; removing an absent line does nothing."""
    removes = commands.filter((F.col("op") == "remove") & F.col("product_id").isNotNull()).select(
        "user_id", "product_id"
    )
    return cart.join(removes, ["user_id", "product_id"], "left_anti")


def cart_clear(cart: DataFrame, commands: DataFrame) -> DataFrame:
    """Drop all lines of users who sent a clear-cart command."""
    clears = commands.filter(F.col("op") == "clear").select("user_id")
    return cart.join(clears, "user_id", "left_anti")


def cart_lines(cart: DataFrame, products: DataFrame) -> DataFrame:
    """Cart lines with the product's current name, price, image and stock, newest first per user."""
    prods = products.select(
        F.col("id").alias("product_id"), "name", "price", "image_url", "stock"
    )
    lines = cart.join(prods, "product_id")
    return lines.select(
        "user_id", "product_id", "quantity",
        F.col("created_at").alias("added_at"),
        "name", "price", "image_url", "stock",
        (F.col("price") * F.col("quantity")).alias("subtotal"),
        position_within(["user_id"], [F.col("created_at").desc_nulls_last(), F.col("product_id")]).alias("position"),
    )


def cart_valuation(cart: DataFrame, products: DataFrame) -> DataFrame:
    """Per user: line count, units, total at current prices, and lines stock cannot cover."""
    prods = products.select(F.col("id").alias("product_id"), "price", "stock")
    lines = cart.join(prods, "product_id")
    short = F.col("quantity") > F.coalesce(F.col("stock"), F.lit(0))
    return lines.groupBy("user_id").agg(
        F.count(F.lit(1)).cast("int").alias("lines"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum(F.col("price") * F.col("quantity")).cast("decimal(31,2)").alias("total"),
        F.count(F.when(short, True)).cast("int").alias("short_lines"),
    )


def check_wishlist_commands(commands: DataFrame, products: DataFrame) -> DataFrame:
    """Deduplicated wishlist commands with ``reason`` (bad_op, missing_product, unknown_product)."""
    c = dedupe_commands(commands, "user_id", "product_id")
    op = F.col("op")
    c = c.withColumn(
        "reason",
        F.when(op.isNull() | ~op.isin(*WISHLIST_OPS), "bad_op").when(F.col("product_id").isNull(), "missing_product"),
    )
    adds = c.filter((op == "add") & F.col("reason").isNull()).select("user_id", "product_id").distinct()
    c = c.join(_known_pairs(adds, products), ["user_id", "product_id"], "left")
    missing = (op == "add") & F.col("__known").isNull()
    return c.withColumn("reason", F.coalesce("reason", F.when(missing, "unknown_product"))).drop("__known")


def replay_wishlists(commands: DataFrame, products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rebuild wishlists: a pair is present if it has a valid add after its last remove.

    The first such add dates it.  Returns (wishlists, rejected).
    """
    checked = cut_lineage(check_wishlist_commands(commands, products))
    valid = checked.filter(F.col("reason").isNull())
    op = F.col("op")
    last_remove = F.max(F.when(op == "remove", F.col("seq"))).over(Window.partitionBy("user_id", "product_id"))
    live = valid.withColumn("__last_remove", last_remove).filter(op == "add")
    live = live.filter(F.col("__last_remove").isNull() | (F.col("seq") > F.col("__last_remove")))
    first = live.groupBy("user_id", "product_id").agg(F.min(F.struct("seq", "ts")).alias("first"))
    wishes = first.select(
        "user_id", "product_id", F.col("first.ts").alias("added_at"), F.col("first.seq").alias("line_id")
    )
    return wishes, rejected(checked)


def wishlist_spans(commands: DataFrame, products: DataFrame) -> DataFrame:
    """When each user wished for each product: after ``from_seq`` until ``to_seq`` (NULL: still)."""
    valid = check_wishlist_commands(commands, products).filter(F.col("reason").isNull())
    pair = Window.partitionBy("user_id", "product_id").orderBy("seq")
    removal = F.when(F.col("op") == "remove", F.col("seq"))
    valid = valid.withColumn("to_seq", F.min(removal).over(pair.rowsBetween(1, Window.unboundedFollowing)))
    # Adds before the same removal belong to one wish.
    return valid.filter(F.col("op") == "add").groupBy("user_id", "product_id", "to_seq").agg(F.min("seq").alias("from_seq"))


def wishlist_alerts(wishes: DataFrame, versions: DataFrame) -> DataFrame:
    """Who wished for a product at the moment it became cheaper or came back in stock.

    ``wishes`` comes from :func:`wishlist_spans`, ``versions`` is the history of
    all products' prices and stocks.
    """
    in_order = Window.partitionBy("product_id").orderBy("version")
    before = lambda name: F.lag(name).over(in_order)
    news = versions.select(
        "product_id", F.col("version") > 1, F.col("from_seq").alias("seq"), F.col("from_ts").alias("alerted_at"),
        F.coalesce(F.col("price") < before("price"), F.lit(False)).alias("price_dropped"),
        (F.coalesce(F.col("stock") > 0, F.lit(False)) & (F.coalesce(before("stock"), F.lit(0)) <= 0)).alias("back_in_stock"),
        before("price").alias("old_price"), F.col("price").alias("new_price"),
    ).toDF("product_id", "is_change", "seq", "alerted_at", "price_dropped", "back_in_stock", "old_price", "new_price")
    news = cut_lineage(news.filter("is_change and (price_dropped or back_in_stock)").drop("is_change"))
    told = spans_around(news.select("product_id", "seq"), wishes, "product_id", "user_id", PRODUCT_LOG_BLOCK)
    return told.select("user_id", "product_id", "seq").join(news, ["product_id", "seq"]).select(
        "user_id", "product_id", "seq", "alerted_at", "price_dropped", "back_in_stock", "old_price", "new_price"
    )


def wishlist_lines(wishlist: DataFrame, products: DataFrame) -> DataFrame:
    """Wished products with current name, price and image, newest first per user."""
    prods = products.select(F.col("id").alias("product_id"), "name", "price", "image_url")
    return wishlist.join(prods, "product_id").select(
        "user_id", "product_id", "added_at", "name", "price", "image_url",
        position_within(["user_id"], [F.col("added_at").desc_nulls_last(), F.col("product_id")]).alias("position"),
    )


def wishlist_popularity(wishlist: DataFrame, products: DataFrame) -> DataFrame:
    """Products ranked by how many users wish for them; unwished products are absent."""
    from mostrador.functions.ordering import global_position

    counts = wishlist.filter(F.col("user_id").isNotNull()).groupBy("product_id").agg(
        F.count("user_id").alias("wishlist_count")
    )
    prods = products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"))
    rows = counts.join(prods, "product_id").select("product_id", "product_name", "wishlist_count")
    return global_position(rows, [F.col("wishlist_count").desc(), F.col("product_id")])
