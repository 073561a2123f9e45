"""Public quote requests: validation, product matching and the two outbox messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mostrador.functions import jsonbody as J
from mostrador.functions.text import html_escape, is_email
from mostrador.operators.payments import positive_integer_text

# Shown in the staff table for a product without a category.
NO_CATEGORY = "Sin categoría"


def resolve_quotes(view: DataFrame, products: DataFrame) -> DataFrame:
    """Validate contact_quote requests and match their ids to visible products.

    Checks in order: invalid_email, no_products_selected, invalid_quantity,
    invalid_ids (no element is a positive integer), not_found (no id names a
    visible product).  Accepted requests give one row per matched product,
    numbered by name (binary order) then id; rejected ones a single row with
    their reason.
    """
    email = J.text(F.col("f_email"))
    ids = J.string_array(F.col("f_productIds"))
    qty = J.integer(F.col("f_quantity"))
    wanted = F.array_distinct(F.filter(F.transform(ids, lambda x: positive_integer_text(x)), lambda x: x.isNotNull()))
    reason = (
        F.when(~is_email(email), "invalid_email")
        .when(ids.isNull() | (F.size(ids) == 0), "no_products_selected")
        .when(qty.isNull() | (qty < 1), "invalid_quantity")
        .when(F.size(wanted) == 0, "invalid_ids")
    )
    q = view.select(
        "seq", email.alias("email"),
        F.when(qty.between(-(2**31), 2**31 - 1), qty.cast("int")).alias("quantity"),
        wanted.alias("__ids"), reason.alias("reason"),
    )
    visible = products.filter(F.col("visible")).select(F.col("id").alias("product_id"), "name", "price", "category_id")
    asked = q.filter(F.col("reason").isNull()).select("seq", "email", "quantity", F.explode("__ids").alias("product_id"))
    matched = asked.join(visible, "product_id")
    matched = matched.withColumn(
        "line_no", F.row_number().over(Window.partitionBy("seq").orderBy(F.col("name"), F.col("product_id")))
    )
    found = matched.select("seq", "email", "product_id", "name", "price", "quantity", "line_no", F.lit(None).cast("string").alias("reason"))
    none_found = q.filter(F.col("reason").isNull()).join(matched.select("seq").distinct(), "seq", "left_anti").withColumn(
        "reason", F.lit("not_found")
    )
    refused = q.filter(F.col("reason").isNotNull()).unionByName(none_found)
    refused = refused.select(
        "seq", "email", F.lit(None).cast("bigint").alias("product_id"), F.lit(None).cast("string").alias("name"),
        F.lit(None).cast("decimal(10,2)").alias("price"), "quantity", F.lit(None).cast("int").alias("line_no"), "reason",
    )
    return found.unionByName(refused)


def quote_lines_with_category(quotes: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    cats = categories.select(F.col("id").alias("__cid"), F.col("name").alias("category"))
    prods = products.select(F.col("id").alias("product_id"), "category_id")
    return (
        quotes.filter(F.col("reason").isNull())
        .join(prods, "product_id", "left")
        .join(cats, F.col("category_id") == F.col("__cid"), "left")
    )


def quote_messages(quotes: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Two outbox rows per accepted quote: the customer's product list and the staff table."""
    lines = quote_lines_with_category(quotes, products, categories)
    per = lines.groupBy("seq").agg(
        F.first("email").alias("email"), F.first("quantity").alias("quantity"),
        F.array_sort(F.collect_list(F.struct("line_no", "name", "category"))).alias("__lines"),
    )
    names = F.transform("__lines", lambda x: html_escape(x["name"]))
    cats = F.transform("__lines", lambda x: F.coalesce(html_escape(x["category"]), F.lit(NO_CATEGORY)))
    customer = per.select(
        "seq", F.lit("customer").alias("audience"), F.col("email").alias("to_email"), names.alias("products"),
        F.lit(None).cast("array<string>").alias("categories"), "quantity",
    )
    staff = per.select(
        "seq", F.lit("staff").alias("audience"), F.lit(None).cast("string").alias("to_email"), names.alias("products"),
        cats.alias("categories"), "quantity",
    )
    return customer.unionByName(staff)
