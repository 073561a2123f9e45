"""Data-quality report of the stored tables against the shop's declared rules.

Keys, uniqueness, required columns, text lengths and references, as the
shop's schema declares them, become one violations table.  All rules that a row
breaks by itself are judged in one pass over its table; repeated keys are
grouped counts and missing references anti joins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Required columns per table.
NOT_NULL = {
    "shop_users": ("name", "email"),
    "products": ("name", "price"),
    "order_items": ("quantity", "unit_price"),
    "payments": ("amount",),
    "categories": ("name",),
}

# Longest allowed text, in characters, per (table, column).
MAX_LENGTH = {
    ("shop_users", "name"): 100,
    ("shop_users", "email"): 100,
    ("shop_users", "role"): 20,
    ("products", "name"): 100,
    ("categories", "name"): 100,
    ("shop_orders", "status"): 20,
    ("payments", "method"): 20,
    ("payments", "status"): 20,
}

# (table, column) -> referenced table; the reference is to that table's id.
REFERENCES = {
    ("products", "category_id"): "categories",
    ("shop_orders", "user_id"): "shop_users",
    ("order_items", "order_id"): "shop_orders",
    ("order_items", "product_id"): "products",
    ("payments", "order_id"): "shop_orders",
}


def _rows(df: DataFrame, table: str, rule: str, column: str) -> DataFrame:
    return df.select(
        F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), F.lit(column).alias("column"),
        F.col("id").cast("string").alias("row_key"),
    )


def _broken_rows(df: DataFrame, table: str, rules: list[tuple[Column, str, str]]) -> DataFrame:
    """One row per rule (condition, name, column) that a row of ``df`` breaks, in a single pass."""
    found = [F.when(condition, F.struct(F.lit(rule).alias("rule"), F.lit(column).alias("column"))) for condition, rule, column in rules]
    rows = df.select(F.col("id").cast("string").alias("row_key"), F.explode(F.array_compact(F.array(*found))).alias("broken"))
    return rows.select(F.lit(table).alias("table_name"), "broken.rule", "broken.column", "row_key")


def audit_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (table_name, rule, column, row_key) violation.

    Rules: pk_duplicate (one row per repeated id), not_null, unique_email,
    too_long, fk_missing (a non-null reference with no target).
    """
    parts = []
    for name, df in tables.items():
        dup = df.groupBy("id").count().filter(F.col("count") > 1)
        parts.append(_rows(dup, name, "pk_duplicate", "id"))
        broken = [(F.col(c).isNull(), "not_null", c) for c in NOT_NULL.get(name, ())]
        broken += [(F.char_length(c) > limit, "too_long", c) for (table, c), limit in MAX_LENGTH.items() if table == name]
        if broken:
            parts.append(_broken_rows(df, name, broken))
    users = tables["shop_users"]
    taken = users.filter(F.col("email").isNotNull()).groupBy("email").agg(F.count(F.lit(1)).alias("__n")).filter("__n > 1")
    parts.append(_rows(users.join(taken, "email", "left_semi"), "shop_users", "unique_email", "email"))
    for (name, c), target in REFERENCES.items():
        ids = tables[target].select(F.col("id").alias(c))
        missing = tables[name].filter(F.col(c).isNotNull()).join(ids, c, "left_anti")
        parts.append(_rows(missing, name, "fk_missing", c))
    return reduce(DataFrame.unionByName, parts).distinct()
