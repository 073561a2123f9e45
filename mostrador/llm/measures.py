"""Words, lines and marks of a text as column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\f\r"
SYMBOLS = "[#*$%&|<>]"
WINDOW = 8


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often a lambda in ``body`` refers to it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    """The text's words (runs of characters other than white space); none for null."""
    inner = F.btrim(text, F.lit(SPACE))
    return F.when(F.coalesce(inner, F.lit("")) == "", F.array().cast("array<string>")).otherwise(F.split(inner, "[\\x20\\x09-\\x0D]+"))


def n_symbols(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(SYMBOLS)), F.lit(0)).cast("bigint")


def n_repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: F.btrim(line, F.lit(SPACE)) != "")
    return let(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("bigint"))


def n_repeated_words(found: Column) -> Column:
    """Words inside windows of ``WINDOW`` words that the list ``found`` has twice or more."""
    hashed = F.transform(found, lambda w: F.xxhash64(w))
    starts = F.when(F.size(found) >= WINDOW, F.sequence(F.lit(1), F.size(found) - WINDOW + 1)).otherwise(F.array().cast("array<int>"))
    windows = let(hashed, lambda h: F.transform(starts, lambda i: F.xxhash64(F.slice(h, i, WINDOW))))

    def covered(all_windows: Column) -> Column:
        """Sort windows by hash, keep those that equal a neighbour, and add up what they cover from left to right."""
        pairs = F.array_sort(F.transform(all_windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = let(
            pairs,
            lambda s: F.filter(s, lambda x, k: (F.get(s, k - 1)["h"] == x["h"]) | F.coalesce(F.get(s, k + 1)["h"] == x["h"], F.lit(False))),
        )
        start = F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last"))
        add = lambda sofar, i: F.struct((sofar["n"] + F.least(F.lit(WINDOW), i - sofar["last"])).alias("n"), i.alias("last"))
        return F.aggregate(F.array_sort(F.transform(repeated, lambda x: x["i"])), start, add, lambda sofar: sofar["n"])

    count = let(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(0))
    return count.cast("bigint")
