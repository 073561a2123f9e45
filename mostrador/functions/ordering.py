"""Row positions: per-key ranks and a distributed global rank.

A global ``row_number()`` without ``partitionBy`` moves every row into one
task.  ``global_position`` instead range-partitions the rows with a sort, counts
rows per sorted partition (one small row per partition), and adds each
partition's offset to the row's index inside it, so the work stays spread over
all partitions however large the table is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mostrador.functions.lineage import cut_lineage

_INDEX_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def position_within(keys: Sequence[str | Column], order: Sequence[Column]) -> Column:
    """1-based position of a row among rows sharing ``keys``, in ``order``."""
    return F.row_number().over(Window.partitionBy(*keys).orderBy(*order))


def global_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add ``name``: the 1-based position of each row in the total ``order``.

    ``order`` must break every tie (end it with a unique key) so the result is
    deterministic.  The sorted rows are checkpointed once so that counting and
    numbering see the same partitions even if a task is retried.
    """
    cols = df.columns
    rid = "__row_id"
    sorted_rows = cut_lineage(df.orderBy(*order).withColumn(rid, F.monotonically_increasing_id()))
    part = F.shiftright(F.col(rid), _INDEX_BITS)
    index = F.col(rid).bitwiseAND(F.lit((1 << _INDEX_BITS) - 1))
    # One row per sorted partition: bounded by the partition count, so broadcasting it is safe.
    offsets = (
        sorted_rows.groupBy(part.alias("__part"))
        .agg(F.count(F.lit(1)).alias("__n"))
        .select(
            "__part",
            F.coalesce(
                F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0),
            ).alias("__offset"),
        )
    )
    return (
        sorted_rows.join(F.broadcast(offsets), part == F.col("__part"))
        .select(*[F.col(c) for c in cols], (F.col("__offset") + index + 1).cast("bigint").alias(name))
    )


def position_in_group(df: DataFrame, key: str, block: Column, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add ``name``: the 1-based position of each row among rows with the same ``key``, in ``order``.

    ``block`` must not decrease along ``order``.  Rows are ranked inside each
    (key, block), and the number of rows in the key's earlier blocks is added,
    so a key with a large share of the rows is spread over many tasks.
    """
    rows = df.withColumn("__block", block)
    sizes = rows.groupBy(key, "__block").agg(F.count(F.lit(1)).alias("__n"))
    earlier = F.sum("__n").over(Window.partitionBy(key).orderBy("__block").rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select(key, "__block", F.coalesce(earlier, F.lit(0)).alias("__offset"))
    ranked = rows.withColumn("__rank", position_within([key, "__block"], order)).join(offsets, [key, "__block"])
    return ranked.select(*df.columns, (F.col("__offset") + F.col("__rank")).cast("bigint").alias(name))


_COMBINE = {"sum": F.sum, "max": F.max, "min": F.min}
_MERGE = {"sum": lambda a, b: a + b, "max": F.greatest, "min": F.least}
_BEFORE = (Window.unboundedPreceding, -1)


def block_of(order: str, size: int) -> Column:
    """The block of ``size`` consecutive values that the whole number ``order`` falls into."""
    return F.floor(F.col(order) / size).cast("bigint")


def running(
    df: DataFrame, key: str, order: str, block_size: int,
    before: dict[str, tuple[str, Column]], after: dict[str, tuple[str, Column]] | None = None,
) -> DataFrame:
    """Add, per entry ``name: (fn, value)``, ``fn`` (sum, max or min) of ``value`` over the rows
    with the same ``key`` and a smaller (``before``) or larger (``after``) whole number ``order``.

    Computed in two levels so that one busy key is never handled by a single
    task: a window inside each (key, block of ``order``) covers the rows of the
    same block, and a window over the per-block totals (one small row per
    block) covers the other blocks.  A sum over no rows is 0; a max or min over
    no rows is NULL.

    Rows ahead are those behind in descending order: a frame that ends with its
    partition is added up anew for every row, one that begins with it is not.
    """
    parts = [(n, fn, v, F.asc) for n, (fn, v) in before.items()] + [(n, fn, v, F.desc) for n, (fn, v) in (after or {}).items()]
    rows = df.withColumn("__block", block_of(order, block_size))
    inner = Window.partitionBy(key, "__block")
    out = rows.select("*", *[_COMBINE[fn](v).over(inner.orderBy(way(order)).rangeBetween(*_BEFORE)).alias(f"__in_{n}") for n, fn, v, way in parts])
    totals = rows.groupBy(key, "__block").agg(*[_COMBINE[fn](v).alias(f"__tot_{n}") for n, fn, v, _ in parts])
    blocks = Window.partitionBy(key)
    offsets = totals.select(
        key, "__block", *[_COMBINE[fn](f"__tot_{n}").over(blocks.orderBy(way("__block")).rowsBetween(*_BEFORE)).alias(f"__off_{n}") for n, fn, _, way in parts]
    )
    merged = []
    for n, fn, _, _ in parts:
        a, b = F.col(f"__in_{n}"), F.col(f"__off_{n}")
        value = (F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))) if fn == "sum" else _MERGE[fn](a, b)
        merged.append(value.alias(n))
    return out.join(offsets, [key, "__block"]).select(*[F.col(c) for c in df.columns], *merged)


def spans_around(points: DataFrame, spans: DataFrame, key: str, member: str, block_size: int) -> DataFrame:
    """Each point with every span of its ``key`` around it: from_seq < seq < to_seq (NULL: without end).

    ``points`` has ``key`` and ``seq``; (``key``, ``member``, ``from_seq``)
    names a span.  Points are numbered per key; a span finds the first and last
    number inside it and is repeated for exactly those, so the work grows with
    the matches and not with all pairs of a busy key.
    """
    named = spans.withColumn("__span", F.concat_ws(":", F.col(member).cast("string"), F.col("from_seq").cast("string")))
    mark = lambda df, seq, point, end: df.select(key, F.col(seq).alias("seq"), F.lit(point).alias("__point"), "__span", F.lit(end).alias("__end"))
    markers = (
        mark(points.withColumn("__span", F.lit(None).cast("string")), "seq", 1, None)
        .unionByName(mark(named, "from_seq", 0, "from"))
        .unionByName(mark(named.filter(F.col("to_seq").isNotNull()), "to_seq", 0, "to"))
    )
    markers = running(markers, key, "seq", block_size, {"__before": ("sum", F.col("__point"))})
    totals = markers.groupBy(key).agg(F.sum("__point").alias("__total"))
    numbered = markers.filter(F.col("__point") == 1).select(key, "seq", (F.col("__before") + 1).alias("__k"))
    bounds = (
        markers.filter(F.col("__point") == 0)
        .groupBy(key, "__span")
        .agg(
            F.max(F.when(F.col("__end") == "from", F.col("__before") + 1)).alias("__first"),
            F.max(F.when(F.col("__end") == "to", F.col("__before"))).alias("__last"),
        )
        .join(totals, key)
        .select(key, "__span", "__first", F.coalesce("__last", "__total").alias("__last"))
        .filter("__last >= __first")
    )
    covering = bounds.join(named, [key, "__span"]).withColumn("__k", F.explode(F.sequence("__first", "__last")))
    return covering.join(numbered, [key, "__k"]).select("seq", *spans.columns)
