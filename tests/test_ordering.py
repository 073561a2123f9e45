"""Block-wise positions and running aggregates against plain windows, with one key holding a third of the rows."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from mostrador.functions import ordering


@pytest.fixture(scope="module")
def rows(spark):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 17)
    return spark.range(600).select(key.alias("key"), (F.col("id") * 7 % 600).alias("seq"), (F.hash("id") % 50).alias("value"))


@pytest.mark.parametrize("size", [1, 10, 10_000])
def test_running_aggregates_equal_plain_windows(rows, size):
    value = F.col("value").cast("bigint")
    got = ordering.running(rows, "key", "seq", size, {"total": ("sum", value), "top": ("max", value)}, {"low": ("min", value)})
    w = Window.partitionBy("key").orderBy("seq")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    expected = rows.select(
        "*", F.coalesce(F.sum(value).over(before), F.lit(0)).alias("total"), F.max(value).over(before).alias("top"),
        F.min(value).over(w.rowsBetween(1, Window.unboundedFollowing)).alias("low"),
    )
    assert sorted(got.collect(), key=str) == sorted(expected.collect(), key=str)


def test_positions_equal_plain_windows(rows):
    order = [F.col("value").desc(), F.col("seq")]
    got = ordering.position_in_group(rows, "key", F.floor(-F.col("value") / 8), order)
    expected = rows.withColumn("position", ordering.position_within(["key"], order))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_windows_of_running_aggregates_begin_with_their_partition(rows):
    """Spark adds up a frame that reaches to the end of its partition anew for every row, which a busy key cannot afford."""
    got = ordering.running(rows, "key", "seq", 10, {"total": ("sum", F.col("value"))}, {"low": ("min", F.col("value"))})
    plan = got._jdf.queryExecution().optimizedPlan().toString().lower()
    assert "unboundedpreceding" in plan and "unboundedfollowing" not in plan
