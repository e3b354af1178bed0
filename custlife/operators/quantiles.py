"""Exact quantiles without gathering a column into one task.

Spark's exact ``percentile`` aggregate merges every distinct value into one
map in one task, which does not survive a column of billions of values.
This helper finds order statistics in three distributed steps:

1. values are counted per distinct value (a partial aggregate), and a
   one-pass approximate sketch (``percentile_approx``) gives ``buckets - 1``
   equi-depth cut points;
2. distinct values are assigned to buckets by binary search on the cut
   points (``Bucketizer``, JVM side), and bucket totals give each bucket's
   first rank - a table of at most ``buckets`` rows;
3. only the buckets holding a wanted rank are sorted, each in its own task.

The cut points are a fixed-size array, so the only driver round trip has a
constant size.  Quantiles use linear interpolation between order statistics:
with sorted values ``x_0..x_(n-1)`` and ``h = (n - 1) p``, the quantile is
``x_floor(h) + (h - floor(h)) (x_(floor(h)+1) - x_floor(h))``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _order_statistics(df: DataFrame, column: str, probs: Sequence[float], buckets: int, extra: Sequence = ()):
    """The interpolated quantiles of ``column`` at ``probs``, plus ``extra`` aggregates.

    Returns ``(n, {p: q}, extra_row)``; ``extra`` aggregates, over the
    column named ``x`` (``column`` cast to double), are computed in the same
    pass as the sketch.
    """
    x = df.select(F.col(column).cast("double").alias("x"))
    present = x.filter(F.col("x").isNotNull())
    cut_probs = [i / buckets for i in range(1, buckets)]
    stats = x.agg(
        F.count("x").alias("__n"),
        F.percentile_approx("x", cut_probs, 10000).alias("__cuts"),
        *extra,
    ).first()
    n = stats["__n"]
    probs = [float(p) for p in probs]
    if n == 0:
        return n, {p: None for p in probs}, stats

    vc = present.groupBy("x").agg(F.count(F.lit(1)).alias("c"))
    cuts = sorted(set(float(c) for c in stats["__cuts"] or []))
    splits = [-math.inf, *cuts, math.inf]
    vb = Bucketizer(splits=splits, inputCol="x", outputCol="b").transform(vc)
    vb = vb.withColumn("b", F.col("b").cast("int"))

    totals = vb.groupBy("b").agg(F.sum("c").alias("bc"))
    totals = totals.withColumn("start", F.sum("bc").over(Window.orderBy("b")) - F.col("bc"))

    spark = df.sparkSession
    ranks = sorted({r for p in probs for r in (math.floor((n - 1) * p), min(math.floor((n - 1) * p) + 1, n - 1))})
    wanted = spark.createDataFrame([(r,) for r in ranks], "r long")
    where = wanted.crossJoin(F.broadcast(totals)).filter(
        (F.col("r") >= F.col("start")) & (F.col("r") < F.col("start") + F.col("bc"))
    )
    where = where.select("r", "b", "start")

    inside = vb.join(F.broadcast(where.select("b").distinct()), "b", "left_semi")
    by_value = Window.partitionBy("b").orderBy("x")
    inside = inside.withColumn("hi", F.sum("c").over(by_value)).withColumn("lo", F.col("hi") - F.col("c"))
    at = where.join(inside, "b").filter(
        (F.col("r") - F.col("start") >= F.col("lo")) & (F.col("r") - F.col("start") < F.col("hi"))
    )
    values = {row["r"]: row["x"] for row in at.select("r", "x").collect()}

    out = {}
    for p in probs:
        h = (n - 1) * p
        lo = math.floor(h)
        hi = min(lo + 1, n - 1)
        out[p] = values[lo] + (h - lo) * (values[hi] - values[lo])
    return n, out, stats


def exact_quantiles(df: DataFrame, column: str, probs: Sequence[float], buckets: int = 256) -> DataFrame:
    """One row per ``p`` in ``probs``: ``p`` and the interpolated quantile ``q``.

    NULL values are ignored; ``q`` is NULL when there is no value.
    """
    _, q, _ = _order_statistics(df, column, probs, buckets)
    return df.sparkSession.createDataFrame([(p, v) for p, v in q.items()], "p double, q double")


def numeric_summary(df: DataFrame, column: str, buckets: int = 256) -> DataFrame:
    """Minimum, quartiles (interpolated), mean, maximum and missing count of a column.

    The moments share the pass that builds the quantile sketch.
    """
    x = F.col("x")
    extra = [
        F.min(x).alias("min_value"),
        F.avg(x).alias("mean_value"),
        F.max(x).alias("max_value"),
        F.count_if(x.isNull()).alias("n_missing"),
    ]
    _, q, s = _order_statistics(df, column, [0.25, 0.5, 0.75], buckets, extra)
    row = (s["min_value"], q[0.25], q[0.5], s["mean_value"], q[0.75], s["max_value"], int(s["n_missing"]))
    schema = (
        "min_value double, q1 double, median double, mean_value double, q3 double, max_value double, n_missing bigint"
    )
    return df.sparkSession.createDataFrame([row], schema)
