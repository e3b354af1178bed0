"""Distributions of scores and values, as tables rather than charts.

The histograms follow the charts' binning: about ``ceil(log2(n) + 1)``
bins (Sturges' rule) with edges at round numbers (1, 2 or 5 times a power of
ten) at the width nearest to the exact one, right-closed bins with the lowest edge included in the first bin.
The edges come from a one-row aggregate (count, min, max) cross-joined by
broadcast; every value is binned by a Column expression and the bins are a
grouped count.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _nice_width(span: Column, bins: Column) -> Column:
    raw = span / bins
    unit = F.pow(F.lit(10.0), F.floor(F.log10(raw)))
    frac = raw / unit
    nice = F.when(frac <= 1.4, 1.0).when(frac <= 2.8, 2.0).when(frac <= 7, 5.0).otherwise(10.0)
    return nice * unit


def histogram(df: DataFrame, column: str, bins: int | None = None, measure: str | None = None) -> DataFrame:
    """Bin counts of ``column``: ``measure, bin, lower, upper, count``, empty bins included.

    NULL values are left out.  A constant column gives a single bin.  Bin
    positions are rounded first, so a value on an edge stays in the lower bin.
    """
    x = df.select(F.col(column).cast("double").alias("x")).filter(F.col("x").isNotNull() & ~F.isnan("x"))
    s = x.agg(F.count(F.lit(1)).alias("n"), F.min("x").alias("lo"), F.max("x").alias("hi")).filter("n > 0")
    k = F.lit(float(bins)) if bins else F.ceil(F.log2(F.col("n")) + 1).cast("double")
    span = F.col("hi") - F.col("lo")
    s = s.withColumn("width", F.when(span > 0, _nice_width(span, k)).otherwise(F.lit(1.0)))
    s = s.withColumn("start", F.floor(F.round(F.col("lo") / F.col("width"), 6)) * F.col("width"))

    def bin_of(value: str) -> Column:
        place = F.round((F.col(value) - F.col("start")) / F.col("width"), 6)
        return F.greatest(F.ceil(place), F.lit(1)).cast("int")

    counts = x.crossJoin(F.broadcast(s)).groupBy(bin_of("x").alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    every = s.select("start", "width", F.explode(F.sequence(F.lit(1), bin_of("hi"))).alias("bin"))
    return every.join(counts, "bin", "left").select(
        F.lit(measure or column).alias("measure"),
        "bin",
        (F.col("start") + (F.col("bin") - 1) * F.col("width")).alias("lower"),
        (F.col("start") + F.col("bin") * F.col("width")).alias("upper"),
        F.coalesce("count", F.lit(0)).cast("long").alias("count"),
    )


def histograms(parts: Sequence[tuple]) -> DataFrame:
    """Histograms of several ``(measure, frame, column[, bins])`` in one table."""
    tables = [histogram(frame, column, *bins, measure=measure) for measure, frame, column, *bins in parts]
    return reduce(DataFrame.unionByName, tables)
