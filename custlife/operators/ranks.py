"""Exact ranks of every row without a window over all rows.

Values are counted first, so a frequent value is one row.  A sketch of the
distinct values gives cut points, the ranges between them get running totals
(a table of a few hundred rows), and only inside a range are values sorted.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from custlife.config import stored
from custlife.functions.columns import null_safe_join
from custlife.operators.lifetimes import CUSTOMER_LIFETIMES_SQL

RANGES = 512


def totals_below(values: DataFrame, value: str, counts: Sequence[str], ranges: int = RANGES) -> DataFrame:
    """Adds ``<count>_below`` for each of ``counts``: its sum over all rows with a smaller ``value``.

    ``values`` has one row for each value, none of them NULL, and is read twice.
    """
    place = values.withColumn("__place", F.col(value).cast("double"))
    cuts = place.agg(F.percentile_approx("__place", [i / ranges for i in range(1, ranges)], 10_000)).first()[0]
    ranged = Bucketizer(splits=[-math.inf, *sorted(set(cuts or [0.0])), math.inf], inputCol="__place", outputCol="__range").transform(place)
    totals = ranged.groupBy("__range").agg(*[F.sum(c).alias(f"__{c}") for c in counts])
    lower = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("__range", *[F.coalesce(F.sum(f"__{c}").over(lower), F.lit(0)).alias(f"__{c}") for c in counts])
    before = Window.partitionBy("__range").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    out = ranged.join(F.broadcast(starts), "__range")
    for c in counts:
        out = out.withColumn(f"{c}_below", F.col(f"__{c}") + F.coalesce(F.sum(c).over(before), F.lit(0)))
    return out.select(*values.columns, *[f"{c}_below" for c in counts])


def with_rank_group(df: DataFrame, value: str, groups: int, out: str) -> DataFrame:
    """Adds ``out``: ``1 + floor(groups * w / n)`` with ``w`` rows of a smaller ``value`` among ``n``.

    Equal values are in one group; rows with a NULL value get NULL and do not count.
    """
    counts = stored(df.filter(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("n")), "value_counts")
    total = counts.agg(F.sum("n").alias("__total"))
    ranked = totals_below(counts, value, ["n"]).crossJoin(F.broadcast(total))
    group = F.expr(f"n_below * {int(groups)} div __total")
    return null_safe_join(df, ranked.select(value, (group + 1).cast("int").alias(out)), [value], "left")


def rfm_scores(lifetimes: DataFrame, groups: int = 5) -> DataFrame:
    """Each customer's recency, frequency and money, each with a score from 1 (worst) to ``groups``.

    Customers with equal values get equal scores.
    """
    scored = lifetimes.select("custKey", "currentperiod", "npurchases", "histvalue", (-F.col("currentperiod")).alias("__recency"))
    scored = stored(scored, "customer_measures")
    for measure, score in (("__recency", "r_score"), ("npurchases", "f_score"), ("histvalue", "m_score")):
        scored = with_rank_group(scored, measure, groups, score)
    return scored.drop("__recency")


# DuckDB SQL of the same scores, by a full sort for each measure.
RFM_SEGMENTS_SQL = f"""
SELECT custKey, currentperiod, npurchases, histvalue,
       CAST(1 + 5 * (rank() OVER (ORDER BY currentperiod DESC) - 1) // COUNT(*) OVER () AS INTEGER) AS r_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY npurchases) - 1) // COUNT(*) OVER () AS INTEGER) AS f_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY histvalue) - 1) // COUNT(*) OVER () AS INTEGER) AS m_score
FROM ({CUSTOMER_LIFETIMES_SQL})"""
