"""Product lines that customers buy on the same day more often than chance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custlife.functions.columns import parse_date_key_col


def distinct_baskets(tx: DataFrame) -> DataFrame:
    """``products``, a sorted set, and ``n``, how many baskets hold just these.

    A basket is what one customer bought on one day.  Returns, lines without a
    customer, a real date or a description are left out.  Most baskets are alike,
    so this table is much smaller than the lines.
    """
    product = F.lower(F.trim("productDesc"))
    bought = tx.filter((F.col("tnsCount") > 0) & F.col("custKey").isNotNull() & parse_date_key_col("dtKey").isNotNull() & (product != ""))
    sets = bought.groupBy("custKey", "dtKey").agg(F.sort_array(F.collect_set(product)).alias("products"))
    return sets.groupBy("products").agg(F.count(F.lit(1)).alias("n"))


def products_bought_together(baskets: DataFrame) -> DataFrame:
    """Pairs of products that share a basket, with ``n_baskets`` and ``lift``.

    ``baskets`` is a table of :func:`distinct_baskets`; it is read several times,
    so store it first.  A lift of 1 is what chance alone would give.  Equal baskets
    are paired once and counted ``n`` times.
    """
    single = baskets.select(F.explode("products").alias("product"), "n").groupBy("product").agg(F.sum("n").alias("n"))
    firsts = baskets.filter(F.size("products") > 1).select(F.posexplode("products").alias("at", "product_a"), "products", "n")
    rest = F.expr("slice(products, at + 2, size(products))")
    pairs = firsts.select("product_a", F.explode(rest).alias("product_b"), "n").groupBy("product_a", "product_b").agg(F.sum("n").alias("n_baskets"))
    total = baskets.agg(F.sum("n").cast("double").alias("total"))
    return (
        pairs.join(single.select(F.col("product").alias("product_a"), F.col("n").alias("n_a")), "product_a")
        .join(single.select(F.col("product").alias("product_b"), F.col("n").alias("n_b")), "product_b")
        .crossJoin(F.broadcast(total))
        .select("product_a", "product_b", "n_baskets", (F.col("n_baskets") * F.col("total") / F.col("n_a") / F.col("n_b")).alias("lift"))
    )


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT custKey, dtKey, lower(trim(productDesc)) AS product FROM tns_lines
           WHERE tnsCount > 0 AND custKey IS NOT NULL AND trim(productDesc) <> ''
             AND length(CAST(dtKey AS VARCHAR)) = 8 AND try_strptime(CAST(dtKey AS VARCHAR), '%Y%m%d') IS NOT NULL),
s AS (SELECT product, COUNT(*) AS n FROM b GROUP BY product),
t AS (SELECT COUNT(*) AS total FROM (SELECT DISTINCT custKey, dtKey FROM b)),
p AS (SELECT x.product AS product_a, y.product AS product_b, COUNT(*) AS n_baskets
      FROM b x JOIN b y ON x.custKey = y.custKey AND x.dtKey = y.dtKey AND x.product < y.product GROUP BY ALL)
SELECT product_a, product_b, n_baskets, n_baskets * CAST(total AS DOUBLE) / a.n / c.n AS lift
FROM p JOIN s a ON a.product = product_a JOIN s c ON c.product = product_b, t"""
