"""Exploration of the sales lines: customers, products, channels, dates.

Text columns are grouped exactly as stored: 'web', 'WEB' and 'web ' are
three order types, and NULL is one value.  Money is summed as decimals, so
totals do not depend on partitioning.  Rankings sort only the aggregated
result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custlife.functions.columns import null_safe_join, parse_date_key_col
from custlife.sources.tables import TRANSACTION_COLUMNS


def _rank(df: DataFrame, measure: str, key: str, k: int | None) -> DataFrame:
    out = df.orderBy(F.col(measure).desc_nulls_last(), F.col(key).asc_nulls_last())
    return out.limit(k) if k is not None else out


def customer_count(tx: DataFrame) -> DataFrame:
    """Distinct customers (NULL is one more) and the count with thousands separators."""
    n = tx.select("custKey").distinct().agg(F.count(F.lit(1)).alias("n_customers"))
    return n.select("n_customers", F.format_number(F.col("n_customers"), 0).alias("n_customers_text"))


def top_skus(tx: DataFrame, k: int | None = None) -> DataFrame:
    """Units per SKU, joined to each of the SKU's descriptions, most sold first.

    Aggregates first and joins the two small results (one row per SKU and
    per distinct SKU/description), so the join never touches raw lines.
    """
    totals = tx.groupBy("SKU").agg(F.sum("tnsCount").alias("tnsCount"))
    catalogue = tx.select("SKU", "productDesc").distinct()
    out = null_safe_join(catalogue, totals, ["SKU"], "left").select("SKU", "productDesc", "tnsCount")
    return _rank(out, "tnsCount", "SKU", k)


def top_products_by_count(tx: DataFrame, k: int | None = None) -> DataFrame:
    """Units per product line, most sold first."""
    out = tx.groupBy("productDesc").agg(F.sum("tnsCount").alias("tnsCount"))
    return _rank(out, "tnsCount", "productDesc", k)


def top_products_by_revenue(tx: DataFrame, k: int | None = None) -> DataFrame:
    """Exact decimal gross per product line, refunds netted, highest first."""
    out = tx.groupBy("productDesc").agg(F.sum("gross").cast("decimal(28,2)").alias("gross"))
    return _rank(out, "gross", "productDesc", k)


def customers_by_order_type(tx: DataFrame) -> DataFrame:
    """Distinct customers per order type (``ncust``), most first."""
    out = tx.select("orderType", "custKey").distinct().groupBy("orderType").agg(F.count(F.lit(1)).alias("ncust"))
    return _rank(out, "ncust", "orderType", None)


def lines_by_order_type(tx: DataFrame) -> DataFrame:
    """Sales lines per order type (``nlines``), repeated lines each counted."""
    return tx.groupBy("orderType").agg(F.count(F.lit(1)).alias("nlines"))


def date_range(tx: DataFrame) -> DataFrame:
    """First and last valid sale date."""
    d = parse_date_key_col("dtKey")
    return tx.agg(F.min(d).alias("first_date"), F.max(d).alias("last_date"))


def missing_summary(df: DataFrame, columns: tuple[str, ...] = TRANSACTION_COLUMNS) -> DataFrame:
    """Missing (NULL) and present counts per column, in one pass."""
    aggs = []
    for c in columns:
        aggs += [F.count_if(F.col(c).isNull()).alias(f"m_{c}"), F.count(F.col(c)).alias(f"p_{c}")]
    wide = df.agg(*aggs)
    long = wide.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(f"m_{c}").alias("n_missing"),
                        F.col(f"p_{c}").alias("n_present"),
                    )
                    for c in columns
                ]
            )
        ).alias("s")
    )
    return long.select("s.column_name", "s.n_missing", "s.n_present")


def approx_customer_count(tx: DataFrame, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers; a NULL customer adds one.

    The sketch merges by register maximum, so the estimate does not depend on
    row order or partitioning.  ``rsd`` 0.005 keeps the estimate within 2%
    far more often than 95% of the time.
    """
    out = tx.agg(
        (F.approx_count_distinct("custKey", rsd) + F.max(F.col("custKey").isNull().cast("int"))).alias("n")
    )
    return out.select(F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n_customers_approx"))


def approx_customers_by_order_type(tx: DataFrame, rsd: float = 0.005, exact_below: int = 200) -> DataFrame:
    """Estimated distinct customers per order type; small counts are exact.

    Each order type gets a HyperLogLog++ estimate.  Types whose estimate is
    below ``exact_below`` are recounted exactly from their own lines, so
    counts under 100 are never off.
    """
    est = tx.groupBy("orderType").agg(
        (F.approx_count_distinct("custKey", rsd) + F.max(F.col("custKey").isNull().cast("int"))).alias("est")
    )
    small = est.filter(F.col("est") < exact_below).select("orderType")
    exact = (
        null_safe_join(tx.select("orderType", "custKey"), small, ["orderType"], "left_semi")
        .distinct()
        .groupBy("orderType")
        .agg(F.count(F.lit(1)).alias("exact"))
    )
    out = null_safe_join(est, exact, ["orderType"], "left")
    return out.select("orderType", F.coalesce("exact", "est").cast("bigint").alias("ncust_approx"))


APPROX_GROSS_PROBS = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def approx_gross_quantiles(tx: DataFrame, probs=APPROX_GROSS_PROBS, accuracy: int = 10000) -> DataFrame:
    """One-pass approximate percentiles of line gross (rank error at most n / accuracy)."""
    q = tx.agg(F.percentile_approx("gross", list(probs), accuracy).alias("q"))
    idx = F.posexplode(F.array(*[F.lit(float(p)) for p in probs]))
    out = q.select(idx.alias("i", "p"), "q")
    return out.select("p", F.col("q")[F.col("i")].cast("decimal(18,2)").alias("gross_q"))


# DuckDB SQL of the same results, over views named like the tables.

CUSTOMER_COUNT_SQL = """
SELECT COUNT(*) AS n_customers, format('{:,}', COUNT(*)) AS n_customers_text
FROM (SELECT DISTINCT custKey FROM tns_lines)"""

TOP_SKUS_SQL = """
WITH t AS (SELECT SKU, SUM(tnsCount) AS tnsCount FROM tns_lines GROUP BY SKU),
c AS (SELECT DISTINCT SKU, productDesc FROM tns_lines)
SELECT c.SKU, c.productDesc, CAST(t.tnsCount AS BIGINT) AS tnsCount
FROM c LEFT JOIN t ON c.SKU IS NOT DISTINCT FROM t.SKU"""

TOP_PRODUCTS_BY_COUNT_SQL = """
SELECT productDesc, CAST(SUM(tnsCount) AS BIGINT) AS tnsCount FROM tns_lines GROUP BY productDesc"""

TOP_PRODUCTS_BY_REVENUE_SQL = """
SELECT productDesc, CAST(SUM(gross) AS DECIMAL(28,2)) AS gross FROM tns_lines GROUP BY productDesc"""

CUSTOMERS_BY_ORDER_TYPE_SQL = """
SELECT orderType, COUNT(*) AS ncust FROM (SELECT DISTINCT orderType, custKey FROM tns_lines) GROUP BY orderType"""

LINES_BY_ORDER_TYPE_SQL = """
SELECT orderType, COUNT(*) AS nlines FROM tns_lines GROUP BY orderType"""

DATE_RANGE_SQL = """
SELECT CAST(min(d) AS DATE) AS first_date, CAST(max(d) AS DATE) AS last_date
FROM (SELECT try_strptime(CAST(dtKey AS VARCHAR), '%Y%m%d') AS d FROM tns_lines)"""

MISSING_SUMMARY_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, COUNT(*) - COUNT({c}) AS n_missing, COUNT({c}) AS n_present FROM tns_lines"
    for c in TRANSACTION_COLUMNS
)

GROSS_SUMMARY_SQL = """
SELECT min(g) AS min_value,
       quantile_cont(g, 0.25) AS q1, quantile_cont(g, 0.5) AS median,
       avg(g) AS mean_value, quantile_cont(g, 0.75) AS q3, max(g) AS max_value,
       (SELECT COUNT(*) - COUNT(gross) FROM tns_lines) AS n_missing
FROM (SELECT CAST(gross AS DOUBLE) AS g FROM tns_lines WHERE gross IS NOT NULL)"""
