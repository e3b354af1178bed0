"""Customers followed by the month they joined."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from custlife.operators.panel import DATED_LINES_SQL, customer_tenure, month_table, with_period_index


def cohort_retention(panel: DataFrame) -> DataFrame:
    """Activity and spend of each joining month's customers, month by month since they joined.

    ``panel`` is the customer-by-month panel.  A cohort has a row for every
    observed month since its first, also when none of its customers was
    active.  ``value_to_date`` is the cohort's gross so far per customer.

    Customers are reduced to one row per cohort and month before anything is
    filled in, so the later steps work on a table of months squared.
    """
    months = month_table(panel)
    rows = customer_tenure(with_period_index(panel, months))
    cells = rows.groupBy("customer_entry", "lifetime_seq").agg(F.count(F.lit(1)).alias("active"), F.sum("gross").alias("gross"))
    since = F.explode(F.sequence(F.lit(1), F.col("n_months") - F.col("j") + 1))
    grid = months.select(F.col("ymo").alias("cohort"), F.col("j").alias("customer_entry"), since.alias("lifetime_seq"))
    so_far = Window.partitionBy("cohort").orderBy("lifetime_seq")
    filled = (
        grid.join(cells, ["customer_entry", "lifetime_seq"], "left")
        .withColumn("cohort_size", F.first("active").over(so_far))
        .filter(F.col("cohort_size").isNotNull())
        .withColumn("active", F.coalesce("active", F.lit(0)))
        .withColumn("gross", F.coalesce("gross", F.lit(0)).cast("decimal(28,2)"))
    )
    return filled.select(
        "cohort",
        "lifetime_seq",
        "cohort_size",
        "active",
        (F.col("active") / F.col("cohort_size")).alias("retention"),
        "gross",
        (F.sum("gross").over(so_far).cast("double") / F.col("cohort_size")).alias("value_to_date"),
    )


# DuckDB SQL of the same result, counted from the lines for each cohort and month.
COHORT_RETENTION_SQL = (
    "WITH "
    + DATED_LINES_SQL
    + """,
months AS (SELECT ymo, row_number() OVER (ORDER BY ymo) AS j FROM (SELECT DISTINCT ymo FROM dl)),
joined AS (SELECT custKey, min(ymo) AS cohort FROM dl GROUP BY custKey),
sizes AS (SELECT cohort, COUNT(*) AS cohort_size FROM joined GROUP BY cohort),
seen AS (
  SELECT cohort, ymo, COUNT(DISTINCT coalesce(CAST(dl.custKey AS VARCHAR), 'none')) AS active, SUM(gross) AS gross
  FROM dl JOIN joined ON dl.custKey IS NOT DISTINCT FROM joined.custKey GROUP BY cohort, ymo
),
grid AS (
  SELECT s.cohort, m.ymo, CAST(m.j - c.j + 1 AS INTEGER) AS lifetime_seq, s.cohort_size
  FROM sizes s JOIN months c ON c.ymo = s.cohort JOIN months m ON m.j >= c.j
)
SELECT g.cohort, lifetime_seq, cohort_size, coalesce(active, 0) AS active,
       coalesce(active, 0) / cohort_size AS retention, CAST(coalesce(gross, 0) AS DECIMAL(28,2)) AS gross,
       CAST(SUM(coalesce(gross, 0)) OVER (PARTITION BY g.cohort ORDER BY lifetime_seq) AS DOUBLE) / cohort_size AS value_to_date
FROM grid g LEFT JOIN seen ON seen.cohort = g.cohort AND seen.ymo = g.ymo"""
)
