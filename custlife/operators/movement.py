"""When customers fall silent and come back, counted from their active months.

Every function takes the customer-by-month panel.  A customer's months are
reduced to its spells of silence in one window over at most twelve rows a
year, and everything after that works on tables of months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from custlife.operators.lifetimes import HORIZON
from custlife.operators.panel import DATED_LINES_SQL, month_table, with_period_index


def silent_spells(panel: DataFrame) -> DataFrame:
    """One row for each active month of a customer: ``j``, the ones before and after it, and ``n_months``.

    ``idle`` counts the months without a sale that follow; ``returned`` says
    whether they ended in one.  A spell that still lasts runs to the last month.
    """
    by_month = Window.partitionBy("custKey").orderBy("j")
    rows = with_period_index(panel).select("custKey", "j", "n_months")
    rows = rows.withColumns({"before": F.lag("j").over(by_month), "after": F.lead("j").over(by_month)})
    idle = F.coalesce(F.col("after") - 1, F.col("n_months")) - F.col("j")
    return rows.withColumns({"idle": idle.cast("int"), "returned": F.col("after").isNotNull()})


def horizon_check(panel: DataFrame) -> DataFrame:
    """For each horizon: spells longer than it, and how many of those customers came back after all."""
    counts = silent_spells(panel).filter("idle > 0").groupBy("idle", "returned").agg(F.count(F.lit(1)).alias("n"))
    longer = counts.select("*", F.explode(F.sequence(F.lit(0), F.col("idle") - 1)).alias("horizon"))
    return longer.groupBy("horizon").agg(
        F.sum("n").alias("lapsed"),
        F.coalesce(F.sum(F.when(F.col("returned"), F.col("n"))), F.lit(0)).alias("returned"),
        (F.coalesce(F.sum(F.when(F.col("returned"), F.col("n"))), F.lit(0)) / F.sum("n")).alias("return_share"),
    )


def base_movement(panel: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Month by month, the customers who joined, came back and lapsed.

    A customer is current until more than ``horizon`` months have passed since
    its latest active one.
    """
    spells = silent_spells(panel)
    lapse = F.col("j") + horizon + 1
    events = F.array(
        F.when(F.col("before").isNull(), F.struct("j", F.lit("joined").alias("event"))),
        F.when(F.col("j") - F.col("before") > horizon + 1, F.struct("j", F.lit("returned").alias("event"))),
        F.when((lapse <= F.col("n_months")) & (F.coalesce("after", lapse + 1) > lapse), F.struct(lapse.alias("j"), F.lit("lapsed").alias("event"))),
    )
    counts = spells.select(F.inline(F.filter(events, lambda e: e.isNotNull()))).groupBy("j").pivot("event", ["joined", "returned", "lapsed"])
    months = month_table(panel).select("ymo", "j").join(counts.agg(F.count(F.lit(1))), "j", "left").fillna(0)
    change = F.col("joined") + F.col("returned") - F.col("lapsed")
    closing = F.sum(change).over(Window.orderBy("j"))
    return months.withColumn("closing", closing).select(
        "ymo", "j", (F.col("closing") - change).alias("opening"), "joined", "returned", "lapsed", "closing"
    )


# DuckDB SQL of the same results: every spell held against every horizon, every customer against every month.
_ACTIVE_CTE = (
    "WITH "
    + DATED_LINES_SQL
    + """,
months AS (SELECT ymo, CAST(row_number() OVER (ORDER BY ymo) AS INTEGER) AS j FROM (SELECT DISTINCT ymo FROM dl)),
active AS (SELECT DISTINCT coalesce(CAST(custKey AS VARCHAR), 'none') AS c, j FROM dl JOIN months USING (ymo))"""
)

CHURN_HORIZON_SQL = (
    _ACTIVE_CTE
    + """,
spells AS (
  SELECT lead(j) OVER (PARTITION BY c ORDER BY j) AS after, coalesce(after - 1, (SELECT max(j) FROM months)) - j AS idle FROM active
)
SELECT CAST(h AS INTEGER) AS horizon, COUNT(*) AS lapsed, COUNT(after) AS returned, COUNT(after) / COUNT(*) AS return_share
FROM spells JOIN range(0, 5000) horizons(h) ON idle > h GROUP BY h"""
)

BASE_MOVEMENT_SQL = (
    _ACTIVE_CTE
    + """,
seen AS (
  SELECT ymo, m.j, max(a.j) AS latest, max(a.j) FILTER (a.j < m.j) AS earlier
  FROM months m JOIN active a ON a.j <= m.j GROUP BY ymo, m.j, c
)
SELECT ymo, j, COUNT(*) FILTER (j - 1 - earlier <= 8) AS opening, COUNT(*) FILTER (earlier IS NULL) AS joined,
       COUNT(*) FILTER (latest = j AND j - 1 - earlier > 8) AS returned, COUNT(*) FILTER (j - 1 - earlier <= 8 AND j - latest > 8) AS lapsed,
       COUNT(*) FILTER (j - latest <= 8) AS closing
FROM seen GROUP BY ymo, j"""
)
