"""Per-customer lifetimes, interpurchase statistics and pseudo-churn labels.

A customer is "pseudo-churned" when it has been idle for more than
``horizon`` months at the end of the data.  The label goes on the rows of
the customer's last active month, which the churn model learns from.

Global values (the last month index ``today``, the first year of the week
clock, the mean lifetime) are one-row aggregates cross-joined by broadcast,
never unpartitioned windows.

``semantics="as_written"`` reproduces the formulas literally:
``firstdate``/``lastdate`` are then taken from the customer's own month clock
(``lifetime_seq``) while ``today`` is on the global clock (``j``), so late
entrants look idle for longer than they are, and the label lands on the row
whose absolute ``j`` equals the relative last month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from custlife.functions.columns import check_semantics
from custlife.operators.panel import DATED_LINES_SQL, SEQ_PANEL_CTE, interpurchase_gaps, panel_keys

HORIZON = 8


def _today(df: DataFrame, col: str = "j", name: str = "__today") -> DataFrame:
    return df.agg(F.max(col).cast("int").alias(name))


def _with_today(per: DataFrame, panel: DataFrame, col: str = "j") -> DataFrame:
    """Adds ``__today`` to per-customer rows.

    On the month clock it is the panel's ``n_months`` column, aggregated with
    the customer (``__n_months``); otherwise a one-row aggregate over the
    panel, cross-joined by broadcast.
    """
    if col == "j" and "__n_months" in per.columns:
        return per.withColumnRenamed("__n_months", "__today")
    return per.crossJoin(F.broadcast(_today(panel, col)))


def _n_months_agg(panel: DataFrame) -> list:
    return [F.max("n_months").alias("__n_months")] if "n_months" in panel.columns else []


def _money_aggs() -> list:
    return [
        F.try_divide(F.sum("gross").cast("double"), F.count("gross")).alias("mupurchase"),
        F.coalesce(F.sum("gross"), F.lit(0)).cast("decimal(28,2)").alias("histvalue"),
    ]


def flag_churn(lifetimes: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """``churned = 1`` when ``currentperiod > horizon`` (strictly), else 0."""
    return lifetimes.withColumn("churned", (F.col("currentperiod") > horizon).cast("int"))


def customer_lifetimes(panel: DataFrame, semantics: str = "corrected", horizon: int = HORIZON) -> DataFrame:
    """One row per customer of a sequenced panel (needs ``j``, ``lifetime_seq``, ``gross``).

    ``firstdate``/``lastdate`` are the smallest and largest month index,
    ``lifetime = lastdate - firstdate + 1``, ``currentperiod = today -
    lastdate`` with ``today`` the largest ``j`` of the panel, ``npurchases``
    the customer's panel rows, ``mupurchase``/``histvalue`` the mean and sum
    of row gross (``histvalue`` 0 when none), and the churn flag.
    """
    check_semantics(semantics)
    clock = "j" if semantics == "corrected" else "lifetime_seq"
    per = panel.groupBy("custKey").agg(
        F.min(clock).cast("int").alias("firstdate"),
        F.max(clock).cast("int").alias("lastdate"),
        F.count(F.lit(1)).alias("npurchases"),
        *_money_aggs(),
        *_n_months_agg(panel),
    )
    out = _with_today(per, panel).select(
        "custKey",
        "firstdate",
        "lastdate",
        (F.col("lastdate") - F.col("firstdate") + 1).cast("int").alias("lifetime"),
        (F.col("__today") - F.col("lastdate")).cast("int").alias("currentperiod"),
        "npurchases",
        "mupurchase",
        "histvalue",
    )
    return flag_churn(out, horizon)


def customer_lifetimes_from_lines(lines: DataFrame, horizon: int = HORIZON, semantics: str = "corrected") -> DataFrame:
    """Lifetimes from dated lines with ``j``: ``npurchases`` counts active months.

    The distinct ``(custKey, j)`` pairs are taken first, a partial aggregate
    that collapses a customer's many lines before the shuffle.
    ``as_written`` takes ``firstdate``/``lastdate`` from ``lifetime_seq``
    (the lines must carry it) while ``today`` stays the largest ``j``.
    """
    check_semantics(semantics)
    clock = "j" if semantics == "corrected" else "lifetime_seq"
    keys = ["custKey", "j"] if clock == "j" else ["custKey", "j", "lifetime_seq"]
    months = lines.select(*keys).distinct()
    per = months.groupBy("custKey").agg(
        F.min(clock).cast("int").alias("firstdate"),
        F.max(clock).cast("int").alias("lastdate"),
        F.count(F.lit(1)).alias("npurchases"),
    )
    # The largest month index overall is the largest per-customer last month
    # on the month clock; in the as-written reading it is the largest j.
    today = per.agg(F.max("lastdate").alias("__today")) if clock == "j" else _today(months)
    out = per.crossJoin(F.broadcast(today)).select(
        "custKey",
        "firstdate",
        "lastdate",
        (F.col("lastdate") - F.col("firstdate") + 1).cast("int").alias("lifetime"),
        "npurchases",
        (F.col("__today") - F.col("lastdate")).cast("int").alias("currentperiod"),
    )
    return flag_churn(out, horizon)


def interpurchase_stats(panel: DataFrame, semantics: str = "corrected", sd_default: float = 116.0) -> DataFrame:
    """Lifetime on a week clock plus the mean and spread of interpurchase gaps.

    ``muperiod`` is the mean gap truncated toward zero (0 with no gap) and
    ``sdperiod`` the sample standard deviation of gaps (``sd_default`` with
    fewer than two gaps).  ``corrected`` uses a running week clock;
    ``as_written`` uses the week of year, which wraps every January.
    """
    g = interpurchase_gaps(panel, semantics)
    last = "last_clock" if semantics == "corrected" else "last_week"
    carried = [F.max(last).alias("__today")] if last in g.columns else []
    per = g.groupBy("custKey").agg(
        F.min("clock").cast("int").alias("firstdate"),
        F.max("clock").cast("int").alias("lastdate"),
        F.count(F.lit(1)).alias("npurchases"),
        *_money_aggs(),
        F.coalesce(F.avg("diff").cast("int"), F.lit(0)).alias("muperiod"),
        F.coalesce(F.stddev_samp("diff"), F.lit(float(sd_default))).alias("sdperiod"),
        *carried,
    )
    if not carried:
        per = per.crossJoin(F.broadcast(_today(g, "clock")))
    return per.select(
        "custKey",
        "firstdate",
        "lastdate",
        (F.col("lastdate") - F.col("firstdate") + 1).cast("int").alias("lifetime"),
        (F.col("__today") - F.col("lastdate")).cast("int").alias("currentperiod"),
        "npurchases",
        "mupurchase",
        "histvalue",
        "muperiod",
        "sdperiod",
    )


def interpurchase_bands(stats: DataFrame, z: float = 1.96) -> DataFrame:
    """Per purchase count (> 1): mean and sd of ``muperiod`` with a band.

    ``lwr = mu - z*sd`` floored at 0 and ``upr = mu + z*sd``; a group of one
    customer has NULL ``sd``, ``lwr`` and ``upr``.
    """
    b = (
        stats.filter(F.col("npurchases") > 1)
        .groupBy("npurchases")
        .agg(F.avg("muperiod").alias("mu"), F.stddev_samp("muperiod").alias("sd"))
    )
    lwr = F.col("mu") - F.lit(z) * F.col("sd")
    return b.select(
        "npurchases",
        "mu",
        "sd",
        F.when(lwr < 0, F.lit(0.0)).otherwise(lwr).alias("lwr"),
        (F.col("mu") + F.lit(z) * F.col("sd")).alias("upr"),
    )


def label_churn(
    panel: DataFrame, semantics: str = "corrected", horizon: int = HORIZON, grain: str = "month_week"
) -> DataFrame:
    """Adds ``timelag`` and the churn label ``churned`` to a sequenced panel.

    ``corrected``: ``churned = 1`` on every row of a churned customer's last
    active month.  ``as_written``: the flag uses the customer's largest
    ``lifetime_seq`` as its last month and lands on rows whose ``j`` equals
    it.  Both windows share the customer partitioning of the sequencing, so
    no join and no extra shuffle is needed.
    """
    check_semantics(semantics)
    whole = Window.partitionBy("custKey")
    ordered = whole.orderBy(*panel_keys(grain))
    last = F.max("j" if semantics == "corrected" else "lifetime_seq").over(whole)
    if "n_months" in panel.columns:
        p = panel.withColumn("__today", F.col("n_months"))
    else:
        p = panel.crossJoin(F.broadcast(_today(panel)))
    p = p.withColumn("__last", last)
    flagged = (F.col("__today") - F.col("__last")) > horizon
    p = p.withColumn("churned", (flagged & (F.col("j") == F.col("__last"))).cast("int"))
    p = p.withColumn("timelag", F.coalesce(F.col("j") - F.lag("j").over(ordered), F.lit(0)).cast("int"))
    return p.drop("__today", "__last")


def remaining_life(lifetimes: DataFrame, extension: int = 12) -> DataFrame:
    """Adds ``est_lifetime`` (ceiling of the mean lifetime) and ``remain_life``.

    ``remain_life = est_lifetime - lifetime`` for customers at or below the
    mean, else ``lifetime + extension``.
    """
    est = lifetimes.agg(F.ceil(F.avg("lifetime")).cast("int").alias("est_lifetime"))
    out = lifetimes.crossJoin(F.broadcast(est))
    rl = F.when(F.col("lifetime") <= F.col("est_lifetime"), F.col("est_lifetime") - F.col("lifetime")).otherwise(
        F.col("lifetime") + extension
    )
    return out.withColumn("remain_life", rl.cast("int"))


def lifetime_value_counts(lifetimes: DataFrame) -> DataFrame:
    """Customers per value of ``currentperiod`` and of ``lifetime``."""
    long = lifetimes.select(
        F.explode(
            F.array(
                F.struct(F.lit("currentperiod").alias("measure"), F.col("currentperiod").alias("value")),
                F.struct(F.lit("lifetime").alias("measure"), F.col("lifetime").alias("value")),
            )
        ).alias("m")
    ).select("m.measure", "m.value")
    return long.groupBy("measure", "value").agg(F.count(F.lit(1)).alias("ncust"))


# DuckDB SQL of the same computations (the sequenced panel CTE comes from panel.py).

def _lifetimes_sql(clock: str) -> str:
    return (
        "WITH "
        + SEQ_PANEL_CTE
        + f""",
t AS (SELECT max(j) AS today FROM sp),
per AS (
  SELECT custKey, CAST(min({clock}) AS INTEGER) AS firstdate, CAST(max({clock}) AS INTEGER) AS lastdate,
         COUNT(*) AS npurchases, CAST(SUM(gross) AS DOUBLE) / NULLIF(COUNT(gross), 0) AS mupurchase,
         CAST(coalesce(SUM(gross), 0) AS DECIMAL(28,2)) AS histvalue
  FROM sp GROUP BY custKey
)
SELECT custKey, firstdate, lastdate, CAST(lastdate - firstdate + 1 AS INTEGER) AS lifetime,
       CAST(today - lastdate AS INTEGER) AS currentperiod, npurchases, mupurchase, histvalue,
       CAST(today - lastdate > 8 AS INTEGER) AS churned
FROM per, t"""
    )


CUSTOMER_LIFETIMES_SQL = _lifetimes_sql("j")
CUSTOMER_LIFETIMES_AS_WRITTEN_SQL = _lifetimes_sql("lifetime_seq")

CUSTOMER_LIFETIMES_MONTHLY_SQL = (
    "WITH "
    + DATED_LINES_SQL
    + """,
panel AS (SELECT custKey, ymo, CAST(SUM(gross) AS DECIMAL(28,2)) AS gross FROM dl GROUP BY custKey, ymo),
months AS (SELECT ymo, row_number() OVER (ORDER BY ymo) AS j FROM (SELECT DISTINCT ymo FROM panel)),
sp AS (SELECT * FROM panel JOIN months USING (ymo)),
t AS (SELECT max(j) AS today FROM sp),
per AS (
  SELECT custKey, CAST(min(j) AS INTEGER) AS firstdate, CAST(max(j) AS INTEGER) AS lastdate,
         COUNT(*) AS npurchases, CAST(SUM(gross) AS DOUBLE) / NULLIF(COUNT(gross), 0) AS mupurchase,
         CAST(coalesce(SUM(gross), 0) AS DECIMAL(28,2)) AS histvalue
  FROM sp GROUP BY custKey
)
SELECT custKey, firstdate, lastdate, CAST(lastdate - firstdate + 1 AS INTEGER) AS lifetime,
       CAST(today - lastdate AS INTEGER) AS currentperiod, npurchases, mupurchase, histvalue,
       CAST(today - lastdate > 8 AS INTEGER) AS churned
FROM per, t"""
)

CUSTOMER_LIFETIMES_FROM_LINES_SQL = (
    "WITH "
    + DATED_LINES_SQL
    + """,
months AS (SELECT ymo, row_number() OVER (ORDER BY ymo) AS j FROM (SELECT DISTINCT ymo FROM dl)),
cm AS (SELECT DISTINCT custKey, j FROM dl JOIN months USING (ymo)),
t AS (SELECT max(j) AS today FROM cm),
per AS (SELECT custKey, CAST(min(j) AS INTEGER) AS firstdate, CAST(max(j) AS INTEGER) AS lastdate,
               COUNT(*) AS npurchases FROM cm GROUP BY custKey)
SELECT custKey, firstdate, lastdate, CAST(lastdate - firstdate + 1 AS INTEGER) AS lifetime, npurchases,
       CAST(today - lastdate AS INTEGER) AS currentperiod, CAST(today - lastdate > 8 AS INTEGER) AS churned
FROM per, t"""
)


def _stats_cte(clock_expr: str) -> str:
    return (
        SEQ_PANEL_CTE
        + f""",
y0 AS (SELECT min(year(ymo)) AS y0 FROM sp),
c AS (SELECT sp.*, CAST({clock_expr} AS INTEGER) AS clock FROM sp, y0),
g AS (SELECT *, clock - lag(clock) OVER (PARTITION BY custKey ORDER BY ymo, week) AS diff FROM c),
t AS (SELECT max(clock) AS today FROM g),
st AS (
  SELECT custKey, CAST(min(clock) AS INTEGER) AS firstdate, CAST(max(clock) AS INTEGER) AS lastdate,
         COUNT(*) AS npurchases, CAST(SUM(gross) AS DOUBLE) / NULLIF(COUNT(gross), 0) AS mupurchase,
         CAST(coalesce(SUM(gross), 0) AS DECIMAL(28,2)) AS histvalue,
         CAST(coalesce(trunc(avg(diff)), 0) AS INTEGER) AS muperiod,
         coalesce(stddev_samp(diff), 116.0) AS sdperiod
  FROM g GROUP BY custKey
),
stats AS (
  SELECT custKey, firstdate, lastdate, CAST(lastdate - firstdate + 1 AS INTEGER) AS lifetime,
         CAST(today - lastdate AS INTEGER) AS currentperiod, npurchases, mupurchase, histvalue, muperiod, sdperiod
  FROM st, t
)"""
    )


INTERPURCHASE_STATS_SQL = "WITH " + _stats_cte("(year(ymo) - y0) * 53 + week") + "\nSELECT * FROM stats"
INTERPURCHASE_STATS_AS_WRITTEN_SQL = "WITH " + _stats_cte("week") + "\nSELECT * FROM stats"

_BANDS_SELECT = """
SELECT npurchases, mu, sd, CASE WHEN mu - 1.96 * sd < 0 THEN 0.0 ELSE mu - 1.96 * sd END AS lwr, mu + 1.96 * sd AS upr
FROM (SELECT npurchases, avg(muperiod) AS mu, stddev_samp(muperiod) AS sd
      FROM stats WHERE npurchases > 1 GROUP BY npurchases)"""

INTERPURCHASE_BANDS_SQL = "WITH " + _stats_cte("(year(ymo) - y0) * 53 + week") + _BANDS_SELECT
INTERPURCHASE_BANDS_AS_WRITTEN_SQL = "WITH " + _stats_cte("week") + _BANDS_SELECT


def _label_sql(last_expr: str) -> str:
    return (
        "WITH "
        + SEQ_PANEL_CTE
        + f""",
t AS (SELECT max(j) AS today FROM sp),
l AS (SELECT sp.*, {last_expr} OVER (PARTITION BY custKey) AS last, today FROM sp, t)
SELECT custKey, ymo, week, j, lifetime_seq, gross,
       CAST(coalesce(j - lag(j) OVER (PARTITION BY custKey ORDER BY ymo, week), 0) AS INTEGER) AS timelag,
       CAST(today - last > 8 AND j = last AS INTEGER) AS churned
FROM l"""
    )


LABEL_CHURN_SQL = _label_sql("max(j)")
LABEL_CHURN_AS_WRITTEN_SQL = _label_sql("max(lifetime_seq)")

LIFETIME_VALUE_COUNTS_SQL = (
    "WITH "
    + SEQ_PANEL_CTE
    + """,
t AS (SELECT max(j) AS today FROM sp),
per AS (SELECT custKey, CAST(max(j) - min(j) + 1 AS INTEGER) AS lifetime, CAST(max(today) - max(j) AS INTEGER) AS cp
        FROM sp, t GROUP BY custKey)
SELECT 'currentperiod' AS measure, cp AS value, COUNT(*) AS ncust FROM per GROUP BY cp
UNION ALL
SELECT 'lifetime' AS measure, lifetime AS value, COUNT(*) AS ncust FROM per GROUP BY lifetime"""
)

REMAINING_LIFE_SQL = (
    "WITH "
    + SEQ_PANEL_CTE
    + """,
per AS (SELECT custKey, CAST(max(j) - min(j) + 1 AS INTEGER) AS lifetime FROM sp GROUP BY custKey),
e AS (SELECT CAST(ceil(avg(lifetime)) AS INTEGER) AS est_lifetime FROM per)
SELECT custKey, lifetime, est_lifetime,
       CAST(CASE WHEN lifetime <= est_lifetime THEN est_lifetime - lifetime ELSE lifetime + 12 END AS INTEGER) AS remain_life
FROM per, e"""
)
