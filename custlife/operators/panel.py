"""Dated sales lines and the customer-by-period panel.

The panel resamples sales lines to one row per customer and period (month,
or month and week).  Every customer is a sparse time series: periods without
a sale have no row.  ``j`` numbers the observed months of the whole data set
(a month without any sale gets no number), and the per-customer windows
number each customer's periods.

Scale notes.  Resampling is a hash aggregate with a map-side partial
aggregate, so a customer holding a large share of the lines (a house
account) is reduced before the shuffle.  The month table has at most twelve
rows per calendar year, so broadcasting it is safe.  Windows partitioned by
customer run over the panel, whose rows per customer are bounded by the
number of weeks in the data span, never over raw lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from custlife.functions.columns import check_semantics, parse_date_key_col, week_of_year_col

GRAINS = ("month_week", "month")


def panel_keys(grain: str) -> list[str]:
    """The period columns of a panel grain, in time order."""
    if grain == "month_week":
        return ["ymo", "week"]
    if grain == "month":
        return ["ymo"]
    raise ValueError(f"grain must be one of {GRAINS}, got {grain!r}")


def parse_date_key(tx: DataFrame) -> DataFrame:
    """Adds ``date``: ``dtKey`` read as ``yyyyMMdd``; NULL when not a real date."""
    return tx.withColumn("date", parse_date_key_col("dtKey"))


def calendar_columns(tx: DataFrame) -> DataFrame:
    """Adds ``year``, ``month``, ``week`` (7-day blocks from 1 January) and ``ymo``.

    ``ymo`` is the first day of the month.  All four are NULL with ``date``.
    """
    d = F.col("date")
    return (
        tx.withColumn("year", F.year(d))
        .withColumn("month", F.month(d))
        .withColumn("week", week_of_year_col(d))
        .withColumn("ymo", F.trunc(d, "month"))
    )


def dated_lines(tx: DataFrame) -> DataFrame:
    """Sales lines with a real date, with ``date``, ``ymo`` and ``week``.

    Lines whose day key is NULL or not a date are left out.
    """
    return (
        tx.withColumn("date", parse_date_key_col("dtKey"))
        .filter(F.col("date").isNotNull())
        .withColumn("ymo", F.trunc(F.col("date"), "month"))
        .withColumn("week", week_of_year_col("date"))
    )


def resample(tx: DataFrame, grain: str = "month_week") -> DataFrame:
    """One row per customer and period with ``gross`` and ``num_sku``.

    ``gross`` is the exact decimal sum of the lines' non-NULL gross (NULL
    when all are NULL); ``num_sku`` counts lines, repeats included.  A NULL
    customer is one customer.  A week across a month end gives two rows at
    the month-week grain.
    """
    keys = ["custKey", *panel_keys(grain)]
    return (
        dated_lines(tx)
        .groupBy(*keys)
        .agg(F.sum("gross").cast("decimal(28,2)").alias("gross"), F.count(F.lit(1)).alias("num_sku"))
    )


def resample_monthly(tx: DataFrame) -> DataFrame:
    """The customer-by-month panel."""
    return resample(tx, "month")


def resample_month_week(tx: DataFrame) -> DataFrame:
    """The customer-by-month-by-week panel."""
    return resample(tx, "month_week")


def period_index(panel: DataFrame) -> DataFrame:
    """The observed months (``ymo``) numbered 1.. in time order as ``j``.

    The month table has at most twelve rows per calendar year, so the
    single-partition window that numbers it is cheap.
    """
    months = panel.select("ymo").filter(F.col("ymo").isNotNull()).distinct()
    return months.withColumn("j", F.row_number().over(Window.orderBy("ymo")).cast("int"))


def month_table(panel: DataFrame) -> DataFrame:
    """The month index plus data-set constants on every row.

    ``n_months`` is the number of observed months (the largest ``j``, the
    "today" of the recency measures) and ``first_year`` the year of the
    first observed month (the origin of the running week clock).  At the
    month-week grain the table also carries ``last_clock`` and ``last_week``,
    the largest running week clock and week of year of the panel.  Carrying
    them on the broadcast month table puts them on every panel row without
    another pass over the data.  The table is built from the distinct
    (month, week) pairs: at most 65 rows per year.
    """
    whole = Window.partitionBy(F.lit(1))
    with_week = "week" in panel.columns
    cells = panel.select("ymo", *(["week"] if with_week else [])).filter(F.col("ymo").isNotNull()).distinct()
    first_year = F.year(F.min("ymo").over(whole))
    cells = cells.withColumn("first_year", first_year)
    if with_week:
        clock = (F.year("ymo") - F.col("first_year")) * 53 + F.col("week")
        cells = cells.withColumn("last_clock", F.max(clock).over(whole).cast("int"))
        cells = cells.withColumn("last_week", F.max("week").over(whole).cast("int"))
        months = cells.groupBy("ymo").agg(
            F.first("first_year").alias("first_year"),
            F.first("last_clock").alias("last_clock"),
            F.first("last_week").alias("last_week"),
        )
    else:
        months = cells
    months = months.withColumn("j", F.row_number().over(Window.orderBy("ymo")).cast("int"))
    extra = ["last_clock", "last_week"] if with_week else []
    return months.select(
        "ymo", "j", F.max("j").over(whole).cast("int").alias("n_months"), "first_year", *extra
    )


def sale_periods(tx: DataFrame, grain: str = "month_week") -> DataFrame:
    """The periods of the days with sales, without the lines: one row per day key that is a date.

    Lines are first reduced to their distinct day keys, so a date is worked
    out once per day and not once per line.
    """
    # Periods are made distinct later, and Spark would drop an earlier distinct as needless; it keeps a count that is used.
    days = tx.groupBy("dtKey").agg(F.count(F.lit(1)).alias("n")).filter("n > 0")
    return dated_lines(days).select(*panel_keys(grain))


def with_period_index(panel: DataFrame, months: DataFrame | None = None) -> DataFrame:
    """Adds ``j`` and the data-set constants by a broadcast join with the month table."""
    months = month_table(panel) if months is None else months
    return panel.join(F.broadcast(months), "ymo", "left")


def customer_window(grain: str, *, whole: bool = False) -> Window:
    w = Window.partitionBy("custKey")
    if whole:
        return w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return w.orderBy(*panel_keys(grain))


def purchase_sequence(panel: DataFrame, grain: str = "month_week") -> DataFrame:
    """Adds ``purchase_seq``: the row's 1-based position in its customer's history."""
    return panel.withColumn("purchase_seq", F.row_number().over(customer_window(grain)).cast("int"))


def customer_tenure(panel: DataFrame) -> DataFrame:
    """Adds ``customer_entry`` (the customer's first ``j``) and ``lifetime_seq``.

    ``lifetime_seq = j - customer_entry + 1`` is the month on the customer's
    own clock, 1 in the first active month.
    """
    entry = F.min("j").over(Window.partitionBy("custKey"))
    return panel.withColumn("customer_entry", entry.cast("int")).withColumn(
        "lifetime_seq", (F.col("j") - F.col("customer_entry") + 1).cast("int")
    )


def recency_lag(panel: DataFrame, grain: str = "month_week") -> DataFrame:
    """Adds ``timelag = j - previous j`` of the customer; 0 on the first row.

    Rows of one month are 0 apart, so ``timelag`` counts months since the
    customer's previous active month.
    """
    prev = F.lag("j").over(customer_window(grain))
    return panel.withColumn("timelag", F.coalesce(F.col("j") - prev, F.lit(0)).cast("int"))


def week_clock_col(semantics: str, first_year: Column | None = None) -> Column:
    """The week clock of the interpurchase statistics.

    ``as_written`` uses the week of year itself, which wraps every January.
    ``corrected`` runs on: ``(year - first year) * 53 + week``, where the
    short week 53 counts as one step.
    """
    check_semantics(semantics)
    if semantics == "as_written":
        return F.col("week").cast("int")
    return ((F.year("ymo") - first_year) * 53 + F.col("week")).cast("int")


def interpurchase_gaps(panel: DataFrame, semantics: str = "corrected") -> DataFrame:
    """Adds ``clock``, ``lweek`` (the previous row's clock) and ``diff``.

    Rows are in the customer's ``(ymo, week)`` order; ``lweek`` and ``diff``
    are NULL on the first row.  The first year is the panel's ``first_year``
    column (from the month table) when present, else a one-row aggregate
    cross-joined by broadcast.
    """
    check_semantics(semantics)
    if semantics == "corrected" and "first_year" in panel.columns:
        p = panel.withColumn("clock", week_clock_col(semantics, F.col("first_year")))
    elif semantics == "corrected":
        y0 = panel.agg(F.min(F.year("ymo")).alias("__y0"))
        p = panel.crossJoin(F.broadcast(y0)).withColumn("clock", week_clock_col(semantics, F.col("__y0")))
        p = p.drop("__y0")
    else:
        p = panel.withColumn("clock", week_clock_col(semantics))
    lweek = F.lag("clock").over(customer_window("month_week"))
    return p.withColumn("lweek", lweek.cast("int")).withColumn("diff", (F.col("clock") - F.col("lweek")).cast("int"))


def sequenced_panel(tx: DataFrame, grain: str = "month_week") -> DataFrame:
    """The panel with ``j``, ``purchase_seq``, ``customer_entry`` and ``lifetime_seq``.

    All three customer windows share one partitioning and ordering, so Spark
    plans a single shuffle by customer and one sort for them.
    """
    p = with_period_index(resample(tx, grain), month_table(sale_periods(tx, grain)))
    ordered = customer_window(grain)
    whole = Window.partitionBy("custKey")
    return (
        p.withColumn("purchase_seq", F.row_number().over(ordered).cast("int"))
        .withColumn("customer_entry", F.min("j").over(whole).cast("int"))
        .withColumn("lifetime_seq", (F.col("j") - F.col("customer_entry") + 1).cast("int"))
    )


def filter_since(panel: DataFrame, start: str) -> DataFrame:
    """Keeps the rows with ``ymo >= start``.

    Apply it after sequencing: filtering first would renumber ``j`` and the
    customer sequences, so Catalyst rightly keeps it above the windows.
    """
    return panel.filter(F.col("ymo") >= F.to_date(F.lit(start)))


ROWS_PER_CELL = 100_000


def bucket_bits(lines: DataFrame, rows_per_cell: int = ROWS_PER_CELL) -> int:
    """Bits of the line hash that split a customer-day into cells of about ``rows_per_cell`` lines.

    One aggregate (a partial count per customer and day, then a max) finds the
    hottest customer-day; only that number reaches the driver.
    """
    hottest = lines.groupBy("custKey", "date").agg(F.count(F.lit(1)).alias("n")).agg(F.max("n")).first()[0] or 0
    return max(0, -(-hottest // rows_per_cell) - 1).bit_length()


def sequenced_lines(tx: DataFrame, bits: int | None = None) -> DataFrame:
    """Sales lines numbered per customer without resampling.

    Output per dated line: ``custKey, SKU, gross, date, ymo, j,
    purchase_seq, customer_entry, lifetime_seq`` plus ``first_of_month`` (1
    on the customer's first line of a month in sequence order), ``timelag``
    (months since the previous active month on that first line, else 0),
    ``customer_last`` (the customer's last active month) and ``n_months``
    (the last month of all).

    Lines are numbered in date order, those of one customer-day by a hash of
    their content.  A single customer can hold a large share of all lines, so
    no window runs over a customer's lines.  Instead the leading ``bits`` of
    the hash split a day into buckets; lines are counted per ``(custKey,
    date, bucket)`` (a partial aggregate), running offsets are computed over
    those counts, and lines are numbered inside their bucket.  Buckets follow
    the order of the hash, so the numbers are the same for any ``bits``; by
    default :func:`bucket_bits` sizes them from the hottest customer-day.
    """
    lines = dated_lines(tx)
    months = period_index(sale_periods(tx, "month"))
    months = months.withColumn("n_months", F.max("j").over(Window.partitionBy()))
    lines = lines.join(F.broadcast(months), "ymo")
    if bits is None:
        bits = bucket_bits(lines)
    content = [F.col(c) for c in ("custKey", "dtKey", "SKU", "productDesc", "orderType", "tnsCount", "gross")]
    # 63 bits of the hash: never negative, so the order of buckets is the order of hashes.
    lines = lines.withColumn("__hash", F.shiftrightunsigned(F.xxhash64(*content), 1))
    lines = lines.withColumn("__bucket", F.shiftright("__hash", 63 - bits))
    cell = ["custKey", "date", "__bucket"]

    counts = lines.groupBy(*cell).agg(F.count(F.lit(1)).alias("__n"), F.first("j").alias("j"))
    by_time, customer = Window.partitionBy("custKey").orderBy("date", "__bucket"), Window.partitionBy("custKey")
    counts = (
        counts.withColumn("__offset", F.sum("__n").over(by_time) - F.col("__n"))
        .withColumn("__prev_j", F.lag("j").over(by_time))
        .withColumn("customer_entry", F.min("j").over(customer))
        .withColumn("customer_last", F.max("j").over(customer))
        .drop("j")
    )

    in_cell = Window.partitionBy(*cell).orderBy("__hash", *content)
    numbered = lines.withColumn("__k", F.row_number().over(in_cell))
    out = numbered.join(counts, [numbered[c].eqNullSafe(counts[c]) for c in cell]).drop(*[counts[c] for c in cell])
    first = (F.col("__k") == 1) & (F.col("__prev_j").isNull() | (F.col("__prev_j") != F.col("j")))
    return out.select(
        "custKey",
        "SKU",
        "gross",
        "date",
        "ymo",
        "j",
        (F.col("__offset") + F.col("__k")).alias("purchase_seq"),
        "customer_entry",
        (F.col("j") - F.col("customer_entry") + 1).cast("int").alias("lifetime_seq"),
        first.cast("int").alias("first_of_month"),
        F.when(first, F.coalesce(F.col("j") - F.col("__prev_j"), F.lit(0))).otherwise(0).cast("int").alias("timelag"),
        "customer_last",
        "n_months",
        "dtKey",
        "productDesc",
        "orderType",
        "tnsCount",
    )


# DuckDB SQL of the same computations, over views named like the tables.

DATED_LINES_SQL = """
dated AS (
  SELECT *, CAST(try_strptime(CAST(dtKey AS VARCHAR), '%Y%m%d') AS DATE) AS date
  FROM tns_lines
),
dl AS (
  SELECT *, CAST(date_trunc('month', date) AS DATE) AS ymo,
         CAST(floor((dayofyear(date) - 1) / 7) + 1 AS INTEGER) AS week
  FROM dated WHERE date IS NOT NULL
)"""

PANEL_MONTH_WEEK_SQL = (
    "WITH "
    + DATED_LINES_SQL
    + """
SELECT custKey, ymo, week, CAST(SUM(gross) AS DECIMAL(28,2)) AS gross, COUNT(*) AS num_sku
FROM dl GROUP BY custKey, ymo, week"""
)

PANEL_MONTHLY_SQL = (
    "WITH "
    + DATED_LINES_SQL
    + """
SELECT custKey, ymo, CAST(SUM(gross) AS DECIMAL(28,2)) AS gross, COUNT(*) AS num_sku
FROM dl GROUP BY custKey, ymo"""
)

PERIOD_INDEX_SQL = (
    "WITH "
    + DATED_LINES_SQL
    + """
SELECT ymo, CAST(row_number() OVER (ORDER BY ymo) AS INTEGER) AS j
FROM (SELECT DISTINCT ymo FROM dl)"""
)

PARSE_DATE_KEY_SQL = """
SELECT custKey, dtKey, SKU, productDesc, orderType, tnsCount, gross,
       CAST(try_strptime(CAST(dtKey AS VARCHAR), '%Y%m%d') AS DATE) AS date
FROM tns_lines"""

# The sequenced month-week panel; reused by several oracles.
SEQ_PANEL_CTE = (
    DATED_LINES_SQL
    + """,
panel AS (
  SELECT custKey, ymo, week, CAST(SUM(gross) AS DECIMAL(28,2)) AS gross, COUNT(*) AS num_sku
  FROM dl GROUP BY custKey, ymo, week
),
months AS (SELECT ymo, CAST(row_number() OVER (ORDER BY ymo) AS INTEGER) AS j FROM (SELECT DISTINCT ymo FROM panel)),
seq AS (
  SELECT p.*, m.j,
         CAST(row_number() OVER (PARTITION BY p.custKey ORDER BY p.ymo, p.week) AS INTEGER) AS purchase_seq,
         CAST(min(m.j) OVER (PARTITION BY p.custKey) AS INTEGER) AS customer_entry
  FROM panel p JOIN months m USING (ymo)
),
sp AS (SELECT *, CAST(j - customer_entry + 1 AS INTEGER) AS lifetime_seq FROM seq)"""
)

SEQUENCED_PANEL_SQL = (
    "WITH "
    + SEQ_PANEL_CTE
    + """
SELECT custKey, ymo, week, gross, num_sku, j, purchase_seq, customer_entry, lifetime_seq FROM sp"""
)

SEQUENCED_PANEL_MONTHLY_SQL = (
    "WITH "
    + DATED_LINES_SQL
    + """,
panel AS (
  SELECT custKey, ymo, CAST(SUM(gross) AS DECIMAL(28,2)) AS gross, COUNT(*) AS num_sku
  FROM dl GROUP BY custKey, ymo
),
months AS (SELECT ymo, CAST(row_number() OVER (ORDER BY ymo) AS INTEGER) AS j FROM (SELECT DISTINCT ymo FROM panel)),
seq AS (
  SELECT p.*, m.j,
         CAST(row_number() OVER (PARTITION BY p.custKey ORDER BY p.ymo) AS INTEGER) AS purchase_seq,
         CAST(min(m.j) OVER (PARTITION BY p.custKey) AS INTEGER) AS customer_entry
  FROM panel p JOIN months m USING (ymo)
)
SELECT custKey, ymo, gross, num_sku, j, purchase_seq, customer_entry,
       CAST(j - customer_entry + 1 AS INTEGER) AS lifetime_seq FROM seq"""
)

PURCHASE_SEQUENCE_SQL = (
    "WITH "
    + SEQ_PANEL_CTE
    + """
SELECT custKey, ymo, week, gross, num_sku, purchase_seq FROM sp"""
)

CUSTOMER_TENURE_SQL = (
    "WITH "
    + SEQ_PANEL_CTE
    + """
SELECT custKey, ymo, week, j, customer_entry, lifetime_seq FROM sp"""
)

RECENCY_LAG_SQL = (
    "WITH "
    + SEQ_PANEL_CTE
    + """
SELECT custKey, ymo, week, j,
       CAST(coalesce(j - lag(j) OVER (PARTITION BY custKey ORDER BY ymo, week), 0) AS INTEGER) AS timelag
FROM sp"""
)

FILTER_SINCE_SQL = (
    "WITH "
    + SEQ_PANEL_CTE
    + """
SELECT custKey, ymo, week, gross, num_sku, j, purchase_seq, lifetime_seq
FROM sp WHERE ymo >= DATE '2017-02-02'"""
)

INTERPURCHASE_GAPS_SQL = (
    "WITH "
    + SEQ_PANEL_CTE
    + """,
y0 AS (SELECT min(year(ymo)) AS y0 FROM sp),
c AS (SELECT sp.*, CAST((year(ymo) - y0) * 53 + week AS INTEGER) AS clock FROM sp, y0),
g AS (SELECT *, CAST(lag(clock) OVER (PARTITION BY custKey ORDER BY ymo, week) AS INTEGER) AS lweek FROM c)
SELECT custKey, ymo, week, clock, lweek, CAST(clock - lweek AS INTEGER) AS diff FROM g"""
)
