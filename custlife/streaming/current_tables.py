"""Customer tables that each batch of the feed brings up to date.

**Panel and monthly table.**  A month is kept as one snapshot.  A batch reads the
snapshots of the months it has lines for, adds its own lines and writes new
ones, so what it reads does not grow with the number of earlier batches.  Each
month has two slots: a new snapshot goes into the slot that is not in use, and
the batch's list of slots makes it current.  A batch that is run again finds the
earlier snapshot as it was, and readers never meet half a table.

**Customer activity.**  A batch writes, for its own customers only, the months
they bought in, as one bit mask for each year.  Masks of several batches combine
by bitwise or, so the batch need not look at earlier ones.  Every ``FOLD_EVERY``
batches they are folded into one table.  Months are numbered on reading: a new
month changes the number of many customers' months, but no stored row.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from custlife.functions.columns import week_of_year_col
from custlife.operators.lifetimes import HORIZON

#: A reader of customer activity meets at most so many tables besides the folded one.
FOLD_EVERY = 16

_SLOTS = "ymo date, slot int"
_MONTH_KEYS = {"panel": ("custKey", "ymo", "week"), "monthly": ("custKey", "ymo")}
_MONTH_SCHEMAS = {
    "panel": "custKey long, week int, gross decimal(28,2), num_sku long, ymo date, slot int",
    "monthly": "custKey long, gross decimal(28,2), num_sku long, ymo date, slot int",
}
_ACTIVITY = "custKey long, year int, months int"


def _batch(path: str, batch_id: int) -> str:
    return os.path.join(path, f"batch_id={batch_id}")


def current_slots(spark: SparkSession, root: str, batch_id: int) -> dict[dt.date, int]:
    """The slot of every month after the given batch; none before batch 0."""
    if batch_id < 0:
        return {}
    found = spark.read.schema(_SLOTS).parquet(_batch(os.path.join(root, "month_slots"), batch_id))
    return {r["ymo"]: r["slot"] for r in found.collect()}


def read_months(spark: SparkSession, root: str, table: str, slots: dict[dt.date, int]) -> DataFrame:
    """The snapshots of ``panel`` or ``monthly`` in the given slots.  Only their folders are listed."""
    path, schema = os.path.join(root, table), _MONTH_SCHEMAS[table]
    folders = [os.path.join(path, f"ymo={month}", f"slot={slot}") for month, slot in slots.items()]
    if not folders:
        return spark.createDataFrame([], schema).drop("slot")
    return spark.read.schema(schema).option("basePath", path).parquet(*folders).drop("slot")


def _write_months(rows: DataFrame, root: str, table: str, slots: dict[dt.date, int]) -> None:
    sums = rows.groupBy(*_MONTH_KEYS[table]).agg(
        F.sum("gross").cast("decimal(28,2)").alias("gross"), F.sum("num_sku").cast("bigint").alias("num_sku")
    )
    second = [month for month, slot in slots.items() if slot == 1]
    (
        sums.withColumn("slot", F.col("ymo").isin(second).cast("int"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("ymo", "slot")
        .parquet(os.path.join(root, table))
    )


def merge_months(dated: DataFrame, root: str, batch_id: int, monthly: bool = True) -> None:
    """Adds a batch of dated lines to the snapshots of their months.

    ``monthly`` keeps the customer by month table too, from the new snapshots.
    """
    spark = dated.sparkSession
    added = dated.groupBy("custKey", F.trunc("date", "month").alias("ymo"), week_of_year_col("date").alias("week")).agg(
        F.sum("gross").cast("decimal(28,2)").alias("gross"), F.count(F.lit(1)).alias("num_sku")
    )
    added = added.persist(StorageLevel.MEMORY_AND_DISK)
    before = current_slots(spark, root, batch_id - 1)
    touched = {r["ymo"]: 1 - before.get(r["ymo"], 1) for r in added.select("ymo").distinct().collect()}
    if touched:
        earlier = read_months(spark, root, "panel", {month: before[month] for month in touched if month in before})
        _write_months(earlier.unionByName(added), root, "panel", touched)
        if monthly:
            _write_months(read_months(spark, root, "panel", touched), root, "monthly", touched)
    added.unpersist()
    slots = spark.createDataFrame(list((before | touched).items()), _SLOTS)
    slots.coalesce(1).write.mode("overwrite").parquet(_batch(os.path.join(root, "month_slots"), batch_id))


def _combined(activity: DataFrame) -> DataFrame:
    return activity.groupBy("custKey", "year").agg(F.bit_or("months").alias("months"))


def read_activity(spark: SparkSession, root: str, batch_id: int, folds: int | None = None) -> DataFrame:
    """``custKey``, ``year`` and the mask ``months`` after the given batch (bit 0 is January).

    A customer may have several rows for a year; their masks combine by bitwise
    or.  ``folds`` is the number of folds to start from, by default all there are.
    """
    folds = (batch_id + 1) // FOLD_EVERY if folds is None else folds
    parts = [_batch(os.path.join(root, "activity"), b) for b in range(folds * FOLD_EVERY, batch_id + 1)]
    if folds:
        parts.append(os.path.join(root, "activity_folded", f"slot={folds % 2}"))
    return spark.read.schema(_ACTIVITY).parquet(*parts) if parts else spark.createDataFrame([], _ACTIVITY)


def add_activity(dated: DataFrame, root: str, batch_id: int) -> None:
    """Writes the months in which the customers of a batch of dated lines bought."""
    months = F.expr("shiftleft(1, month(date) - 1)").alias("months")
    seen = _combined(dated.select("custKey", F.year("date").alias("year"), months))
    seen.write.mode("overwrite").parquet(_batch(os.path.join(root, "activity"), batch_id))
    folds, rest = divmod(batch_id + 1, FOLD_EVERY)
    if not rest:
        whole = _combined(read_activity(dated.sparkSession, root, batch_id, folds - 1))
        whole.write.mode("overwrite").parquet(os.path.join(root, "activity_folded", f"slot={folds % 2}"))


def churn_flags(activity: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Activity span and pseudo-churn flag of each customer.

    ``firstdate`` and ``lastdate`` number the months in which anybody bought.
    The table of these months has at most 12 rows a year and is broadcast.
    """
    year_months = activity.groupBy("year").agg(F.bit_or("months").alias("months"))
    months = year_months.select("year", "months", F.explode(F.sequence(F.lit(0), F.lit(11))).alias("bit"))
    months = months.filter(F.expr("shiftright(months, bit) & 1 = 1")).select((F.col("year") * 12 + F.col("bit")).alias("month"))
    order = Window.orderBy("month")
    months = months.select("month", F.row_number().over(order).alias("j"), F.count(F.lit(1)).over(Window.partitionBy()).alias("today"))
    # The bits below the lowest set one, and the digits of the binary form, give the first and last month.
    spans = _combined(activity).groupBy("custKey").agg(
        F.min(F.expr("year * 12 + bit_count((months & -months) - 1)")).alias("first"),
        F.max(F.expr("year * 12 + length(bin(months)) - 1")).alias("last"),
        F.sum(F.bit_count("months")).alias("npurchases"),
    )
    first = months.select(F.col("month").alias("first"), F.col("j").alias("firstdate"))
    last = months.select(F.col("month").alias("last"), F.col("j").alias("lastdate"), "today")
    idle = (F.col("today") - F.col("lastdate")).cast("int")
    return (
        spans.join(F.broadcast(first), "first")
        .join(F.broadcast(last), "last")
        .select("custKey", "firstdate", "lastdate", "npurchases", idle.alias("currentperiod"), (idle > horizon).cast("int").alias("churned"))
    )
