"""The published dated table: same rows, partitioned by month, files sized by row count."""

import glob
import os

from pyspark.sql import functions as F

from custlife.plans import ingest
from custlife.sources.tables import TRANSACTION_COLUMNS, transactions
from tests.conftest import data_dir


def test_publish_splits_months_into_sized_files(spark, scratch_dir):
    tx = transactions(spark, data_dir("odd"))
    path = os.path.join(scratch_dir, "dated")
    # Adaptive execution would merge these small partitions into one task;
    # switched off here so the split of a month across tasks is visible.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ingest.publish_dated_transactions(tx, path, rows_per_file=500)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    back = spark.read.parquet(path).withColumn("ymo", F.col("ymo").cast("date"))
    cols = [*TRANSACTION_COLUMNS, "date", "year", "month", "week", "ymo"]
    expected = ingest.dated_transactions(tx).select(*cols)
    assert back.select(*cols).exceptAll(expected).count() == 0
    assert expected.exceptAll(back.select(*cols)).count() == 0
    sizes = {r.ymo: r.n for r in expected.groupBy("ymo").agg(F.count(F.lit(1)).alias("n")).collect()}
    busiest = max((k for k in sizes if k is not None), key=lambda k: sizes[k])
    files = glob.glob(os.path.join(path, f"ymo={busiest}", "*.parquet"))
    assert sizes[busiest] > 500 and len(files) >= 2
    # a rerun replaces the table rather than appending to it
    ingest.publish_dated_transactions(tx, path, rows_per_file=500)
    assert spark.read.parquet(path).count() == tx.count()
