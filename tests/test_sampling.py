"""Exact, reproducible samples that do not depend on partitioning."""

import datetime
import math
import os

from pyspark.sql import functions as F

from custlife.functions.columns import sample_tag_col
from custlife.operators import sampling
from custlife.sources.tables import transactions
from tests.conftest import data_dir


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is None, str(x)) for x in t))


def test_sample_rows_exact_and_stable(spark):
    tx = transactions(spark, data_dir("odd"))
    a = sampling.sample_rows(tx, 1000, 7)
    b = sampling.sample_rows(tx.repartition(13), 1000, 7)
    ra, rb = _rows(a), _rows(b)
    assert len(ra) == 1000 and ra == rb
    # every sampled row exists in the input at least as often
    grouped = tx.groupBy(*tx.columns).agg(F.count(F.lit(1)).alias("c")).collect()
    counts = {tuple(r[c] for c in tx.columns): r["c"] for r in grouped}
    seen = {}
    for r in ra:
        seen[r] = seen.get(r, 0) + 1
    assert all(counts[tuple(k)] >= v for k, v in seen.items())


def test_sample_rows_larger_than_table(spark):
    small = spark.createDataFrame([(1, 2), (1, 2), (3, None)], "custKey long, dtKey int")
    out = sampling.sample_rows(small, 10, 1, columns=("custKey", "dtKey"))
    assert _rows(out) == _rows(small)


def test_sample_customers_exact_and_distinct(spark):
    tx = transactions(spark, data_dir("sf0.01"))
    s = sampling.sample_customers(tx, 300, 42)
    keys = [r.custKey for r in s.collect()]
    assert len(keys) == 300 == len(set(keys))
    again = [r.custKey for r in sampling.sample_customers(tx.repartition(7, "SKU"), 300, 42).collect()]
    assert sorted(keys, key=str) == sorted(again, key=str)


def test_history_of_sampled_customers_is_whole(spark):
    tx = transactions(spark, data_dir("sf0.001"))
    h = sampling.sampled_customer_history(tx, 50, 3)
    keys = h.select("custKey").distinct()
    assert keys.count() == 50
    whole = sampling.restrict_to_customers(tx, keys)
    assert h.count() == whole.count()


def test_flag_smallest_matches_a_full_sort(spark):
    df = spark.range(0, 5000).withColumn("g", F.col("id") % 17)
    tag = sample_tag_col(5, "id")
    flagged = sampling.flag_smallest(df, tag, fraction=0.3, flag="f")
    chosen = {r.id for r in flagged.filter("f = 1").collect()}
    brute = {r.id for r in df.withColumn("t", tag).orderBy("t").limit(math.ceil(0.3 * 5000)).collect()}
    assert chosen == brute
    assert flagged.count() == 5000


def test_split_does_not_depend_on_partitioning(spark):
    df = spark.range(0, 3000).withColumn("k", F.col("id") * 7)
    tag = sample_tag_col(42, "k")
    a = {r.id for r in sampling.flag_smallest(df, tag, fraction=0.7, flag="f").filter("f = 1").collect()}
    b = {r.id for r in sampling.flag_smallest(df.repartition(11), tag, fraction=0.7, flag="f").filter("f = 1").collect()}
    assert a == b and len(a) == 2100


def test_customer_filter_is_the_same_by_either_way(spark):
    rows = [(7, i) for i in range(3000)] + [(k % 900, k) for k in range(2000)] + [(None, 1), (None, 2)]
    tx = spark.createDataFrame(rows, "custKey long, dtKey int")
    for listed in ([(7,), (None,), (11,), (11,), (5000,)], [(8,), (9,)]):
        chosen = spark.createDataFrame(listed, "custKey long")
        expected = sorted((r for r in rows if (r[0],) in listed), key=str)
        for limit in (10, 1):
            found = sampling.restrict_to_customers(tx, chosen, limit)
            assert sorted((tuple(r) for r in found.collect()), key=str) == expected


def test_small_customer_list_shuffles_no_lines(spark):
    automatic = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = sampling.sampled_customer_history(transactions(spark, data_dir("sf0.001")))._jdf.queryExecution().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", automatic)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan and "hashpartitioning" not in plan


def test_first_customers_in_key_order_nulls_last(spark):
    df = spark.createDataFrame([(None,), (5,), (2,), (9,)], "custKey long")
    assert [r.custKey for r in sampling.first_customers(df, 3).collect()] == [2, 5, 9]
    assert [r.custKey for r in sampling.first_customers(df, 10).collect()] == [2, 5, 9, None]


def test_line_numbers_do_not_depend_on_salt(spark):
    from custlife.operators import panel

    tx = transactions(spark, data_dir("odd"))
    cols = ["custKey", "date", "purchase_seq", "j", "lifetime_seq", "timelag"]
    one = panel.sequenced_lines(tx, bits=0).select(*cols)
    many = panel.sequenced_lines(tx, bits=6).select(*cols)
    # numbering within a customer-day is open, but the set of numbers per day is fixed
    def per_day(df):
        rows = df.groupBy("custKey", "date").agg(F.collect_list("purchase_seq")).collect()
        return sorted(((r[0], str(r[1]), tuple(sorted(r[2]))) for r in rows), key=str)
    assert per_day(one) == per_day(many)
    assert one.agg(F.sum("timelag")).first()[0] == many.agg(F.sum("timelag")).first()[0]
    seqs = one.groupBy("custKey").agg(F.count(F.lit(1)).alias("n"), F.max("purchase_seq").alias("m"),
                                      F.countDistinct("purchase_seq").alias("d"))
    assert seqs.filter((F.col("n") != F.col("m")) | (F.col("n") != F.col("d"))).count() == 0


def test_split_sees_rows_added_since_an_earlier_run(spark, scratch_dir):
    path = os.path.join(scratch_dir, "growing_panel")
    rows = [(i, datetime.date(2017, 1, 1), 1) for i in range(10)]
    spark.createDataFrame(rows, "custKey long, ymo date, week int").write.parquet(path)
    cached = spark.sparkContext._jsc.getPersistentRDDs().size()
    assert sampling.train_test_split(spark.read.parquet(path)).count() == 10
    spark.createDataFrame([(99, datetime.date(2017, 2, 1), 5)], "custKey long, ymo date, week int").write.mode("append").parquet(path)
    again = sampling.train_test_split(spark.read.parquet(path))
    assert again.count() == 11 and again.filter("is_train = 1").count() == 8
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == cached
