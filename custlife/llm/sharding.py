"""Equal shards by sampled splitters.

Records are ordered by a key.  A sample in which each record is drawn in
proportion to its size gives splitters at equal steps of total size, and the
splitters cut the records into ranges.  A range that holds far more than its
share, because one key is very frequent, is subdivided by record.  The exact
size of every range then decides which shard it goes to, in order, so shards
differ by no more than a range or a single record.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from custlife.llm.tables import documents, stored

#: Ranges for each shard, at least, and rows in a range, about.
RANGES_PER_SHARD = 512
RANGE_ROWS = 50_000
#: Sampled keys for each range.  They are all that the driver sees of the records.
SAMPLED_PER_RANGE = 20


def key_place(*columns: str | Column) -> Column:
    """A place from 0 to below 1 that equal values share: a key for ``assign_shards``."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / F.lit(float(1 << 53))


def _splitters(records: DataFrame, total: int, ranges: int) -> list[float]:
    """Keys at equal steps of size, from a sample weighted by size."""
    chance = F.col("__size") * F.lit(ranges * SAMPLED_PER_RANGE / total)
    drawn = records.filter(key_place("__id", F.lit(1)) < chance)
    # A record larger than the step between draws stands for several draws.
    draws = drawn.groupBy("__key").agg(F.sum(F.greatest(F.lit(1.0), chance)).alias("draws")).orderBy("__key").toPandas()
    if draws.empty:
        return []
    passed = np.cumsum(draws["draws"].to_numpy())
    at = np.searchsorted(passed, passed[-1] * np.arange(1, ranges) / ranges)
    return sorted(set(draws["__key"].to_numpy()[at].tolist()) - {0.0})


def assign_shards(records: DataFrame, shards: int, record_id: str, key: Column, size: Column) -> DataFrame:
    """``records`` with ``shard`` and ``slot``, its place in the shard without gaps.

    ``key`` is a number from 0 to below 1 and ``size`` a whole number of 1 or
    more.  Records with equal keys are neighbours and share a shard unless its
    end falls among them.  Repeated records are placed each by itself.  Pass
    only the columns that should travel along: each record is written once and
    shuffled once.  Existing columns ``shard`` and ``slot`` are replaced.
    """
    records = records.drop("shard", "slot")
    records = stored(records.withColumns({"__id": F.xxhash64(record_id), "__key": key, "__size": size.cast("long")}), "sharding")
    total, rows = records.agg(F.coalesce(F.sum("__size"), F.lit(0)), F.count("*")).first()
    if not rows:
        return records.drop("__id", "__key", "__size").withColumns({"shard": F.lit(0), "slot": F.lit(0).cast("long")})
    ranges = max(shards * RANGES_PER_SHARD, rows // RANGE_ROWS)
    edges = [float("-inf"), *_splitters(records, total, ranges), float("inf")]
    ranged = Bucketizer(splits=edges, inputCol="__key", outputCol="__range").transform(records) if len(edges) > 2 else records.withColumn("__range", F.lit(0.0))
    ranged = ranged.withColumn("__range", F.col("__range").cast("int"))

    sizes = ranged.groupBy("__range").agg(F.sum("__size").alias("size")).toPandas()
    parts = np.maximum(np.ceil(sizes["size"] / (2 * total / ranges)).astype(int), 1)
    overfull = {int(r): int(p) for r, p in zip(sizes["__range"], parts) if p > 1}
    spark = records.sparkSession
    divided = spark.createDataFrame(list(overfull.items()), "__r int, __parts int")
    ranged = ranged.join(F.broadcast(divided), F.col("__range") == F.col("__r"), "left")
    part = F.floor(key_place("__id", F.lit(2)) * F.coalesce("__parts", F.lit(1))).cast("int")
    ranged = ranged.withColumn("__part", part).drop("__r", "__parts")

    # One row for each range: a number that follows the rows over RANGE_ROWS, not their size.
    cells = ranged.groupBy("__range", "__part").agg(F.sum("__size").alias("size"), F.count("*").alias("rows")).toPandas()
    cells = cells.sort_values(["__range", "__part"])
    middle = cells["size"].cumsum() - cells["size"] / 2
    cells["shard"] = np.minimum((middle * shards / total).astype(int), shards - 1)
    cells["first"] = cells.groupby("shard")["rows"].cumsum() - cells["rows"]
    table = spark.createDataFrame(cells[["__range", "__part", "shard", "first"]].astype(int), "__range int, __part int, shard int, __first long")
    placed = ranged.join(F.broadcast(table), ["__range", "__part"])
    order = Window.partitionBy("__range", "__part").orderBy("__key", "__id")
    placed = placed.withColumn("slot", F.col("__first") + F.row_number().over(order) - 1)
    return placed.drop("__range", "__part", "__first", "__id", "__key", "__size")


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write one folder for each shard, its records in the order of their slots."""
    slots = F.floor(F.col("slot") / RANGE_ROWS)
    assigned.repartition("shard", slots).sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def sharding_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document: eight shards of equal bytes, copies of a text side by side."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = documents(spark, data_dir, "doc_id", "text").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), key_place(text).alias("place")
    )
    assigned = assign_shards(docs, 8, "doc_id", F.col("place"), F.col("size"))
    return assigned.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
