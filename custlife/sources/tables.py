"""Parquet tables of a data folder.

A data folder holds one Parquet dataset per table (``<name>.parquet``).  The
readers only name the columns a job needs, so Catalyst prunes the scan to
them and pushes filters into the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The seven columns of a sales line, in their published order.
TRANSACTION_COLUMNS = ("custKey", "dtKey", "SKU", "productDesc", "orderType", "tnsCount", "gross")

TRANSACTION_SCHEMA = T.StructType(
    [
        T.StructField("custKey", T.LongType()),
        T.StructField("dtKey", T.IntegerType()),
        T.StructField("SKU", T.LongType()),
        T.StructField("productDesc", T.StringType()),
        T.StructField("orderType", T.StringType()),
        T.StructField("tnsCount", T.LongType()),
        T.StructField("gross", T.DecimalType(18, 2)),
    ]
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` of the data folder ``data_dir``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales lines (``tns_lines``) with the seven transaction columns."""
    return read_table(spark, data_dir, "tns_lines").select(*TRANSACTION_COLUMNS)
