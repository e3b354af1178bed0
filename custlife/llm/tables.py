"""Reading documents, and the helper that cuts lineage, for the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from custlife.config import stored
from custlife.sources.tables import read_table

__all__ = ["documents", "stored"]


def documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """The named columns of the documents of a data folder."""
    return read_table(spark, data_dir, "documents").select(*columns)
