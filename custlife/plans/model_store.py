"""A store of fitted churn models that later runs read.

Every model has a folder of its own and is listed in an index once it is
written whole, so a run that reads the index never meets half a model.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from custlife.operators.churn import ChurnModel


def publish_model(spark: SparkSession, model: ChurnModel, store: str) -> str:
    """Saves ``model`` in the folder ``store`` as its latest one and returns its path."""
    path = os.path.join(store, "models", uuid.uuid4().hex)
    model.save(path)
    entry = spark.range(1).select(F.lit(path).alias("path"), F.current_timestamp().alias("fitted_at"))
    entry.coalesce(1).write.mode("append").parquet(os.path.join(store, "index"))
    return path


def latest_model(spark: SparkSession, store: str) -> ChurnModel:
    """The model last published in ``store``; an error when there is none."""
    index = spark.read.parquet(os.path.join(store, "index"))
    return ChurnModel.load(index.agg(F.max_by("path", "fitted_at")).first()[0])
