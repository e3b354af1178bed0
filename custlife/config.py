"""Session settings and the shared working folder.

Jobs that write tables (published tables, streaming state, checkpoints) put
them under the folder the cluster names in ``spark.checkpoint.dir``, which
must be visible to every executor.  Only a local session may fall back to a
fresh temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "custlife", **conf: str) -> SparkSession:
    """A session with adaptive execution on and the UTC time zone."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for tables and checkpoints, from the session.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).  When
    neither is set and the session is local, a fresh temporary folder is
    created and set as the checkpoint folder; on a cluster a missing setting
    is an error, because a machine-local folder would not be shared.
    """
    sc = spark.sparkContext
    d = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if d:
        return d.removeprefix("file:")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    d = tempfile.mkdtemp(prefix="custlife-")
    sc.setCheckpointDir(d)
    spark.conf.set("spark.checkpoint.dir", d)
    return d


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared folder."""
    return os.path.join(shared_dir(spark), "custlife", job, uuid.uuid4().hex)


def table_dir(spark: SparkSession, name: str) -> str:
    """The fixed location of a published table under the shared folder."""
    return os.path.join(shared_dir(spark), "custlife", "tables", name)


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a new folder under the shared folder, and read back.

    Later steps start from the files: nothing upstream is computed twice, a
    lost executor costs only its running tasks, and a later run never sees the
    rows of this one.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
