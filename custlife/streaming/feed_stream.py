"""Continuous ingestion of delivered feed files, exactly once per file.

The stream reads landed feed lines (Parquet files, one or more per
delivery, in one micro-batch or several) and hands each micro-batch to
:class:`FeedSink`, which

1. keeps, per ``feed_file``, only the lines of its first delivery (the
   *ledger* records which one that is) and holds lines back until the file's
   header line has arrived;
2. parses and validates the lines exactly like the batch ingest and
   appends valid lines to ``transactions`` and rejected ones to
   ``quarantine``;
3. adds the dated lines to the ``panel`` (month-week) and ``monthly`` tables of
   their months - a late line updates its own month however late it lands -
   and to the customers' activity, from which churn flags are read
   (:mod:`custlife.streaming.current_tables`).

Restart safety.  Every table is written under a ``batch_id=N`` partition, or
beside the version of batch ``N - 1``, with overwrite, so replaying batch ``N``
after a failure rewrites the same rows instead of adding them, and the
ledger is read only for batches before ``N``.  Structured Streaming's
checkpoint records which files make up each batch, so a replay sees the same
input.  The ledger is written last, as the batch's commit record.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from custlife.functions.columns import parse_date_key_col
from custlife.operators.lifetimes import HORIZON
from custlife.sources.feed import FEED_SCHEMA, parse_lines
from custlife.sources.tables import TRANSACTION_COLUMNS
from custlife.streaming import current_tables as current


@dataclass(frozen=True)
class FeedTables:
    """Locations of the tables the feed stream maintains under ``root``."""

    root: str

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    @property
    def ledger(self) -> str:
        return self.path("ledger")

    @property
    def transactions(self) -> str:
        return self.path("transactions")

    @property
    def quarantine(self) -> str:
        return self.path("quarantine")

    @property
    def headers(self) -> str:
        return self.path("headers")

    @property
    def waiting(self) -> str:
        return self.path("waiting")

    def last_batch(self, spark: SparkSession) -> int:
        """The last batch that is written whole; -1 before the first."""
        ledger = _read_or_none(spark, self.ledger)
        last = ledger.agg(F.max("batch_id")).first()[0] if ledger is not None else None
        return -1 if last is None else last

    def read_panel(self, spark: SparkSession) -> DataFrame:
        """Spend and lines by customer, month and week."""
        return current.read_months(spark, self.root, "panel", current.current_slots(spark, self.root, self.last_batch(spark)))

    def read_monthly(self, spark: SparkSession) -> DataFrame:
        """Spend and lines by customer and month."""
        return current.read_months(spark, self.root, "monthly", current.current_slots(spark, self.root, self.last_batch(spark)))

    def read_churn_flags(self, spark: SparkSession, horizon: int = HORIZON) -> DataFrame:
        """Activity span and pseudo-churn flag by customer."""
        return current.churn_flags(current.read_activity(spark, self.root, self.last_batch(spark)), horizon)


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(os.path.join(path, f"batch_id={batch_id}"))


DERIVED = ("panel", "monthly", "churn_flags")


def _closure(maintain) -> set:
    """The derived tables to keep, with the tables each depends on."""
    want = set(maintain)
    unknown = want - set(DERIVED)
    if unknown:
        raise ValueError(f"unknown tables {sorted(unknown)}; choose from {DERIVED}")
    if "monthly" in want:
        want.add("panel")
    return want


class FeedSink:
    """The ``foreachBatch`` function of the feed stream.

    ``maintain`` names the derived tables to keep current besides the
    transactions, quarantine and ledger: ``panel`` (month-week),
    ``monthly`` and ``churn_flags``.  They build on earlier batches, so choose
    them before the first one.
    """

    def __init__(self, tables: FeedTables, maintain=DERIVED):
        self.tables = tables
        self.maintain = _closure(maintain)

    def accepted_lines(self, batch: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame]:
        """The batch's deliveries with an ``accepted`` flag, and the accepted lines.

        A file's first delivery is accepted, however many batches its lines
        take; later deliveries of the same file are refused.
        """
        deliveries = batch.select("feed_file", "arrived_at").distinct()
        ledger = _read_or_none(batch.sparkSession, self.tables.ledger)
        if ledger is None:
            known = deliveries.select("feed_file", F.lit(None).cast("timestamp").alias("__known")).limit(0)
        else:
            earlier = ledger.filter((F.col("batch_id") < batch_id) & (F.col("accepted") == 1))
            known = earlier.groupBy("feed_file").agg(F.min("arrived_at").alias("__known"))
        first = F.min("arrived_at").over(Window.partitionBy("feed_file"))
        deliveries = deliveries.join(known, "feed_file", "left").withColumn("__known", F.coalesce("__known", first))
        accepted = (F.col("arrived_at") == F.col("__known")).cast("int").alias("accepted")
        deliveries = deliveries.select("feed_file", "arrived_at", accepted).persist(StorageLevel.MEMORY_AND_DISK)
        lines = batch.join(
            deliveries.filter(F.col("accepted") == 1).select("feed_file", "arrived_at"),
            ["feed_file", "arrived_at"],
            "left_semi",
        )
        return deliveries, lines

    def lines_with_header(self, lines: DataFrame, batch_id: int) -> DataFrame:
        """The lines that can be parsed, each file with its header line.

        Headers are kept between batches.  Lines whose header has not arrived
        wait in a table and join the next batch.
        """
        spark, t = lines.sparkSession, self.tables
        waiting = _read_or_none(spark, t.waiting)
        if waiting is not None:
            lines = lines.unionByName(waiting.filter(F.col("batch_id") == batch_id - 1).select(lines.columns))
        _write_batch(lines.filter(F.col("line_no") == 1), t.headers, batch_id)
        headers = spark.read.parquet(t.headers).filter(F.col("batch_id") <= batch_id)
        files = headers.select("feed_file").distinct()
        _write_batch(lines.join(files, "feed_file", "left_anti").select(lines.columns), t.waiting, batch_id)
        here = lines.select("feed_file").distinct()
        earlier = headers.filter(F.col("batch_id") < batch_id).join(here, "feed_file", "left_semi")
        return lines.join(files, "feed_file", "left_semi").select(lines.columns).unionByName(earlier.select(lines.columns))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        t = self.tables
        # Not cached: most steps read few columns or lines of the landed files, which costs less than copying the batch.
        batch = batch.select("feed_file", "line_no", "line", "arrived_at")
        deliveries, lines = self.accepted_lines(batch, batch_id)

        parsed = parse_lines(self.lines_with_header(lines, batch_id))
        # Only rejected lines keep their text, which is larger than all their fields.
        rejected = F.when(F.col("reason").isNotNull(), F.col("line")).alias("line")
        parsed = parsed.select("feed_file", "line_no", *TRANSACTION_COLUMNS, rejected, "reason").persist(StorageLevel.MEMORY_AND_DISK)
        valid = parsed.filter(F.col("reason").isNull()).select("feed_file", "line_no", *TRANSACTION_COLUMNS)
        _write_batch(valid, t.transactions, batch_id)
        _write_batch(parsed.filter(F.col("reason").isNotNull()).select("feed_file", "line_no", "line", "reason"),
                     t.quarantine, batch_id)

        dated = valid.withColumn("date", parse_date_key_col("dtKey")).filter(F.col("date").isNotNull())
        if "panel" in self.maintain:
            current.merge_months(dated, t.root, batch_id, "monthly" in self.maintain)
        if "churn_flags" in self.maintain:
            current.add_activity(dated, t.root, batch_id)

        _write_batch(deliveries, t.ledger, batch_id)
        parsed.unpersist()
        deliveries.unpersist()


def feed_stream_reader(spark: SparkSession, landing: str, max_files_per_trigger: int = 100) -> DataFrame:
    """A streaming DataFrame of the feed lines landed as Parquet under ``landing``."""
    return (
        spark.readStream.schema(FEED_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("recursiveFileLookup", "true")
        .parquet(landing)
    )


def run_feed_stream(
    spark: SparkSession,
    landing: str,
    root: str,
    checkpoint: str,
    max_files_per_trigger: int = 100,
    maintain=DERIVED,
) -> FeedTables:
    """Processes everything landed so far (``availableNow``) and returns the tables.

    Run it again later to pick up new deliveries: the checkpoint makes each
    run start where the previous one stopped.  ``maintain`` limits the
    derived tables kept current (see :class:`FeedSink`).
    """
    tables = FeedTables(root)
    query = (
        feed_stream_reader(spark, landing, max_files_per_trigger)
        .writeStream.foreachBatch(FeedSink(tables, maintain=maintain))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return tables
