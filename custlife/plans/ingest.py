"""Batch jobs that publish tables: the feed ingest and the dated lines.

The feed ingest turns the landed feed lines into a typed transactions
table, a quarantine table of rejected lines with their reason, and an
audit table with one row per delivered file.  Only each file's earliest
delivery counts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custlife.operators.panel import calendar_columns, parse_date_key
from custlife.sources.feed import earliest_deliveries, first_delivery_headers, parse_lines
from custlife.sources.tables import TRANSACTION_COLUMNS

TRANSACTION_KEYS = ("feed_file", "line_no")


def parse_feed(feed: DataFrame) -> DataFrame:
    """Parsed data lines of the earliest delivery of every file (valid and invalid)."""
    return parse_lines(feed, headers=first_delivery_headers(feed))


def valid_transactions(parsed: DataFrame) -> DataFrame:
    """Valid lines: ``feed_file``, ``line_no`` and the seven typed fields."""
    return parsed.filter(F.col("reason").isNull()).select(*TRANSACTION_KEYS, *TRANSACTION_COLUMNS)


def quarantined_lines(parsed: DataFrame) -> DataFrame:
    """Invalid lines: ``feed_file``, ``line_no``, the stored ``line`` and ``reason``."""
    return parsed.filter(F.col("reason").isNotNull()).select(*TRANSACTION_KEYS, "line", "reason")


def delivery_audit(feed: DataFrame, parsed: DataFrame) -> DataFrame:
    """One row per file: deliveries, first arrival, data, valid and quarantined lines."""
    d = earliest_deliveries(feed).select(
        "feed_file", "deliveries", F.col("arrived_at").alias("first_arrived_at")
    )
    counts = parsed.groupBy("feed_file").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count_if(F.col("reason").isNull()).alias("valid_lines"),
    )
    headers = first_delivery_headers(feed).select("feed_file", "extra_fields")
    out = d.join(counts, "feed_file", "left").join(headers, "feed_file", "left")
    return out.select(
        "feed_file",
        "deliveries",
        "first_arrived_at",
        F.coalesce("data_lines", F.lit(0)).cast("bigint").alias("data_lines"),
        F.coalesce("valid_lines", F.lit(0)).cast("bigint").alias("valid_lines"),
        (F.coalesce("data_lines", F.lit(0)) - F.coalesce("valid_lines", F.lit(0))).cast("bigint").alias("quarantined"),
        F.coalesce("extra_fields", F.lit(0)).cast("int").alias("extra_fields"),
    )


def run_feed_ingest(feed: DataFrame, out_dir: str) -> dict[str, str]:
    """Writes ``transactions``, ``quarantine`` and ``audit`` under ``out_dir``.

    The parsed lines are written once to a staging table and the three
    outputs are derived from it, so the feed is parsed a single time and the
    lineage is cut.  Each table is replaced on a rerun.
    """
    spark = feed.sparkSession
    paths = {n: os.path.join(out_dir, n) for n in ("parsed", "transactions", "quarantine", "audit")}
    # Of valid lines the text is not needed again.
    staged = parse_feed(feed).withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line")))
    staged.write.mode("overwrite").parquet(paths["parsed"])
    parsed = spark.read.parquet(paths["parsed"])
    valid_transactions(parsed).write.mode("overwrite").parquet(paths["transactions"])
    quarantined_lines(parsed).write.mode("overwrite").parquet(paths["quarantine"])
    delivery_audit(feed, parsed).write.mode("overwrite").parquet(paths["audit"])
    return paths


def dated_transactions(tx: DataFrame) -> DataFrame:
    """Every line with ``date``, ``year``, ``month``, ``week`` and ``ymo``."""
    return calendar_columns(parse_date_key(tx))


ROWS_PER_FILE = 5_000_000


def publish_dated_transactions(tx: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Writes the dated lines partitioned by ``ymo``, replacing any earlier table.

    Lines without a valid date are kept, in the NULL ``ymo`` partition.
    Readers filtering on ``ymo`` then scan only the matching partitions.

    File sizes: a month's lines are spread over ``ceil(rows / rows_per_file)``
    salt buckets (from a per-month count, a small aggregate broadcast back),
    and the write is partitioned by month and bucket, so each month gets a
    few full-sized files rather than one small file per input task, and no
    month is funnelled through a single task.
    """
    dated = dated_transactions(tx)
    sizes = dated.groupBy("ymo").agg(F.count(F.lit(1)).alias("__rows"))
    sizes = sizes.select("ymo", F.greatest(F.ceil(F.col("__rows") / rows_per_file), F.lit(1)).alias("__files"))
    content = [F.col(c) for c in TRANSACTION_COLUMNS]
    salted = dated.join(F.broadcast(sizes), dated["ymo"].eqNullSafe(sizes["ymo"])).drop(sizes["ymo"])
    salted = salted.withColumn("__salt", F.pmod(F.xxhash64(*content), F.col("__files")))
    (
        salted.repartition("ymo", "__salt")
        .drop("__files", "__salt")
        .write.mode("overwrite")
        .partitionBy("ymo")
        .parquet(path)
    )


# DuckDB SQL of the same results, over a view ``tns_feed_lines``.

_FEED_CTE = r"""
first AS (SELECT feed_file, min(arrived_at) AS arrived_at FROM tns_feed_lines GROUP BY feed_file),
fl AS (SELECT f.* FROM tns_feed_lines f JOIN first USING (feed_file, arrived_at)),
hdr AS (SELECT feed_file, list_transform(string_split(regexp_replace(line, '\r$', ''), chr(9)), lambda x: trim(x, ' ')) AS header
        FROM fl WHERE line_no = 1),
dat AS (SELECT feed_file, line_no, line, string_split(regexp_replace(line, '\r$', ''), chr(9)) AS fields
        FROM fl WHERE line_no > 1 AND trim(regexp_replace(line, '\r$', ''), ' ') <> ''),
raw AS (
  SELECT d.feed_file, d.line_no, d.line, len(d.fields) AS n_fields, len(h.header) AS n_header,
         CAST(len(list_filter(h.header, lambda x: x NOT IN ('custKey','dtKey','SKU','productDesc','orderType','tnsCount','gross'))) > 0 AS INTEGER) AS extra_fields,
         {raws}
  FROM dat d JOIN hdr h USING (feed_file)
),
nulled AS (SELECT feed_file, line_no, line, n_fields, n_header, extra_fields, {nulls} FROM raw),
chk AS (
  SELECT *,
    CASE WHEN n_fields <> n_header THEN 'field_count'
         WHEN NOT ({valid}) THEN 'bad_value' END AS reason
  FROM nulled
),
typed AS (
  SELECT feed_file, line_no, line, reason, extra_fields,
         {typed}
  FROM chk
)"""


def _feed_cte() -> str:
    cols = list(TRANSACTION_COLUMNS)
    raws = ",\n         ".join(
        f"CASE WHEN list_position(h.header, '{c}') > 0 THEN trim(d.fields[list_position(h.header, '{c}')], ' ') END AS r_{c}"
        for c in cols
    )
    nulls = ", ".join(f"CASE WHEN r_{c} IN ('NA', '') THEN NULL ELSE r_{c} END AS r_{c}" for c in cols)
    ints = {"custKey": "BIGINT", "dtKey": "INTEGER", "SKU": "BIGINT", "tnsCount": "BIGINT"}
    checks = [
        f"(r_{c} IS NULL OR (regexp_full_match(r_{c}, '[+-]?[0-9]+') AND TRY_CAST(r_{c} AS {t}) IS NOT NULL))"
        for c, t in ints.items()
    ]
    checks.append(
        "(r_gross IS NULL OR (regexp_full_match(r_gross, '[+-]?[0-9]+(\\.[0-9]{1,2})?') "
        "AND TRY_CAST(r_gross AS DECIMAL(18,2)) IS NOT NULL))"
    )
    typed = []
    for c in cols:
        if c in ints:
            typed.append(
                f"CASE WHEN regexp_full_match(r_{c}, '[+-]?[0-9]+') THEN TRY_CAST(r_{c} AS {ints[c]}) END AS {c}"
            )
        elif c == "gross":
            typed.append(
                "CASE WHEN regexp_full_match(r_gross, '[+-]?[0-9]+(\\.[0-9]{1,2})?') "
                "THEN TRY_CAST(r_gross AS DECIMAL(18,2)) END AS gross"
            )
        else:
            typed.append(f"r_{c} AS {c}")
    return _FEED_CTE.format(
        raws=raws, nulls=nulls, valid=" AND ".join(checks), typed=",\n         ".join(typed)
    )


FEED_CTE = _feed_cte()

INGEST_TRANSACTION_FEED_SQL = (
    "WITH "
    + FEED_CTE
    + """
SELECT feed_file, line_no, custKey, dtKey, SKU, productDesc, orderType, tnsCount, gross
FROM typed WHERE reason IS NULL"""
)

QUARANTINE_FEED_LINES_SQL = (
    "WITH " + FEED_CTE + "\nSELECT feed_file, line_no, line, reason FROM typed WHERE reason IS NOT NULL"
)

FEED_DELIVERY_AUDIT_SQL = (
    "WITH "
    + FEED_CTE
    + """,
d AS (SELECT feed_file, COUNT(DISTINCT arrived_at) AS deliveries, timezone('UTC', min(arrived_at)) AS first_arrived_at
      FROM tns_feed_lines GROUP BY feed_file),
c AS (SELECT feed_file, COUNT(*) AS data_lines, COUNT(*) FILTER (WHERE reason IS NULL) AS valid_lines FROM typed GROUP BY feed_file),
x AS (SELECT feed_file, CAST(len(list_filter(header, lambda x: x NOT IN ('custKey','dtKey','SKU','productDesc','orderType','tnsCount','gross'))) > 0 AS INTEGER) AS extra_fields FROM hdr)
SELECT d.feed_file, d.deliveries, d.first_arrived_at, coalesce(c.data_lines, 0) AS data_lines,
       coalesce(c.valid_lines, 0) AS valid_lines, coalesce(c.data_lines, 0) - coalesce(c.valid_lines, 0) AS quarantined,
       coalesce(x.extra_fields, 0) AS extra_fields
FROM d LEFT JOIN c USING (feed_file) LEFT JOIN x USING (feed_file)"""
)

DATED_TRANSACTIONS_SQL = """
WITH d AS (SELECT *, CAST(try_strptime(CAST(dtKey AS VARCHAR), '%Y%m%d') AS DATE) AS date FROM tns_lines)
SELECT custKey, dtKey, SKU, productDesc, orderType, tnsCount, gross, date,
       CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CAST(floor((dayofyear(date) - 1) / 7) + 1 AS INTEGER) AS week,
       CAST(date_trunc('month', date) AS DATE) AS ymo
FROM d"""
